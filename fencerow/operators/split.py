"""Train/test splitting, with each row's split recorded in the ``side`` column.

Rows are assigned by hashing their key. Unlike per-row sampling with ``DataFrame.randomSplit``, this
is independent of partitioning and row order, needs no sort, and is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    get,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from fencerow.functions.columns import array_literal, column

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_DRAW_RANGE = 2**53


def key_bucket(key: str, seed: int) -> Column:
    """Return a bucket from 0 to 99: the first eight hex digits of MD5('seed:key'), modulo 100.

    Any database can compute the same buckets, so the split can be reproduced in other systems.
    """
    digest = md5(concat_ws(":", lit(str(seed)), column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def key_split(
    frame: DataFrame,
    key: str,
    seed: int,
    train_percent: int = 80,
    validation_percent: int = 0,
) -> DataFrame:
    """Add a ``side`` column based on ``key_bucket``; rows with the same key get the same split.

    Buckets are assigned in ascending order to the training, validation and test sets.
    """
    bucket_splits = [TRAIN] * train_percent + [VALIDATION] * validation_percent
    split_name = get(array_literal(bucket_splits, "string"), key_bucket(key, seed))
    return frame.withColumn("side", coalesce(split_name, lit(TEST)))


def random_split(
    frame: DataFrame, row_key: Sequence[str], seed: int, train_share: float = 0.8
) -> DataFrame:
    """Add a pseudo-random ``side`` column, assigned independently for each distinct ``row_key``."""
    row_hash = pmod(xxhash64(lit(seed), *map(column, row_key)), lit(_DRAW_RANGE))
    is_train = row_hash < round(train_share * _DRAW_RANGE)
    return frame.withColumn("side", when(is_train, TRAIN).otherwise(TEST))


def train_rows(frame: DataFrame) -> DataFrame:
    """Return the training rows of a split DataFrame."""
    return frame.where(col("side") == TRAIN)


def filter_test_rows(frame: DataFrame) -> DataFrame:
    """Return the test rows of a split DataFrame."""
    return frame.where(col("side") == TEST)


def count_split_rows(
    frame: DataFrame, splits: Sequence[str] = (TRAIN, TEST)
) -> list[int]:
    """Return the row count for each of the given ``splits``."""
    return list(
        frame.agg(*[count_if(col("side") == split) for split in splits]).first()
    )
