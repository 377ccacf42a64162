"""Shared DataFrame helpers for the corpus operators: selecting, sampling and joining by id."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from fencerow.llm.batches import BATCH_BYTES
from fencerow.operators.running import running_totals
from fencerow.session import shuffle_partitions
from fencerow.sources.store import materialize_temp_table

BROADCAST_BYTES = 64 * 2**20
# Skew threshold: up to this many duplicates of a row are assigned to the same partition.
DUPLICATES_PER_PARTITION = 64
TASKS_PER_CORE = 3

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_clean_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with '' and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


@contextmanager
def small_transfers(spark: SparkSession, limit: int = BATCH_BYTES) -> Iterator[None]:
    """Temporarily cap the Arrow batches sent to Python workers at about ``limit`` bytes.

    A worker retains the memory of its largest batch. An existing session limit takes precedence.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    # Leave headroom: Spark only closes a batch after the row that exceeds the limit.
    spark.conf.set(ARROW_BATCH_BYTES_CONF, limit * 15 // 16)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def broadcast_if_small(frame: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Estimate a join side's size and add a broadcast hint if small; a larger one is shuffled.

    ``variable_bytes`` is the per-row size of the string and array columns.
    """
    row_bytes = lit(8 * (len(frame.columns) + 3)) + variable_bytes
    total_bytes = frame.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(frame) if total_bytes <= BROADCAST_BYTES else frame


def deduplicate_by_id(frame: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The retained row is chosen by a hash of its values. Without duplicates, only ids are shuffled.
    """
    non_null_df = frame.where(isnotnull(key))
    if non_null_df.groupBy(key).count().where("count > 1").isEmpty():
        return non_null_df
    row = struct("*")
    min_hash_row = min_by(row, xxhash64(to_json(row)))
    return non_null_df.groupBy(key).agg(min_hash_row.alias("row")).select("row.*")


def bounded_sample(frame: DataFrame, rows: int, seed: int = 0) -> pa.Table:
    """Collect the ``rows`` rows with the smallest hashes, independent of partitioning."""
    uniform_hash = pmod(xxhash64(lit(seed), *frame.columns), 2**52) / 2**52
    # Pre-filter during the scan so that nearly all other rows are dropped before the sort.
    fraction = (rows + 10 * math.sqrt(rows) + 10) / max(frame.count(), 1)
    return (
        frame.where(uniform_hash < fraction).orderBy(uniform_hash).limit(rows).toArrow()
    )


def assign_hash_partitions(
    rows: DataFrame,
    name: str,
    row_hash: Column,
    num_partitions: Column | int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name``, assigning each row to one of ``num_partitions`` by ``row_hash``.

    Rows with equal ``row_hash`` and ``within`` columns are duplicates. Hashing cannot separate
    them, so skewed keys are distributed round-robin, independent of the input partitioning.
    """
    keyed_df = rows.select(
        struct("*").alias("row"),
        xxhash64(row_hash, *within).alias("key"),
        pmod(row_hash, num_partitions).alias("part"),
        lit(num_partitions).alias("parts"),
    )
    skewed_keys = (
        keyed_df.groupBy("key")
        .count()
        .where(col("count") > DUPLICATES_PER_PARTITION)
        .select("key")
    )
    if not skewed_keys.isEmpty():
        skewed_keys = broadcast_if_small(materialize_temp_table(skewed_keys))
        skewed_df = keyed_df.join(skewed_keys, "key").withColumn(
            "row_no", monotonically_increasing_id()
        )
        numbered_df = running_totals(skewed_df, ["row_no"], {"turn": lit(1)}, ["key"])
        round_robin_df = numbered_df.withColumn(
            "part", expr("(part + turn_through) % parts")
        )
        keyed_df = keyed_df.join(skewed_keys, "key", "left_anti").unionByName(
            round_robin_df.select(*keyed_df.columns)
        )
    return keyed_df.select("row.*", col("part").alias(name))


def shard_count(
    spark: SparkSession, items: int, per_shard: int, *, spread: bool = True
) -> int:
    """Return a shard count that bounds shard size and is a multiple of the shuffle partition count.

    If ``spread`` is false, inputs too small to fill every partition use ``min_shard_count``.
    """
    num_partitions = shuffle_partitions(spark)
    if not spread and items < per_shard * num_partitions:
        return min_shard_count(spark, items, per_shard)
    return num_partitions * max(1, math.ceil(items / per_shard / num_partitions))


def min_shard_count(spark: SparkSession, items: int, per_shard: int) -> int:
    """Return the fewest shards that bound their size and use all cores; each costs a UDF call."""
    min_tasks = min(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
    )
    return max(min_tasks, math.ceil(items / per_shard))


def by_shard(frame: DataFrame) -> GroupedData:
    """Group rows by ``shard``, assigning shards to tasks round-robin to avoid skew from hashing."""
    return frame.repartitionById(
        shuffle_partitions(frame.sparkSession), "shard"
    ).groupBy("shard")
