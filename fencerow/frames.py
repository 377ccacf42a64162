"""Shared DataFrame helpers for caching, checkpointing and reshaping results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fencerow.functions.columns import array_literal, quoted
from fencerow.functions.missing import number_sql
from fencerow.session import get_shared_folder

# Broadcast size threshold. Each row is estimated as its text size plus ROW_BYTES of overhead.
BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = 64


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in memory or on disk for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_if_single_partition(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism unless ``frame`` already has multiple partitions."""
    if frame.rdd.getNumPartitions() > 1:
        return frame
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def unpivot_numeric(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``keep``, ``_position`` (column index) and ``_value``.

    Grouping by position needs only one small aggregate, regardless of the number of columns. One
    aggregate per column soon exceeds whole-stage codegen limits and runs several times slower.
    """
    exploded = f"posexplode(array({', '.join(map(number_sql, columns))})) AS (_position, _value)"
    return frame.selectExpr(*map(quoted, keep), exploded)


def lookup_by_position(values: Iterable[object], value_type: str) -> Column:
    """Look up a per-column constant by the ``_position`` of an ``unpivot_numeric`` row."""
    return get(array_literal(values, value_type), "_position")


def name_positions(per_position: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``_position`` with ``column_name``; unmatched columns get a row of nulls."""
    schema = "_position int, column_name string"
    names = create_small_dataframe(
        per_position.sparkSession, enumerate(columns), schema
    )
    return names.join(per_position, "_position", "left").drop("_position")


def unpivot_structs(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot same-typed struct columns into rows of ``by``, ``column_name`` and struct fields."""
    keys = [quoted(name) for name in by]
    return frame.unpivot(keys, None, "column_name", "_fields").select(
        *keys, "column_name", "_fields.*"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), frames)
