"""Iterative per-group outlier removal, repeated until every group converges.

Operates on each group's value counts rather than on individual rows. The remaining values always
form a contiguous range of the group's sorted values, so they only need to be sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, StructType

from fencerow.frames import checkpoint_frame, union_all
from fencerow.functions.fences import IQR_MULTIPLIER, fence_bounds
from fencerow.operators.distribution import (
    VALUES_PER_TASK,
    count_values,
    join_groups,
    value_at_rank,
    value_distribution,
)

_RESULT_TYPES = {
    "rounds": "int",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "lower_fence": "double",
    "upper_fence": "double",
    "mean": "double",
}


def trim_until_stable(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    max_in_memory_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain.

    Returns one row per group: the number of ``rounds`` that removed rows, ``rows_in``,
    ``rows_out``, the final ``lower_fence`` and ``upper_fence``, and the ``mean`` of the remaining
    rows. Missing values are ignored. Groups with up to ``max_in_memory_values`` distinct values
    finish in one job. Larger groups are distributed across tasks and need one job per iteration.
    """
    value_counts = checkpoint_frame(count_values(df, value_col, by))
    is_small = col("values_total") <= max_in_memory_values
    group_sizes = value_counts.groupBy("group").agg(count("*").alias("values_total"))
    if group_sizes.where(~is_small).isEmpty():
        trimmed = [_trim_in_memory(value_counts)]
    else:
        distribution = checkpoint_frame(value_distribution(value_counts))
        trimmed = [
            _trim_in_memory(distribution.where(is_small)),
            *_trim_distributed(distribution.where(~is_small)),
        ]
    return union_all(trimmed).select("group.*", *_RESULT_TYPES)


def _trim_in_memory(value_counts: DataFrame) -> DataFrame:
    """Collect each group into a sorted array and remove outliers one Arrow batch at a time.

    The groups in a batch are concatenated, so one cumulative sum locates all their quartiles.
    A value is removed by setting its count to 0.
    """

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            sizes = batch["cells"].value_lengths().to_numpy()
            offsets = sizes.cumsum() - sizes
            rows_in = np.add.reduceat(counts, offsets)
            rounds = np.zeros(len(sizes), np.int32)
            while True:
                rows_out = np.add.reduceat(counts, offsets)
                ranks = (
                    rows_out.cumsum() - rows_out + (np.outer([1, 3], rows_out) + 3) // 4
                )
                q1, q3 = values[counts.cumsum().searchsorted(ranks)]
                lower = q1 - IQR_MULTIPLIER * (q3 - q1)
                upper = q3 + IQR_MULTIPLIER * (q3 - q1)
                is_outlier = (values < lower.repeat(sizes)) | (
                    values > upper.repeat(sizes)
                )
                if not counts[is_outlier].any():
                    break
                rounds += np.add.reduceat(counts * is_outlier, offsets) > 0
                counts = counts * ~is_outlier
            mean = (
                np.add.reduceat(np.where(counts, values, 0) * counts, offsets)
                / rows_out
            )
            results = [batch["group"], rounds, rows_in, rows_out, lower, upper, mean]
            yield pa.record_batch(results, names=["group", *_RESULT_TYPES])

    sorted_value_counts = sort_array(collect_list(struct("value", "rows"))).alias(
        "cells"
    )
    result_fields = DataType.fromDDL(", ".join(map(" ".join, _RESULT_TYPES.items())))
    schema = StructType([value_counts.schema["group"], *result_fields])
    return (
        value_counts.groupBy("group")
        .agg(sorted_value_counts)
        .mapInArrow(trim_batches, schema)
    )


def _trim_distributed(distribution: DataFrame) -> Iterator[DataFrame]:
    """Trim all groups of a ``value_distribution`` together, yielding groups as they converge."""
    active_ranges = distribution.where("values_through = 1").selectExpr(
        "group",
        "values_total",
        "0 AS rounds",
        "0L AS rows_below",
        "rows_total AS rows_left",
    )
    while not active_ranges.isEmpty():
        trimmed = checkpoint_frame(_trim_once(distribution, active_ranges))
        yield trimmed.where("rows_out = rows_left").select("group", *_RESULT_TYPES)
        active_ranges = trimmed.where("rows_out < rows_left").selectExpr(
            "group",
            "values_total",
            "rounds + 1 AS rounds",
            "rows_below_kept AS rows_below",
            "rows_out AS rows_left",
        )


def _trim_once(distribution: DataFrame, active_ranges: DataFrame) -> DataFrame:
    """Apply IQR fences to each group's ``rows_left`` sorted rows from offset ``rows_below``."""
    offset = col("rows_below")
    remaining = col("rows_left")
    lower, upper = fence_bounds(
        *[value_at_rank(offset + ceil(remaining * p)) for p in (0.25, 0.75)]
    )
    group_fences = (
        join_groups(distribution, active_ranges)
        .groupBy(*active_ranges.columns)
        .agg(lower.alias("lower_fence"), upper.alias("upper_fence"))
    )
    return (
        join_groups(distribution, group_fences)
        .where(col("rows_through").between(offset + 1, offset + remaining))
        .where("value BETWEEN lower_fence AND upper_fence")
        .groupBy(*group_fences.columns, col("rows_total").alias("rows_in"))
        .agg(
            expr("min(rows_through - rows) AS rows_below_kept"),
            expr("sum(rows) AS rows_out"),
            expr("sum(value * rows) / sum(rows) AS mean"),
        )
    )
