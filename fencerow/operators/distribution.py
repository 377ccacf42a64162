"""Exact per-group distribution of a numeric column, for any number and size of groups.

Rows are first aggregated to counts per distinct value. A group can still have too many distinct
values for one task, so the counts are never partitioned by group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, when

from fencerow.functions.columns import column
from fencerow.functions.missing import number
from fencerow.operators.running import running_totals

# Maximum number of distinct values from one group that a task handles at once (about 5 MB).
VALUES_PER_TASK = 100_000


def count_values(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``group`` and distinct ``value``, excluding missing values.

    ``group`` is a struct of the ``by`` columns, which makes joins on it null-safe.
    """
    group_cols = [column(key) for key in by]
    return (
        df.where(number(name).isNotNull())
        .groupBy(*group_cols, number(name).alias("_value"))
        .agg(count("*").alias("_rows"))
        .select(struct(*group_cols), "_value", "_rows")
        .toDF("group", "value", "rows")
    )


def value_distribution(counts: DataFrame) -> DataFrame:
    """Add per-group cumulative and total counts to ``count_values``, in ascending value order.

    ``rows_through`` counts the rows at or below this value and ``rows_total`` counts all rows in
    the group; ``values_through`` and ``values_total`` do the same for distinct values.
    """
    return running_totals(
        counts, ["value"], {"rows": "rows", "values": lit(1)}, by=["group"]
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate a group's ``value_distribution`` to its ``rank``-th smallest value (1-based)."""
    return F.min(when(col("rows_through") >= rank, col("value")))


def join_groups(values: DataFrame, group_stats_df: DataFrame) -> DataFrame:
    """Join a ``value_distribution`` to a per-group table on ``group`` and ``values_total``.

    To avoid skew, large groups are split into buckets and the group's row is replicated to each.
    """
    bucket_ids = explode(expr(f"sequence(0L, values_total DIV {VALUES_PER_TASK})"))
    bucketed_df = values.withColumn(
        "_slice", expr(f"values_through DIV {VALUES_PER_TASK}")
    )
    join_keys = ["group", "values_total", "_slice"]
    return bucketed_df.join(
        group_stats_df.withColumn("_slice", bucket_ids), join_keys
    ).drop("_slice")
