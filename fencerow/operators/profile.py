"""Data profiling: missing value counts and per-column distribution statistics.

Each profile returns one typed row per column and shares its scans across all columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import StringType

from fencerow.frames import (
    lookup_by_position,
    unpivot_structs,
    unpivot_numeric,
    create_small_dataframe,
    union_all,
)
from fencerow.functions.columns import column, numeric_columns, quoted, resolve_names
from fencerow.functions.missing import (
    any_missing,
    is_floating_column,
    missing_column_names,
    number,
)
from fencerow.operators.quantiles import QUARTILE_NAMES, QUARTILES, Quantiles, quantiles


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and NaNs in every column. All counts are zero for an empty table."""

    def build_counts_sql(name: str) -> str:
        nan_count_sql = (
            f"count_if(isnan({quoted(name)}))" if is_floating_column(df, name) else "0L"
        )
        return f"""struct(
            count(*) AS row_count,
            count(*) - count({quoted(name)}) AS null_count,
            {nan_count_sql} AS nan_count
        ) AS {quoted(name)}"""

    return unpivot_structs(df.selectExpr(*map(build_counts_sql, df.columns)))


def missing_patterns(
    df: DataFrame, columns: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Count rows by which ``columns`` are missing, and flag patterns missing a required column."""
    return (
        df.groupBy(
            missing_column_names(df, columns).alias("missing_columns"),
            any_missing(df, required_cols).alias("would_drop"),
        )
        .agg(F.count("*").alias("row_count"))
        .select("missing_columns", "row_count", "would_drop")
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics per column and ``by`` group, reading each column once.

    Every column gets ``missing_count`` and ``value_count``. Numeric columns also get ``mean``, the
    sample ``stddev``, ``min_value`` and ``max_value``; string columns get ``min_text`` and
    ``max_text`` in code point order. Missing values are excluded from all statistics. Grouped
    statistics on numeric columns also support streaming input.
    """
    by = resolve_names(df, by)
    names = [
        name for name in resolve_names(df, columns or df.columns) if name not in by
    ]
    numeric_cols = [name for name in names if name in numeric_columns(df)]
    non_numeric_cols = [name for name in names if name not in numeric_cols]
    stats_dfs = (
        [_describe_numeric_columns(df, numeric_cols, by)] if numeric_cols else []
    )
    stats_dfs += (
        [_describe_non_numeric_columns(df, non_numeric_cols, by)]
        if non_numeric_cols
        else []
    )
    if by:
        return union_all(stats_dfs)
    # Empty input produces no groups, so left join to ensure every column is still reported.
    column_names_df = create_small_dataframe(
        df.sparkSession, zip(names), "column_name string"
    )
    summary_df = column_names_df.join(union_all(stats_dfs), "column_name", "left")
    return summary_df.fillna(0, ["missing_count", "value_count"])


def compute_quartile_table(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> DataFrame:
    """Return each column's ``value_count``, ``q1``, ``median`` and ``q3``, without interpolation."""
    return _quartiles_to_dataframe(
        df.sparkSession, quantiles(df, columns, relative_error=relative_error)
    )


def sketch_quartiles(
    df: DataFrame, name: str, by: Sequence[str], relative_error: float = 0.01
) -> DataFrame:
    """Estimate a column's quartiles per group from mergeable sketches. Supports streaming input."""
    # Sketches are re-merged on every micro-batch, so use ten times the requested accuracy.
    accuracy = math.ceil(10 / relative_error)
    value = number(name)
    quartiles = percentile_approx(value, list(QUARTILES), accuracy)
    return (
        df.where(value.isNotNull())
        .groupBy(*map(column, by))
        .agg(
            F.count(value).alias("value_count"),
            *[quartiles[i].alias(label) for i, label in enumerate(QUARTILE_NAMES)],
        )
    )


def summarize(
    df: DataFrame,
    relative_error: float = 0.0001,
    found: Mapping[str, Quantiles] | None = None,
) -> DataFrame:
    """Return summary statistics for every column, including quartiles for numeric columns.

    Pass precomputed quartiles as ``found`` to skip the scans that compute them.
    """
    found = found or quantiles(df, numeric_columns(df), relative_error=relative_error)
    quartiles_df = _quartiles_to_dataframe(df.sparkSession, found).drop("value_count")
    numeric_stats = ["mean", "stddev", "min_value", "q1", "median", "q3", "max_value"]
    return (
        describe(df)
        .join(quartiles_df, "column_name", "left")
        .select("column_name", "value_count", *numeric_stats, "min_text", "max_text")
    )


def _quartiles_to_dataframe(
    spark: SparkSession, quartiles: Mapping[str, Quantiles]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(name, count, *values) for name, (count, values) in quartiles.items()],
        "column_name string, value_count bigint, q1 double, median double, q3 double",
    )


def _describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        "count(*) - count(_value) AS missing_count",
        "count(_value) AS value_count",
        "avg(_value) AS mean",
        "stddev_samp(_value) AS stddev",
        "min(_value) AS min_value",
        "max(_value) AS max_value",
        "string(null) AS min_text",
        "string(null) AS max_text",
    ]
    name_col = lookup_by_position(columns, "string").alias("column_name")
    return (
        unpivot_numeric(df, columns, keep=by)
        .groupBy(*map(column, by), "_position")
        .agg(name_col, *map(expr, agg_exprs))
        .drop("_position")
    )


def _describe_non_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate non-numeric columns separately, since string min/max cannot use hash aggregation."""

    def build_stats_struct(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        quoted_name = quoted(name)
        min_sql, max_sql = (
            (f"min({quoted_name})", f"max({quoted_name})")
            if is_string
            else ("null", "null")
        )
        return expr(f"""struct(
                count(*) - count({quoted_name}) AS missing_count,
                count({quoted_name}) AS value_count,
                double(null) AS mean,
                double(null) AS stddev,
                double(null) AS min_value,
                double(null) AS max_value,
                string({min_sql}) AS min_text,
                string({max_sql}) AS max_text
            ) AS {quoted_name}""")

    return unpivot_structs(
        df.groupBy(*map(column, by)).agg(*map(build_stats_struct, columns)), by
    )
