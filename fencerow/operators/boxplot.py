"""Box plot statistics as DataFrames, so plotting does not require collecting the raw rows.

Quartiles are interpolated, whiskers end at the outermost values within the fences, and values
strictly beyond the fences are outliers. Missing values are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, first, floor, when

from fencerow.frames import name_positions, lookup_by_position, unpivot_numeric
from fencerow.functions.fences import Fence, fence_bounds
from fencerow.operators.distribution import (
    count_values,
    join_groups,
    value_at_rank,
    value_distribution,
)
from fencerow.operators.quantiles import QUARTILE_NAMES, QUARTILES, Quantiles, quantiles


def box_stats(
    df: DataFrame, columns: Sequence[str], found: Mapping[str, Quantiles] | None = None
) -> DataFrame:
    """Return each column's value count, quartiles, whiskers and outlier counts.

    Pass precomputed interpolated quartiles as ``found`` to skip the scans that compute them.
    """
    found = found or quantiles(df, columns, interpolate=True)
    quartiles = [
        lookup_by_position(
            [found[name].values[index] for name in columns], "double"
        ).alias(label)
        for index, label in enumerate(QUARTILE_NAMES)
    ]
    return (
        _flag_outliers(df, {name: found[name] for name in columns})
        .groupBy("_position")
        .agg(
            expr("count(_value) AS value_count"),
            *quartiles,
            expr("min(_value) FILTER (WHERE direction IS NULL) AS whisker_low"),
            expr("max(_value) FILTER (WHERE direction IS NULL) AS whisker_high"),
            expr("count_if(direction = 'low') AS low_outliers"),
            expr("count_if(direction = 'high') AS high_outliers"),
        )
        .transform(name_positions, columns)
        .fillna(0, ["value_count", "low_outliers", "high_outliers"])
    )


def box_fliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct outlier values, with their direction and row count."""
    return (
        _flag_outliers(df, quantiles(df, columns, [0.25, 0.75], interpolate=True))
        .where("direction IS NOT NULL")
        .groupBy(
            lookup_by_position(columns, "string").alias("column_name"),
            col("_value").alias("flier_value"),
            "direction",
        )
        .agg(F.count("*").alias("row_count"))
    )


def grouped_box_stats(df: DataFrame, column_name: str, by: Sequence[str]) -> DataFrame:
    """Return the ``box_stats`` of one column per group, for any number and size of groups."""
    distribution = value_distribution(count_values(df, column_name, by))
    count = col("rows_total")
    quartiles = []
    for label, probability in zip(QUARTILE_NAMES, QUARTILES):
        position = 1 + probability * (count - 1)
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        quartiles.append((lower + first(position) % 1 * (upper - lower)).alias(label))
    group_quartiles = distribution.groupBy("group", "values_total").agg(*quartiles)

    value, row_count = col("value"), col("rows")
    lower, upper = fence_bounds(col("q1"), col("q3"))
    inlier = when(value.between(lower, upper), value)
    stats = (
        join_groups(distribution, group_quartiles)
        .groupBy("group", count.alias("value_count"), "q1", "median", "q3")
        .agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.sum(when(value < lower, row_count).otherwise(0)).alias("low_outliers"),
            F.sum(when(value > upper, row_count).otherwise(0)).alias("high_outliers"),
        )
    )
    return stats.select("group.*", *stats.columns[1:])


def _flag_outliers(df: DataFrame, found: Mapping[str, Quantiles]) -> DataFrame:
    """Apply ``unpivot_numeric`` and add each value's outlier ``direction``, or null for inliers."""
    fences = [Fence.around(name, q1, q3) for name, (_, (q1, *_, q3)) in found.items()]
    lower = lookup_by_position([fence.lower for fence in fences], "double")
    upper = lookup_by_position([fence.upper for fence in fences], "double")
    direction = when(col("_value") < lower, "low").when(col("_value") > upper, "high")
    return unpivot_numeric(df, list(found)).withColumn("direction", direction)
