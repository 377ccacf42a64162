"""Passenger profiling: missing values and the distributions of age and fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.frames import create_small_dataframe
from fencerow.operators.boxplot import box_fliers, box_stats
from fencerow.operators.missing import drop_missing
from fencerow.operators.profile import missing_patterns
from fencerow.operators.quantiles import quantiles
from fencerow.plans.passengers.cleaning import (
    REQUIRED_COLUMNS,
    fit_fill_values,
    read_passengers,
)
from fencerow.sources.tables import PASSENGER_TYPES, read_table

MEASURES = ["age", "fare"]
REPORTED_PERCENTS = (25, 50, 75, 95)


def passenger_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missing-value pattern and flag the patterns whose rows would be dropped."""
    passengers = read_table(spark, data_dir, "passengers")
    return missing_patterns(passengers, list(PASSENGER_TYPES), REQUIRED_COLUMNS)


def passenger_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of age and fare, without interpolation."""
    probabilities = [percent / 100 for percent in REPORTED_PERCENTS]
    quantiles_by_column = quantiles(
        read_passengers(spark, data_dir), MEASURES, probabilities
    )
    rows = [
        (name, percent, count, value)
        for name, (count, values) in quantiles_by_column.items()
        for percent, value in zip(REPORTED_PERCENTS, values)
    ]
    schema = "column_name string, pct int, value_count bigint, quantile_value double"
    return create_small_dataframe(spark, rows, schema)


def passenger_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for imputed ages and uncapped fares over complete rows."""
    return box_stats(_load_imputed_passengers(spark, data_dir), MEASURES)


def passenger_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and fare outliers beyond the whiskers of ``passenger_box_stats``."""
    return box_fliers(_load_imputed_passengers(spark, data_dir), MEASURES)


def _load_imputed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_df = drop_missing(read_passengers(spark, data_dir), REQUIRED_COLUMNS)
    return fit_fill_values(complete_df).transform(complete_df)
