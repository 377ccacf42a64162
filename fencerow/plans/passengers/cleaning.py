"""Passenger cleaning: drop incomplete rows, impute age and text columns, and cap fares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fencerow.functions.missing import any_missing, nan_to_null
from fencerow.operators.missing import ImputerModel, MedianImputer, drop_missing
from fencerow.operators.outliers import OutlierCaps, QuantileCap
from fencerow.operators.steps import FittedStep, Step
from fencerow.session import run_concurrently
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.tables import read_table

LABEL = "survived"

# Rows with a missing value in any of these columns are dropped.
REQUIRED_COLUMNS = [
    "pclass",
    "survived",
    "name",
    "sex",
    "sibsp",
    "parch",
    "ticket",
    "fare",
    "embarked",
]

# These text columns are too sparse to require, so nulls are filled with a placeholder.
OPTIONAL_TEXT_COLUMNS = ["cabin", "boat", "destination"]
UNKNOWN_TEXT = "Unknown"

FARE_CAP_PROBABILITY = 0.95


@dataclass(eq=False)
class PassengerPreparation(FittedStep):
    """Transformer that imputes age and optional text and caps fares, without dropping rows."""

    fills: ImputerModel
    caps: OutlierCaps

    def _transform(self, passengers: DataFrame) -> DataFrame:
        return self.caps.transform(self.fills.transform(passengers))


@dataclass(eq=False)
class PassengerPreparer(Step):
    """Estimator that fits the exact median age and fare cap."""

    def _fit(self, passengers: DataFrame) -> PassengerPreparation:
        imputer, caps = run_concurrently(
            passengers.sparkSession,
            lambda: fit_fill_values(passengers),
            lambda: fit_fare_cap(passengers),
        )
        return PassengerPreparation(imputer, caps)


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers table, rename ``home_dest`` to ``destination`` and drop ``body``.

    ``body`` is only populated for passengers who died, so it would leak the label.
    """
    passengers = read_table(spark, data_dir, "passengers")
    return passengers.withColumnRenamed("home_dest", "destination").drop("body")


def filter_usable_passengers(passengers: DataFrame) -> DataFrame:
    """Keep rows that are valid for training: all required values present and a label of 0 or 1."""
    return drop_missing(passengers, REQUIRED_COLUMNS).where(col(LABEL).isin(0, 1))


def fit_fill_values(passengers: DataFrame, relative_error: float = 0.0) -> ImputerModel:
    """Fit an imputer that uses the median for age and a constant for optional text columns."""
    text_imputer = ImputerModel(
        constants=dict.fromkeys(OPTIONAL_TEXT_COLUMNS, UNKNOWN_TEXT)
    )
    return MedianImputer(["age"], relative_error).fit(passengers) | text_imputer


def fit_fare_cap(passengers: DataFrame) -> OutlierCaps:
    """Fit the fare cap using an exact quantile."""
    return QuantileCap(["fare"], FARE_CAP_PROBABILITY).fit(passengers)


def passenger_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passengers with missing required values and convert NaN ages to null."""
    complete_df = drop_missing(read_passengers(spark, data_dir), REQUIRED_COLUMNS)
    return complete_df.withColumn("age", nan_to_null(complete_df, "age"))


def passenger_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with the approximate median (0.1% rank error) and optional text with 'Unknown'."""
    passengers = read_passengers(spark, data_dir)
    was_missing = any_missing(passengers, ["age"]).alias("age_was_missing")
    flagged_df = passengers.select(
        "passenger_id", "age", was_missing, *OPTIONAL_TEXT_COLUMNS
    )
    return fit_fill_values(passengers, relative_error=0.001).transform(flagged_df)


def passenger_fare_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap all fares at the exact 95th percentile and flag the capped rows."""
    passengers = read_passengers(spark, data_dir)
    cap = fit_fare_cap(passengers)
    was_capped = cap.exceeds("fare").alias("was_capped")
    return cap.transform(passengers.select("passenger_id", "fare", was_capped))


def passenger_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``prepared_passengers`` with the valid passengers after imputation and capping."""
    output_dir = output_dir or output_folder(spark, data_dir)
    valid_df = filter_usable_passengers(read_passengers(spark, data_dir))
    prepared_df = PassengerPreparer().fit(valid_df).transform(valid_df)
    return replace_table(prepared_df, f"{output_dir}/prepared_passengers")
