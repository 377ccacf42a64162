"""Listing cleaning: type casting, missing value imputation and outlier removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fencerow.frames import create_small_dataframe
from fencerow.functions.missing import missing_count, missing_column_names
from fencerow.operators.casting import coerce_types
from fencerow.operators.missing import ImputerModel, MeanImputer, ModeImputer
from fencerow.operators.outliers import IqrFilterModel, IqrFilter
from fencerow.operators.profile import missing_counts
from fencerow.operators.steps import FittedStep, save_step
from fencerow.operators.trimming import trim_until_stable
from fencerow.session import run_concurrently
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.tables import LISTING_MEASURE_TYPES, read_table

LABEL = "price"
MEASURES = list(LISTING_MEASURE_TYPES)
CATEGORIES = ["neighbourhood_group", "neighbourhood", "room_type"]
MODEL_COLUMNS = CATEGORIES + MEASURES


@dataclass(eq=False)
class ListingPreparation(FittedStep):
    """Imputes listings with means and the joint mode, then drops rows outside the IQR bounds."""

    fills: ImputerModel
    fences: IqrFilterModel

    def _transform(self, listings: DataFrame) -> DataFrame:
        return self.fences.transform(self.fills.transform(listings))


def fit_preparation(
    listings: DataFrame, relative_error: float = 0.0
) -> ListingPreparation:
    """Fit imputers, and sequential IQR bounds on the imputed numeric columns, including price."""

    def fit_numeric_steps() -> tuple[ImputerModel, IqrFilterModel]:
        means = MeanImputer(MEASURES).fit(listings)
        iqr_model = IqrFilter(MEASURES, relative_error=relative_error).fit(
            means.transform(listings)
        )
        return means, iqr_model

    (means, iqr_model), modes = run_concurrently(
        listings.sparkSession,
        fit_numeric_steps,
        lambda: ModeImputer(CATEGORIES).fit(listings),
    )
    return ListingPreparation(means | modes, iqr_model)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing id and the columns used by the price model."""
    return read_table(spark, data_dir, "listings").select("id", *MODEL_COLUMNS)


def convert_measures(messages: DataFrame) -> DataFrame:
    """Cast the numeric columns from scraped text; values that fail strict parsing become null."""
    return coerce_types(messages, LISTING_MEASURE_TYPES)


def listing_feed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's numeric columns and drop unused columns, preserving every row."""
    feed = read_table(spark, data_dir, "listing_feed")
    return convert_measures(feed).select("message_id", *MODEL_COLUMNS)


def listing_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the means and joint mode for downstream jobs and return them with missing counts."""
    output_dir = output_dir or output_folder(spark, data_dir)
    listings = read_listings(spark, data_dir)
    means, modes = run_concurrently(
        spark,
        lambda: MeanImputer(MEASURES).fit(listings),
        lambda: ModeImputer(CATEGORIES).fit(listings),
    )
    imputer = means | modes
    save_step(spark, imputer, f"{output_dir}/listing_fill_values")
    fill_values = create_small_dataframe(
        spark,
        [
            (name, imputer.numbers.get(name), imputer.constants.get(name))
            for name in MODEL_COLUMNS
        ],
        "column_name string, fill_number double, fill_text string",
    )
    return fill_values.join(
        missing_counts(listings.drop("id")), "column_name"
    ).selectExpr(
        "column_name",
        "null_count + nan_count AS missing_count",
        "fill_number",
        "fill_text",
    )


def listing_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the unrounded column mean."""
    return _fill_and_count(read_listings(spark, data_dir), MeanImputer(MEASURES))


def listing_joint_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the three categorical columns from their most frequent complete combination."""
    return _fill_and_count(
        read_listings(spark, data_dir), ModeImputer(CATEGORIES, "joint")
    )


def listing_marginal_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each categorical column with its own mode."""
    return _fill_and_count(
        read_listings(spark, data_dir), ModeImputer(CATEGORIES, "marginal")
    )


def listing_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values, remove outliers and overwrite the prepared listings table."""
    output_dir = output_dir or output_folder(spark, data_dir)
    listings = read_listings(spark, data_dir)
    prepared_df = fit_preparation(listings).transform(listings)
    return replace_table(prepared_df, f"{output_dir}/prepared_listings")


def listing_outlier_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine listings dropped by preprocessing, with the offending column and its IQR bounds.

    ``was_filled`` flags listings dropped because of an imputed mean rather than an original value.
    """
    output_dir = output_dir or output_folder(spark, data_dir)
    listings = read_listings(spark, data_dir)
    flagged_df = listings.withColumn(
        "filled_columns", missing_column_names(listings, MEASURES)
    )
    imputed_df = MeanImputer(MEASURES).fit(listings).transform(flagged_df)
    outliers = (
        IqrFilter(MEASURES)
        .fit(imputed_df)
        .outliers(imputed_df)
        .selectExpr(
            "id",
            "breach.*",
            "find_in_set(breach.column_name, filled_columns) > 0 AS was_filled",
        )
    )
    return replace_table(outliers, f"{output_dir}/quarantined_listings")


def listing_iqr_simultaneous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's outlier columns using whole-table IQR bounds, without imputation."""
    listings = read_listings(spark, data_dir)
    iqr_model = IqrFilter(MEASURES, "simultaneous", keep_missing=True).fit(listings)
    flagged_df = listings.withColumn("outlier_columns", iqr_model.breached_columns())
    return flagged_df.selectExpr(
        "id", "outlier_columns = '' AS is_kept", "outlier_columns"
    )


def listing_iqr_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop price outliers per neighbourhood until none remain, and return a summary."""
    summary = trim_until_stable(
        read_listings(spark, data_dir), LABEL, by=["neighbourhood"]
    )
    return summary.withColumnRenamed("mean", "mean_price")


def _fill_and_count(
    listings: DataFrame, imputer: MeanImputer | ModeImputer
) -> DataFrame:
    """Return each listing's id, imputed columns and missing count before imputation."""
    missing_count_col = missing_count(listings, imputer.columns).alias("missing_count")
    return imputer.fit(listings).transform(
        listings.select("id", *imputer.columns, missing_count_col)
    )
