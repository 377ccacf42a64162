"""Exploratory profiling of the campaign customer data before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fencerow.frames import create_small_dataframe
from fencerow.functions.columns import numeric_columns
from fencerow.operators.boxplot import box_fliers, box_stats
from fencerow.operators.correlation import correlations
from fencerow.operators.metrics import column_aucs, roc_curve
from fencerow.operators.profile import describe, summarize
from fencerow.operators.split import TEST, TRAIN
from fencerow.plans.campaign.cleaning import (
    METADATA_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    read_customers,
    filter_usable_customers,
)
from fencerow.plans.campaign.features import split_customers


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every column: count, mean, stddev, min, max and quartiles (0.01% rank error)."""
    return summarize(read_customers(spark, data_dir), relative_error=0.0001)


def campaign_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the raw numeric columns, excluding id and metadata."""
    customers = read_customers(spark, data_dir)
    return box_stats(
        customers, numeric_columns(customers, exclude=["id", *METADATA_COLUMNS])
    )


def campaign_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outliers to plot beyond the whiskers computed by ``campaign_box_stats``."""
    customers = read_customers(spark, data_dir)
    return box_fliers(
        customers, numeric_columns(customers, exclude=["id", *METADATA_COLUMNS])
    )


def campaign_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response rate and each numeric feature between the training and test sets."""
    response = col(LABEL)
    split_df = split_customers(read_customers(spark, data_dir))
    split_df = split_df.withColumn(LABEL, when(response.isin(0, 1), response))
    # Add a null placeholder row per split so that an empty split still appears in the report.
    placeholders = create_small_dataframe(spark, [(TRAIN,), (TEST,)], "side string")
    padded_df = split_df.unionByName(placeholders, allowMissingColumns=True)
    statistics = describe(padded_df, [*NUMERIC_FEATURES, LABEL], by=["side"])
    return statistics.select("side", "column_name", "value_count", "mean", "stddev")


def campaign_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC; below 0.5 means an inverse relationship."""
    return column_aucs(read_customers(spark, data_dir), LABEL, NUMERIC_FEATURES)


def campaign_income_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve using income as the score, as a baseline for the model."""
    return roc_curve(read_customers(spark, data_dir), LABEL, "income")


def campaign_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations on usable customers to find redundant columns."""
    customers = filter_usable_customers(read_customers(spark, data_dir))
    return correlations(customers, [*NUMERIC_FEATURES, LABEL])
