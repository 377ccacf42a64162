"""Cleaning the campaign customer data: metadata columns, missing incomes and outliers.

Source exports overlap, so the data contains duplicate rows and ids. No step here deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from fencerow.functions.missing import any_missing
from fencerow.operators.missing import drop_missing, filter_missing
from fencerow.operators.outliers import IqrFilter
from fencerow.sources.tables import CUSTOMER_TRAIT_TYPES, read_table

LABEL = "response"
METADATA_COLUMNS = ["z_costcontact", "z_revenue"]
CATEGORIES = ["education", "marital_status"]
NUMERIC_FEATURES = [name for name in CUSTOMER_TRAIT_TYPES if name not in CATEGORIES]

# complain is a rare 0/1 flag, so IQR filtering would remove every customer who complained.
OUTLIER_FEATURES = [name for name in NUMERIC_FEATURES if name != "complain"]


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers who received a campaign offer."""
    return read_table(spark, data_dir, "campaign_customers")


def remove_outliers(customers: DataFrame) -> DataFrame:
    """Remove outliers by applying exact IQR fences to each feature sequentially."""
    return IqrFilter(OUTLIER_FEATURES).fit(customers).transform(customers)


def is_usable(customers: DataFrame) -> Column:
    """Return a predicate matching rows with no missing features and a response of 0 or 1."""
    return ~any_missing(customers, NUMERIC_FEATURES + CATEGORIES) & col(LABEL).isin(
        0, 1
    )


def filter_usable_customers(customers: DataFrame) -> DataFrame:
    """Return the customers with complete features and a valid label."""
    return customers.where(is_usable(customers))


def campaign_missing_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose income is null or NaN, for review before they are dropped."""
    other_features = [name for name in CUSTOMER_TRAIT_TYPES if name != "income"]
    return filter_missing(read_customers(spark, data_dir), ["income"]).select(
        "id", isnan("income").alias("income_is_nan"), *other_features, LABEL
    )


def campaign_drop_missing_income(
    spark: SparkSession, data_dir: str, target: str = "income"
) -> DataFrame:
    """Drop metadata columns and rows missing a value in column ``target`` (case-insensitive)."""
    return drop_missing(
        read_customers(spark, data_dir).drop(*METADATA_COLUMNS), [target]
    )


def campaign_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers with missing income, then apply sequential IQR outlier removal."""
    return remove_outliers(campaign_drop_missing_income(spark, data_dir))


def campaign_iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate sequential IQR fences (1% rank error) and the rows removed by each."""
    customers = campaign_drop_missing_income(spark, data_dir)
    return (
        IqrFilter(OUTLIER_FEATURES, relative_error=0.01)
        .fit(customers)
        .attrition(customers)
    )
