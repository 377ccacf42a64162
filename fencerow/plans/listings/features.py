"""Feature encoding and train/test splitting for the listing price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from fencerow.functions.vectors import stored_entries
from fencerow.operators.categories import count_categories, rank_categories
from fencerow.operators.features import FEATURES_COLUMN, FeatureEncoder
from fencerow.operators.split import key_bucket, key_split
from fencerow.plans.listings.cleaning import (
    CATEGORIES,
    LABEL,
    MEASURES,
    fit_preparation,
    read_listings,
)

SPLIT_SEED = 1234


def build_listing_encoder() -> FeatureEncoder:
    """Build an encoder for the numeric columns except price, followed by one-hot categories."""
    return FeatureEncoder(
        [name for name in MEASURES if name != LABEL], CATEGORIES, "one_hot"
    )


def split_listings(listings: DataFrame) -> DataFrame:
    """Assign listings to an 80/20 train/test split by id."""
    return key_split(listings, "id", SPLIT_SEED)


def listing_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a bucket and split that are stable across runs and as the table grows."""
    split_df = split_listings(read_listings(spark, data_dir))
    return split_df.select("id", key_bucket("id", SPLIT_SEED).alias("bucket"), "side")


def listing_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical column by frequency."""
    return rank_categories(count_categories(read_listings(spark, data_dir), CATEGORIES))


def listing_feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector slot, including the standard deviation used to scale it."""
    layout = (
        build_listing_encoder().fit(_load_prepared_listings(spark, data_dir)).layout()
    )
    return layout.select("slot", "column_name", "category", "nonzero_rows", "stddev")


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each prepared listing's scaled sparse vector and return its nonzero entries."""
    prepared_df = _load_prepared_listings(spark, data_dir)
    vectors = (
        build_listing_encoder()
        .fit(prepared_df)
        .transform(prepared_df)
        .select("id", LABEL, FEATURES_COLUMN)
    )
    entries = vectors.select("id", inline_outer(stored_entries(FEATURES_COLUMN)))
    return entries.where("value != 0").withColumnRenamed("value", "scaled_value")


def _load_prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_listings(spark, data_dir)
    return fit_preparation(listings).transform(listings)
