"""Data profiling for the listings and their feed before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.operators.boxplot import grouped_box_stats
from fencerow.operators.casting import cast_losses
from fencerow.operators.categories import mark_top_combination
from fencerow.operators.drift import stability_indexes
from fencerow.operators.profile import describe, compute_quartile_table
from fencerow.plans.listings.cleaning import (
    CATEGORIES,
    LABEL,
    MEASURES,
    listing_feed_cast,
    read_listings,
)
from fencerow.sources.tables import LISTING_MEASURE_TYPES, read_table


def listing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min and max of each listing column."""
    return describe(read_table(spark, data_dir, "listings")).drop("missing_count")


def listing_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column with at most 1% rank error."""
    return compute_quartile_table(
        read_listings(spark, data_dir), MEASURES, relative_error=0.01
    )


def listing_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by district, neighbourhood and room type, and flag the largest group."""
    return mark_top_combination(read_listings(spark, data_dir), CATEGORIES)


def listing_price_box_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price in each neighbourhood."""
    return grouped_box_stats(
        read_listings(spark, data_dir), LABEL, by=["neighbourhood"]
    )


def listing_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped values each cast turns into null, with the most frequent invalid value."""
    return cast_losses(
        read_table(spark, data_dir, "listing_feed"), LISTING_MEASURE_TYPES
    )


def listing_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model column's drift from the listings to the feed to decide when to retrain."""
    # Duplicate messages are identical rows; deduplicate so each message is counted once.
    messages = listing_feed_cast(spark, data_dir).distinct()
    drift = stability_indexes(
        read_listings(spark, data_dir), messages, MEASURES, CATEGORIES
    )
    renames = {"stored_missing": "listing_missing", "arrived_missing": "feed_missing"}
    return drift.withColumnsRenamed(renames)
