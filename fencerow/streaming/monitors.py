"""Running statistics on the listing feed, for detecting drift from the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from fencerow.frames import create_small_dataframe
from fencerow.functions.casts import utc_date
from fencerow.functions.fences import fence_bounds
from fencerow.operators.categories import unpivot_categories, count_categories
from fencerow.operators.metrics import regression_errors
from fencerow.operators.profile import describe, sketch_quartiles
from fencerow.operators.steps import load_or_fit
from fencerow.plans.listings.cleaning import (
    CATEGORIES,
    LABEL,
    MEASURES,
    convert_measures,
    read_listings,
)
from fencerow.plans.listings.models import PriceModel, fit_price_model
from fencerow.sources.store import new_run_folder
from fencerow.sources.tables import stream_table
from fencerow.streaming.copies import deduplicate_by_key
from fencerow.streaming.runner import run_stream
from fencerow.streaming.sinks import UpsertTable


def stream_feed_daily_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each measure's missing count and summary statistics per UTC scrape date."""
    work_dir = work_dir or new_run_folder(spark, data_dir, "feed_daily_profile")
    messages = _deduplicate_messages(
        _stream_dated_messages(spark, data_dir), "scrape_day", *MEASURES
    )
    profile = describe(messages, MEASURES, by=["scrape_day"]).drop(
        "min_text", "max_text"
    )
    return _upsert_aggregate(profile, ["scrape_day", "column_name"], work_dir)


def stream_feed_category_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track message counts per category value, and flag values absent from the listings table."""
    work_dir = work_dir or new_run_folder(spark, data_dir, "feed_category_counts")
    key_cols = ["column_name", "category"]
    messages = _deduplicate_messages(
        stream_table(spark, data_dir, "listing_feed"), "received_at", *CATEGORIES
    )
    counts = (
        unpivot_categories(messages, CATEGORIES, keep=["received_at"])
        .groupBy(*key_cols)
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    known_categories = count_categories(read_listings(spark, data_dir), CATEGORIES)
    return (
        _upsert_aggregate(counts, key_cols, work_dir)
        .join(known_categories, key_cols, "left")
        .select(*counts.columns, isnull("row_count").alias("is_unseen"))
    )


def stream_feed_price_quartiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track approximate price quartiles (1% rank error) and IQR fences per room type.

    Messages are not deduplicated, so the only state is one small quantile sketch per room type.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "feed_price_quartiles")
    messages = convert_measures(stream_table(spark, data_dir, "listing_feed"))
    quartiles = sketch_quartiles(messages, LABEL, by=["room_type"], relative_error=0.01)
    lower, upper = fence_bounds(col("q1"), col("q3"))
    price_stats = quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})
    return _upsert_aggregate(price_stats, ["room_type"], work_dir)


def stream_feed_daily_rmse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the saved random forest's daily RMSE on messages priced within its training range.

    The model is trained and saved on the first run only, so the same model scores every day.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "feed_daily_rmse")
    model = load_or_fit(
        spark,
        PriceModel,
        f"{work_dir}/model",
        lambda: fit_price_model(read_listings(spark, data_dir), hold_out=True),
    )
    is_in_range = col(LABEL).between(
        model.regressor.label_min, model.regressor.label_max
    )
    predictions = model.transform(
        _stream_dated_messages(spark, data_dir).where(is_in_range)
    )
    predictions = _deduplicate_messages(
        predictions, "scrape_day", LABEL, "prediction", "baseline"
    )
    metrics = regression_errors(predictions, LABEL, by=["scrape_day"]).selectExpr(
        "scrape_day", "test_rows AS message_count", "rmse", "baseline_rmse"
    )
    return _upsert_aggregate(metrics, ["scrape_day"], work_dir)


def _stream_dated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed messages with a non-null ``scraped_at``, adding the UTC ``scrape_day``."""
    messages = stream_table(spark, data_dir, "listing_feed").where(
        "scraped_at IS NOT NULL"
    )
    return convert_measures(messages).withColumn("scrape_day", utc_date("scraped_at"))


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``message_id``, shuffling only the required columns."""
    return deduplicate_by_key(messages.select("message_id", *columns), "message_id")


def _upsert_aggregate(
    agg_df: DataFrame, key_cols: Sequence[str], work_dir: str
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into a stored table, and return that table."""
    empty_df = create_small_dataframe(
        agg_df.sparkSession, [], f"{agg_df.schema.toDDL()}, batch_id bigint"
    )
    table = UpsertTable(
        f"{work_dir}/statistics", empty_df, key_cols, version=["batch_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    run_stream(agg_df, upsert_batch, work_dir, output_mode="update")
    return table.read().drop("batch_id")
