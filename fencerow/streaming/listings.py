"""Streaming jobs that ingest uploaded listing files, and clean and upsert scraped listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fencerow.frames import cached, create_small_dataframe
from fencerow.functions.missing import nan_to_null
from fencerow.operators.steps import load_or_fit
from fencerow.plans.listings.cleaning import (
    MEASURES,
    MODEL_COLUMNS,
    ListingPreparation,
    convert_measures,
    fit_preparation,
    read_listings,
)
from fencerow.sources.delimited import accepted_records, rejected_records
from fencerow.sources.store import new_run_folder
from fencerow.sources.tables import LISTING_TYPES, read_table, stream_table
from fencerow.sources.uploads import UPLOAD_LAYOUTS, upload_records
from fencerow.streaming.copies import deduplicate_by_key
from fencerow.streaming.runner import run_stream
from fencerow.streaming.sinks import AppendOnlyTable, UpsertTable


def stream_listing_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each new upload's valid records to a typed table, and quarantine malformed ones.

    Returns row counts and the price total per file, computed from the written tables.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "listing_file_ingest")
    layout = UPLOAD_LAYOUTS["listing_files"]
    uploads = stream_table(spark, data_dir, "listing_files")
    empty_uploads = create_small_dataframe(spark, [], uploads.schema.toDDL())
    parsed = upload_records(empty_uploads, layout).parse_small_files()
    loaded = AppendOnlyTable(
        spark, f"{work_dir}/listings", accepted_records(parsed).schema
    )
    quarantine = AppendOnlyTable(
        spark, f"{work_dir}/quarantine", rejected_records(parsed).schema
    )
    file_metadata = AppendOnlyTable(
        spark, f"{work_dir}/files", uploads.drop("csv_text").schema
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw = upload_records(batch_df, layout)
        with cached(raw.parse_small_files()) as small, cached(
            raw.parse_deferred(small)
        ) as large:
            records = small.unionByName(large)
            loaded.append(accepted_records(records), batch_id)
            quarantine.append(rejected_records(records), batch_id)
        file_metadata.append(batch_df.drop("csv_text"), batch_id)

    run_stream(uploads, ingest_batch, work_dir)
    loaded_counts = (
        loaded.read()
        .groupBy("file_id")
        .agg(
            count("*").alias("loaded_rows"),
            count("price").alias("priced_rows"),
            F.sum("price").alias("price_sum"),
        )
    )
    rejected_counts = (
        quarantine.read().groupBy("file_id").agg(count("*").alias("rejected_rows"))
    )
    return (
        file_metadata.read()
        .join(loaded_counts, "file_id", "left")
        .join(rejected_counts, "file_id", "left")
        .select("file_id", "loaded_rows", "rejected_rows", "priced_rows", "price_sum")
        .fillna(0)
    )


def stream_feed_prepare(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the listing preprocessing to each scrape and route it to a prepared or quarantine table.

    Returns the union of both; ``outlier_column`` names the first measure outside its IQR fences.
    The preprocessing is fitted and saved on the first run only, and is never refitted on the feed.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "feed_prepare")
    preprocessor = load_or_fit(
        spark,
        ListingPreparation,
        f"{work_dir}/preparation",
        lambda: fit_preparation(read_listings(spark, data_dir)),
    )
    messages = convert_measures(stream_table(spark, data_dir, "listing_feed"))
    messages = deduplicate_by_key(
        messages.select("message_id", "id", *MODEL_COLUMNS), "message_id"
    )
    outlier_column = preprocessor.fences.first_breach()["column_name"]
    flagged_df = preprocessor.fills.transform(messages).withColumn(
        "outlier_column", outlier_column
    )
    prepared = AppendOnlyTable(spark, f"{work_dir}/prepared", flagged_df.schema)
    quarantine = AppendOnlyTable(spark, f"{work_dir}/quarantine", flagged_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            prepared.append(batch_df.where("outlier_column IS NULL"), batch_id)
            quarantine.append(batch_df.where("outlier_column IS NOT NULL"), batch_id)

    run_stream(flagged_df, route_batch, work_dir)
    return prepared.read().unionByName(quarantine.read())


def stream_listing_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scrape of each listing into a stored copy of the listings table.

    The scrape with the latest ``scraped_at`` replaces the whole row; the highest ``message_id``
    breaks ties. Both are stored with the row, so duplicate or stale scrapes cannot overwrite it.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "listing_upsert")
    version = ["scraped_at", "message_id"]
    listings = read_table(spark, data_dir, "listings")
    initial = listings.withColumns(
        {name: nan_to_null(listings, name) for name in MEASURES}
    )
    initial = initial.selectExpr(
        "*", "timestamp(null) AS scraped_at", "bigint(null) AS message_id"
    )
    table = UpsertTable(f"{work_dir}/listings", initial, ["id"], version)
    messages = stream_table(spark, data_dir, "listing_feed").where("id IS NOT NULL")
    run_stream(
        convert_measures(messages).select(*LISTING_TYPES, *version),
        table.merge,
        work_dir,
    )
    return table.read().drop("scraped_at")
