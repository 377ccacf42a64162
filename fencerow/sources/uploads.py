"""Parse, audit and infer schemas for uploads: delimited files stored one per row in ``csv_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from fencerow.frames import create_small_dataframe, repartition_if_single_partition
from fencerow.functions.delimited import header_fields, split_records
from fencerow.sources.delimited import FileLayout, RawRecords
from fencerow.sources.tables import (
    CUSTOMER_TYPES,
    LISTING_TYPES,
    PASSENGER_TYPES,
    read_table,
)

UPLOAD_LAYOUTS = {
    "campaign_files": FileLayout(";", CUSTOMER_TYPES),
    "listing_files": FileLayout(",", LISTING_TYPES),
    "passenger_files": FileLayout(
        ",",
        {
            name.replace("home_dest", "home.dest"): dtype
            for name, dtype in PASSENGER_TYPES.items()
        },
        renames={"home.dest": "destination"},
    ),
}

# An upload up to this size is parsed by the task that reads it, without a shuffle.
LARGE_UPLOAD_BYTES = 4 * 2**20


def read_upload_records(spark: SparkSession, data_dir: str, table: str) -> RawRecords:
    """Read the raw records of an upload table."""
    return upload_records(read_table(spark, data_dir, table), UPLOAD_LAYOUTS[table])


def upload_records(uploads: DataFrame, layout: FileLayout) -> RawRecords:
    """Return the records of all uploads, excluding headers; fields are mapped by position."""
    return RawRecords(
        upload_lines(uploads, layout.delimiter).where("record_no > 0"), layout
    )


def upload_lines(uploads: DataFrame, delimiter: str) -> DataFrame:
    """Return one row per ``record``; the header is ``record_no`` 0, and empty files yield nulls."""
    records = posexplode_outer(split_records(col("csv_text"), delimiter))
    return (
        repartition_if_single_partition(uploads, "file_id")
        .withColumn("is_large", octet_length("csv_text") > LARGE_UPLOAD_BYTES)
        .select("*", records.alias("record_no", "record"))
        .drop("csv_text")
    )


def audit_uploads(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Count records per upload: total, valid, with too few or too many fields, and multiline."""
    # Keep headers and empty files so that every upload gets an output row.
    lines = RawRecords(upload_lines(uploads, layout.delimiter), layout)

    def classify_record(fields: Column) -> Column:
        is_multiline = col("record").contains("\n").alias("is_multiline")
        finding = struct(lines.surplus(fields).alias("surplus"), is_multiline)
        return when(col("record_no") > 0, finding)

    conditions = {
        "record_count": "finding IS NOT NULL",
        "good_records": "finding.surplus = 0",
        "short_records": "finding.surplus < 0",
        "long_records": "finding.surplus > 0",
        "multiline_records": "finding.is_multiline",
    }
    aggs = [
        expr(f"sum(if({cond}, records, 0)) AS {name}")
        for name, cond in conditions.items()
    ]
    group_cols = ["file_id", "file_name"]
    return (
        lines.count_findings(classify_record, group_cols)
        .groupBy(*group_cols)
        .agg(*aggs)
    )


def broken_records(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the key, ``surplus_fields`` and raw text of each record that loading would reject."""
    records = upload_records(uploads, layout)

    def check_field_count(fields: Column) -> Column:
        field_count_diff = records.surplus(fields)
        details = struct(
            "record_no", field_count_diff.alias("surplus_fields"), "record"
        )
        return when(field_count_diff != 0, details)

    findings = records.count_findings(check_field_count, ["file_id"])
    return findings.where("finding IS NOT NULL").select("file_id", "finding.*")


def infer_upload_schema(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each field's ``column_name``, ``inferred_type`` and non-empty ``value_count``.

    Names come from the first upload's header. Each type is the narrowest that fits the values of
    all well-formed records. Only the delimiter and field count of ``layout`` are used.
    """
    first_upload = uploads.where(
        col("file_id") == uploads.agg(F.min("file_id")).first()[0]
    )
    names = posexplode(header_fields(col("csv_text"), layout.delimiter))
    positions = create_small_dataframe(
        uploads.sparkSession, zip(range(len(layout.types))), "position int"
    )
    return (
        positions.join(
            first_upload.select(names.alias("position", "name")), "position", "left"
        )
        .join(upload_records(uploads, layout).field_types(), "position", "left")
        .selectExpr(
            "position + 1 AS field_no",
            "name AS column_name",
            "coalesce(inferred_type, 'string') AS inferred_type",
            "coalesce(value_count, 0) AS value_count",
        )
    )
