"""Load uploaded files into typed tables.

Duplicate records and re-uploaded files are not deduplicated. Records with the wrong field count
are quarantined, and numeric fields that fail strict parsing become null.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import ArrayType, DataType

from fencerow.frames import union_all
from fencerow.functions.columns import column
from fencerow.session import run_concurrently
from fencerow.sources.delimited import FileLayout, accepted_records
from fencerow.sources.files import export_uploads, inferred_records, packed_small_files
from fencerow.sources.store import output_folder
from fencerow.sources.tables import BIGINT, DOUBLE, INT, TEXT, read_table
from fencerow.sources.uploads import UPLOAD_LAYOUTS, read_upload_records


def campaign_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the semicolon-delimited campaign exports."""
    return _load(spark, data_dir, "campaign_files", output_dir)


def listing_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the listing uploads, preserving multiline names and full id precision."""
    return _load(spark, data_dir, "listing_files", output_dir)


def passenger_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the passenger lists, renaming the dotted ``home.dest`` column to ``destination``."""
    return _load(spark, data_dir, "passenger_files", output_dir)


def file_inferred_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each upload table to a directory and load it with schema inference.

    The tables have different schemas, so each record's values are returned in one array per type.
    """
    output_dir = output_dir or output_folder(spark, data_dir)

    def load_table(table: str) -> DataFrame:
        uploads = read_table(spark, data_dir, table)
        export_dir = export_uploads(uploads, f"{output_dir}/exported_{table}")
        records = inferred_records(spark, export_dir, UPLOAD_LAYOUTS[table].delimiter)
        layout = records.layout
        types = ",".join(
            f"{name}:{dtype.simpleString()}" for name, dtype in layout.types.items()
        )
        return accepted_records(records.load(f"{output_dir}/inferred_{table}")).select(
            lit(table).alias("table_name"),
            "file_id",
            col("record_no").cast("bigint"),
            lit(types).alias("column_types"),
            _pack_columns_by_type(layout, BIGINT, INT).alias("integer_values"),
            _pack_columns_by_type(layout, DOUBLE).alias("double_values"),
            _pack_columns_by_type(layout, TEXT).alias("text_values"),
        )

    with packed_small_files(spark):
        return union_all(
            run_concurrently(
                spark, *[partial(load_table, table) for table in UPLOAD_LAYOUTS]
            )
        )


def _load(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or output_folder(spark, data_dir)
    loaded_df = read_upload_records(spark, data_dir, table).load(
        f"{output_dir}/loaded_{table}"
    )
    return accepted_records(loaded_df).drop("record_no")


def _pack_columns_by_type(layout: FileLayout, *dtypes: DataType) -> Column:
    """Pack the columns matching ``dtypes`` into an array, cast to the first of those types."""
    names = [
        layout.renames.get(name, name)
        for name, dtype in layout.types.items()
        if dtype in dtypes
    ]
    return array(*map(column, names)).cast(ArrayType(dtypes[0]))
