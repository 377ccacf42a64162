"""Data quality checks across all uploads and modelling tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fencerow.frames import union_all
from fencerow.operators.profile import missing_counts
from fencerow.sources.delimited import FileLayout
from fencerow.sources.tables import read_table
from fencerow.sources.uploads import (
    UPLOAD_LAYOUTS,
    audit_uploads,
    broken_records,
    infer_upload_schema,
)

MODELLING_TABLES = ("campaign_customers", "listings", "passengers")


def file_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, short, long and multi-line records per upload, to check files before loading."""
    return _check_uploads(spark, data_dir, audit_uploads)


def file_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed records (too few or too many fields) so they can be fixed upstream."""
    return _check_uploads(spark, data_dir, broken_records)


def file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each upload type; one nonconforming value can change a column's type."""
    return _check_uploads(spark, data_dir, infer_upload_schema)


def column_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in every column of the three modelling tables."""
    return _union_table_reports(
        {
            table: missing_counts(read_table(spark, data_dir, table))
            for table in MODELLING_TABLES
        }
    )


def _check_uploads(
    spark: SparkSession,
    data_dir: str,
    check_fn: Callable[[DataFrame, FileLayout], DataFrame],
) -> DataFrame:
    reports = {
        table: check_fn(read_table(spark, data_dir, table), layout)
        for table, layout in UPLOAD_LAYOUTS.items()
    }
    return _union_table_reports(reports)


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            report.select(lit(table).alias("table_name"), "*")
            for table, report in reports.items()
        ]
    )
