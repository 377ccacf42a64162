"""Read records from delimited files, and export uploads as files.

A file named ``<number>.csv`` uses that number as its ``file_id``; other files use a path hash.
Records are numbered from 1 within each file, so record keys do not depend on how files are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from fencerow.functions.delimited import BYTE_ORDER_MARK, header_fields
from fencerow.sources.delimited import (
    FILE_PATH,
    OUTCOME,
    RECORD_KEY,
    REJECTED_RECORD,
    FileLayout,
    RawRecords,
)
from fencerow.sources.store import VersionedFolder, make_folder, materialize_temp_table
from fencerow.sources.tables import TEXT
from fencerow.sources.uploads import upload_lines, upload_records

_NUMBERED_FILE = r"\A(0|-?[1-9][0-9]*)\.csv\z"
_OWN_COLUMNS = (*RECORD_KEY, FILE_PATH, REJECTED_RECORD, OUTCOME)

SMALL_FILE_SETTINGS = {
    # Spark's default open cost of 4 MB per file is far too high for text that is slow to parse:
    # it creates a separate task and Parquet output file for every few small files.
    "spark.sql.files.openCostInBytes": "128k",
    # Concurrent writers let these larger tasks write accepted and rejected records without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


@contextmanager
def packed_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to pack files into partitions by size rather than file count.

    ``spark.sql.files.maxPartitionBytes`` still applies. Explicit session settings take precedence.
    """
    unset_keys = [
        key for key in SMALL_FILE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, SMALL_FILE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one upload row with ``file_id``, ``file_path`` and ``csv_text``."""
    text_df = spark.read.text(path, wholetext=True)
    return _with_file_metadata(text_df).withColumnRenamed("value", "csv_text")


def records_by_name(
    spark: SparkSession, path: str, layout: FileLayout, multiline: bool = True
) -> RawRecords:
    """Return the records of files that share a header; a header mismatch fails the job.

    Columns are matched by name, ignoring order and case, and those not in ``layout`` are dropped.
    With ``multiline``, fields may contain line breaks and each file must fit in a task's memory.
    Without it, files may be of any size and are split across tasks.
    """
    if multiline:
        lines = upload_lines(read_files(spark, path), layout.delimiter)
    else:
        lines = _read_numbered_lines(spark, path)
    is_header = col("record_no") == 0
    names = header_fields(col("record"), layout.delimiter)
    [header] = lines.where(is_header).select(names).first() or [layout.field_names]
    header_error = raise_error(concat(lit("the header differs in "), FILE_PATH))
    is_record = when(~is_header, True).when(
        is_header & (names != lit(header)), header_error
    )
    canonical_names = {name.lower(): name for name in layout.types}
    file_layout = replace(
        layout, header=[canonical_names.get(name, name or "") for name in header]
    )
    return RawRecords(lines.where(is_record), file_layout)


def inferred_records(spark: SparkSession, path: str, delimiter: str) -> RawRecords:
    """Return the records of delimited files, inferring their schema.

    The field count and lowercased names come from the header of the lowest ``file_id`` that has
    one, and types are inferred from all well-formed records. Empty, duplicate and reserved names
    are made unique by appending underscores.
    """
    files = read_files(spark, path)
    header, types = _infer_header_and_types(files, delimiter)
    names: list[str] = []
    for name in header:
        names.append(_make_unique_name(name or "_", names))
    renames = {
        name: _make_unique_name(name, names) for name in names if name in _OWN_COLUMNS
    }
    string_layout = FileLayout(delimiter, dict.fromkeys(names, TEXT), renames)
    return upload_records(files, string_layout).with_inferred_types(types)


def export_uploads(uploads: DataFrame, path: str) -> str:
    """Write each upload byte for byte as ``<file_id>.csv`` in a new folder, and return its path.

    Spark's built-in writers append a line break, so the tasks write the files directly. Each file
    is written under a temporary name and renamed once complete, so failed or retried tasks are safe.
    """
    spark = uploads.sparkSession

    def write_version(folder: str) -> None:
        uri = make_folder(spark, folder)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, output_dir = FileSystem.from_uri(uri)
            for batch in batches:
                for file_id, text in zip(
                    batch["file_id"].to_pylist(), batch["csv_text"]
                ):
                    temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    fs.move(temp_path, f"{output_dir}/{file_id}.csv")
                yield batch.select(["file_id"])

        uploads.select("file_id", "csv_text").mapInArrow(
            write_files, "file_id bigint"
        ).count()

    return VersionedFolder(spark, path).add(write_version)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    parsed_id = regexp_extract("_metadata.file_name", _NUMBERED_FILE, 1).try_cast(
        "bigint"
    )
    path = col("_metadata.file_path")
    return df.withColumns(
        {"file_id": coalesce(parsed_id, xxhash64(path)), FILE_PATH: path}
    )


def _infer_header_and_types(
    files: DataFrame, delimiter: str
) -> tuple[list[str | None], list[Row]]:
    """In one scan, find the first header and infer types from records with the same field count."""
    lines = RawRecords(upload_lines(files, delimiter), FileLayout(delimiter, {}))
    types_by_width = (
        lines.field_types()
        .groupBy("width")
        .agg(
            expr(
                "min((first_file, header)) FILTER (WHERE header IS NOT NULL) AS earliest"
            ),
            expr(
                "collect_list((position, inferred_type)) FILTER (WHERE position >= 0) AS types"
            ),
        )
    )
    # The file's byte-order mark is already stripped; prepend one so a second is not stripped too.
    names = header_fields(concat(lit(BYTE_ORDER_MARK), "earliest.header"), delimiter)
    candidates = types_by_width.where("earliest IS NOT NULL").withColumn("names", names)
    first_row = candidates.orderBy("earliest").first()
    return (first_row.names, first_row.types) if first_row else ([], [])


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's non-empty lines and number them from 0, using per-block line offsets."""
    lines = materialize_temp_table(
        _with_file_metadata(spark.read.text(path, lineSep="\n"))
        .select(
            "file_id",
            FILE_PATH,
            col("_metadata.file_block_start").alias("block"),
            regexp_replace("value", r"\r\z", "").alias("record"),
        )
        .where("record != ''")
        .withColumn("line", monotonically_increasing_id())
    )
    start_index = F.sum("size").over(
        Window.partitionBy(FILE_PATH).orderBy("block")
    ) - col("size")
    block_offsets = materialize_temp_table(
        lines.groupBy(FILE_PATH, "block")
        .agg(count("*").alias("size"), F.min("line").alias("first_line"))
        .select(FILE_PATH, "block", (start_index - col("first_line")).alias("shift"))
    )
    return lines.join(block_offsets, [FILE_PATH, "block"], "left").selectExpr(
        "file_id", FILE_PATH, "line + shift AS record_no", "record", "false AS is_large"
    )


def _make_unique_name(name: str, existing_names: list[str]) -> str:
    while name in existing_names:
        name += "_"
    return name
