"""Parse delimited records into typed columns and write them to a table.

Files on disk and uploads stored in a table are both represented as ``RawRecords``. Parsing yields
``file_id``, ``record_no``, the typed columns, and ``rejected_record``, which holds the raw text of
a record with the wrong field count and is null otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType

from fencerow.functions.casts import INFERRED_TYPES, narrowest_type, parse_number
from fencerow.functions.delimited import split_fields
from fencerow.sources.store import DEFERRED, replace_table_in_two_steps

RECORD_KEY = ("file_id", "record_no")
FILE_PATH = "file_path"
REJECTED_RECORD = "rejected_record"
OUTCOME = "outcome"

# Large files are repartitioned across tasks in chunks of this many consecutive records.
RECORDS_PER_RUN = 1024

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
QUOTING_OPTIONS = {"quote": '"', "escape": '"'}


@dataclass(frozen=True)
class FileLayout:
    """A delimited file format: its delimiter, the fields to load with their types, and renames.

    ``header`` lists all fields in file order. It can be omitted if ``types`` already does.
    """

    delimiter: str
    types: Mapping[str, DataType]
    renames: Mapping[str, str] = field(default_factory=dict)
    header: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(self.delimiter.encode()) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")
        if unknown_cols := [
            name for name in self.types if name not in self.field_names
        ]:
            raise ValueError(
                f"no column {', '.join(unknown_cols)} among {', '.join(self.header)}"
            )

    @property
    def field_names(self) -> list[str]:
        return list(self.header or self.types)

    def typed_columns(self, fields: str) -> list[Column]:
        """Extract, cast and rename the configured fields from the ``fields`` array column."""
        raw_cols = [get(fields, self.field_names.index(name)) for name in self.types]
        return [
            _cast_text(raw_col, data_type).alias(self.renames.get(name, name))
            for raw_col, (name, data_type) in zip(raw_cols, self.types.items())
        ]


@dataclass(frozen=True)
class RawRecords:
    """Records extracted from delimited files but not yet split into fields.

    ``lines`` contains ``file_id``, ``record_no``, the raw ``record`` text, an ``is_large`` flag for
    the source file and, for files on disk, ``file_path``. Field splitting is the expensive step.
    Each method scans the files once, parses small files without a shuffle, and shuffles only the
    records of large files, so that no single task has to parse an entire large file.
    """

    lines: DataFrame
    layout: FileLayout

    def load(self, path: str) -> DataFrame:
        """Overwrite the table at ``path`` with all records and return the written table.

        Valid rows go to the ``outcome=accepted`` partition, malformed ones to ``outcome=rejected``.
        """
        staged_df = self.parse_small_files()
        return replace_table_in_two_steps(staged_df, path, OUTCOME, self.parse_deferred)

    def parse_small_files(self) -> DataFrame:
        """Parse records from small files; keep large-file records as raw text, marked deferred."""
        return self._parse(self.lines)

    def parse_deferred(self, staged_df: DataFrame) -> DataFrame:
        """Repartition and parse the records that ``parse_small_files`` deferred."""
        lines = staged_df.where(col(OUTCOME) == DEFERRED).selectExpr(
            *self._origin(), f"{REJECTED_RECORD} AS record", "false AS is_large"
        )
        return self._parse(
            lines.repartition("file_id", expr(f"record_no DIV {RECORDS_PER_RUN}"))
        )

    def count_findings(
        self, finding_fn: Callable[[Column], Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return partial ``records`` counts per ``by`` and ``finding``, which the caller must sum.

        ``finding_fn`` receives a record's fields and may also read ``record`` and ``record_no``.
        Large-file records are redistributed by the aggregation's shuffle and evaluated after it.
        ``first_file`` is the minimum ``file_id`` among the records counted in each row.
        """

        def add_finding(
            lines: DataFrame, should_parse: Column, fallback: Column
        ) -> DataFrame:
            parsed_df = lines.withColumn("fields", when(should_parse, self._fields()))
            finding_col = when(should_parse, finding_fn(col("fields"))).otherwise(
                fallback
            )
            return parsed_df.withColumn("finding", finding_col)

        is_large = col("is_large")
        deferred_cols = [
            when(is_large, col(name)).alias(name) for name in ("record_no", "record")
        ]
        counts_df = (
            add_finding(self.lines, ~is_large, lit(None))
            .groupBy(*by, "finding", is_large, *deferred_cols)
            .agg(count("*").alias("records"), F.min("file_id").alias("first_file"))
        )
        return add_finding(counts_df, is_large, col("finding")).select(
            *by, "finding", "records", "first_file"
        )

    def field_types(self) -> DataFrame:
        """Return the ``inferred_type`` and non-empty ``value_count`` for each field ``position``.

        The type is the narrowest that fits all well-formed records, or null if there are no values.
        If the layout has no fields yet, types are inferred separately per ``width`` (field count).
        A ``header`` is excluded from inference; its row has a null position and its ``first_file``.
        """
        is_header = col("record_no") == 0

        def infer_record_schema(fields: Column) -> Column:
            record_schema = struct(
                array_size(fields).alias("width"),
                when(is_header, col("record")).alias("header"),
                when(~is_header, transform(fields, narrowest_type)).alias("types"),
            )
            return (
                when(self.surplus(fields) == 0, record_schema)
                if self.layout.field_names
                else record_schema
            )

        return (
            self.count_findings(infer_record_schema)
            .select("*", "finding.width", "finding.header")
            .select("*", posexplode_outer("finding.types").alias("position", "type"))
            .groupBy("width", "header", "position")
            .agg(
                get(lit(list(INFERRED_TYPES)), F.max("type")).alias("inferred_type"),
                expr("sum(if(type IS NULL, 0, records)) AS value_count"),
                F.min("first_file").alias("first_file"),
            )
        )

    def with_inferred_types(self, known: Sequence[Row] | None = None) -> RawRecords:
        """Return a copy whose layout uses the inferred types; empty columns default to string.

        Pass previously collected ``field_types`` rows as ``known`` to avoid scanning the files.
        """
        rows = self.field_types().collect() if known is None else known
        types_by_position = {row.position: row.inferred_type for row in rows}
        types = {
            name: DataType.fromDDL(types_by_position.get(position) or "string")
            for position, name in enumerate(self.layout.field_names)
        }
        return replace(self, layout=replace(self.layout, types=types))

    def surplus(self, fields: Column) -> Column:
        """Return a record's field count minus the expected field count."""
        return array_size(fields) - len(self.layout.field_names)

    def _origin(self) -> list[str]:
        return [name for name in (*RECORD_KEY, FILE_PATH) if name in self.lines.columns]

    def _fields(self) -> Column:
        return split_fields(col("record"), self.layout.delimiter)

    def _parse(self, lines: DataFrame) -> DataFrame:
        is_large = col("is_large")
        is_valid = self.surplus(col("fields")) == 0
        outcome = (
            when(is_large, DEFERRED).when(is_valid, "accepted").otherwise("rejected")
        )
        return lines.withColumn("fields", when(~is_large, self._fields())).select(
            *self._origin(),
            *self.layout.typed_columns("fields"),
            when(is_large | ~is_valid, col("record")).alias(REJECTED_RECORD),
            outcome.alias(OUTCOME),
        )


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    schema: StructType | str | None = None,
    *,
    infer_types: bool = False,
    multiline: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read files with a header; columns are strings unless ``schema`` or ``infer_types`` is set.

    Schema inference costs an extra scan. ``multiline`` preserves quoted line breaks but reads each
    file in a single task; disable it for very large files that have none. ``options`` are passed
    to Spark's CSV reader.
    """
    reader = spark.read.options(
        header=True,
        sep=delimiter,
        inferSchema=infer_types,
        multiLine=multiline,
        **QUOTING_OPTIONS,
    )
    return reader.options(**options).csv(path, schema)


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the key and typed columns of the well-formed records."""
    return records.where(col(OUTCOME) == "accepted").drop(
        FILE_PATH, REJECTED_RECORD, OUTCOME
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the key and raw text of the malformed records, plus the path for files on disk."""
    metadata_cols = [
        name for name in (*RECORD_KEY, FILE_PATH) if name in records.columns
    ]
    return records.where(col(OUTCOME) == "rejected").select(
        *metadata_cols, REJECTED_RECORD
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    return text.try_cast(data_type)
