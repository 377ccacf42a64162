"""Output paths and versioned storage for replacing results atomically.

Each write goes to a new numbered subfolder and becomes visible only once it is marked complete. A
failed job therefore leaves the previous version current, and jobs still reading that version are
unaffected. Results are never deleted; cleanup is left to the folder's retention policy.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fencerow.session import get_shared_folder

COMPLETE_MARKER = "_COMPLETE"
DEFERRED = "deferred"

_log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder for results derived from ``data_dir``; it is stable across runs."""
    dataset_id = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()[:12]
    return f"{get_shared_folder(spark)}/fencerow/{dataset_id}"


def new_run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Return a unique folder path for one run of ``job``."""
    return f"{output_folder(spark, data_dir)}/{job}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, of which only the committed ones are visible."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its subfolder, in ascending order."""
        fs, marker_glob = _resolve_hadoop_path(
            self.spark, f"{self.path}/*-*/{COMPLETE_MARKER}"
        )
        markers = fs.globStatus(marker_glob) or []
        names = sorted(marker.getPath().getParent().getName() for marker in markers)
        return {int(name.split("-")[0]): f"{self.path}/{name}" for name in names}

    def latest(self) -> str:
        """Return the subfolder of the highest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return versions[max(versions)]

    def add(self, write_fn: Callable[[str], None], version: int | None = None) -> str:
        """Write a new version with ``write_fn``, commit it and return its subfolder."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder = f"{self.path}/{version:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(folder)
        write_text(self.spark, f"{folder}/{COMPLETE_MARKER}", "")
        _log.info("stored %s", folder)
        return folder


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the table at ``path`` with ``df``, and return the rows as written."""
    spark = df.sparkSession
    folder = VersionedFolder(spark, path).add(
        df.write.partitionBy(*partition_by).parquet
    )
    return spark.read.schema(df.schema).parquet(folder)


def materialize_temp_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table in the shared folder, and read it back.

    The table survives executor loss and is deleted on application exit. Materializing an aggregate
    before joining it back also enables skew join handling, which Spark cannot apply after a groupBy.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/fencerow-scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_temp_table`` whose tables are deleted on context exit."""
    folder = f"{get_shared_folder(spark)}/fencerow-scratch/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        fs.delete(hadoop_path, True)


def replace_table_in_two_steps(
    df: DataFrame,
    path: str,
    status_col: str,
    process_deferred: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``replace_table``, but reprocess the ``DEFERRED`` rows with ``process_deferred``.

    This lets one source scan feed two plans. The table is partitioned by ``status_col``, and the
    deferred partition created by the first write is dropped before the new version is committed.
    """
    spark = df.sparkSession
    read = spark.read.schema(df.schema).parquet

    def write_version(folder: str) -> None:
        df.write.partitionBy(status_col).parquet(folder)
        fs, deferred_partition = _resolve_hadoop_path(
            spark, f"{folder}/{status_col}={DEFERRED}"
        )
        if fs.exists(deferred_partition):
            process_deferred(read(folder)).write.partitionBy(status_col).parquet(
                folder, "append"
            )
            fs.delete(deferred_partition, True)

    return read(VersionedFolder(spark, path).add(write_version))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``replace_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file from any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
