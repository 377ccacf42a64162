"""Parquet sinks that write each micro-batch exactly once.

Batches are stored by ID and become visible only once committed, so partial writes are never read
and replays are idempotent. A table lists its folders once, when it is opened, so the cost per batch
does not grow over the stream's lifetime. Each table instance must be the only writer to its path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from fencerow.sources.store import VersionedFolder, stored_bytes

# Compact pending batches once they reach this count, or this fraction of an upsert table's size.
FOLD_BATCHES = 500
COMPACTION_RATIO = 0.1


class AppendOnlyTable:
    """A table that appends a folder per batch and compacts every ``FOLD_BATCHES`` into one."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._log = _BatchLog(spark, path, schema)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been committed."""
        self._log.store_once(batch_df, batch_id)
        if len(self._log.pending) >= FOLD_BATCHES:
            self._log.fold(self._log.read(self._log.pending.values()))

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._log.read([*self._log.folds.values(), *self._log.pending.values()])


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    It is seeded from ``initial``, whose keys must be unique. Key matching is null-safe, and null
    versions sort first. To avoid a full table rewrite for every small batch, batches are stored as
    deltas and applied on read. They are compacted into a snapshot only once they reach
    ``COMPACTION_RATIO`` of the table's size or become too numerous to list quickly.
    """

    def __init__(
        self, path: str, initial: DataFrame, key: Sequence[str], version: Sequence[str]
    ) -> None:
        self._initial = initial
        self._key = list(key)
        self._version = list(version)
        self._log = _BatchLog(initial.sparkSession, path, initial.schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table, unless it has already been committed."""
        self._log.store_once(self._newest(batch_df), batch_id)
        if self._log.pending and self._is_fold_due():
            self._log.fold(self.read())

    def read(self) -> DataFrame:
        """Return the table as of the last merged batch, scanning the stored data once."""
        snapshot_path = self._log.last_fold()
        base = self._log.read([snapshot_path]) if snapshot_path else self._initial
        if not self._log.pending:
            return base
        changes = self._newest(self._log.read(self._log.pending.values()))
        # Build the hash join's table from the changes only, which avoids sorting the base table.
        delta = self._keyed(changes, "new").hint("shuffle_hash")
        latest = expr("if(new IS NULL OR old_version > new_version, old, new)").alias(
            "winner"
        )
        return (
            self._keyed(base, "old")
            .join(delta, "key", "full")
            .select(latest)
            .select("winner.*")
        )

    def _keyed(self, rows: DataFrame, name: str) -> DataFrame:
        structs = [
            struct(*cols) for cols in (self._key, self._initial.columns, self._version)
        ]
        return rows.select(*structs).toDF("key", name, f"{name}_version")

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._initial.columns), struct(*self._version))
        return rows.groupBy(*self._key).agg(latest.alias("_row")).select("_row.*")

    def _is_fold_due(self) -> bool:
        snapshot_path = self._log.last_fold()
        if snapshot_path is None or len(self._log.pending) >= FOLD_BATCHES:
            return True
        table_bytes = stored_bytes(self._initial.sparkSession, snapshot_path)
        return self._log.pending_bytes >= COMPACTION_RATIO * table_bytes


class _BatchLog:
    """A table's compacted (``folds``) and uncompacted (``pending``) folders, keyed by batch ID.

    Each compaction takes the ID of its last batch. Later batches go under a new parent folder, so
    batches that have already been compacted are never listed again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold_folder = VersionedFolder(spark, f"{path}/folds")
        self.folds = self._fold_folder.versions()
        self._folded = max(self.folds, default=-1)
        self.pending = self._batch_folder().versions()
        self.pending_bytes = sum(
            stored_bytes(spark, folder) for folder in self.pending.values()
        )

    def last_fold(self) -> str | None:
        return self.folds.get(self._folded)

    def store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._folded or batch_id in self.pending:
            # Streaming state is committed during evaluation, so replays must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.pending[batch_id] = self._batch_folder().add(
                batch_df.write.parquet, batch_id
            )
            self.pending_bytes += stored_bytes(self._spark, self.pending[batch_id])

    def fold(self, rows: DataFrame) -> None:
        last_batch_id = max(self.pending)
        self.folds[last_batch_id] = self._fold_folder.add(
            rows.write.parquet, last_batch_id
        )
        self._folded, self.pending, self.pending_bytes = last_batch_id, {}, 0

    def read(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _batch_folder(self) -> VersionedFolder:
        return VersionedFolder(
            self._spark, f"{self._path}/batches/from-{self._folded + 1}"
        )
