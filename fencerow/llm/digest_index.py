"""Exact deduplication against a persistent digest index, using only Spark SQL."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from fencerow.llm.tables import shard_count, select_clean_text
from fencerow.sources.store import (
    VersionedFolder,
    read_text,
    materialize_temp_table,
    write_text,
)

DIGESTS_PER_BUCKET = 4_000_000


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text with ASCII whitespace removed."""
    return unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """Maps the ``digest`` of every text seen so far to the ``keep_id`` of its canonical row.

    The table in ``folder`` is bucketed and sorted by digest, so joins never shuffle it, whatever
    its size. The bucket count is derived from ``expected_texts`` on creation, and later sessions
    can reopen the same folder. Only one writer may append to or compact the index at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, expected_texts: int = 0
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._registered: set[str] = set()
        if not self._versions.versions():
            self._versions.add(lambda location: self._lay_out(location, expected_texts))
        self._open_latest()

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and flag the rows to keep after deduplication.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (equal texts in ``docs``), ``kept`` and
        ``text_sha256``. Full texts are compared ignoring ASCII whitespace, with null treated as
        empty. Previously indexed rows take precedence. New rows are ranked by most code points,
        then lowest id, nulls last. Identical rows are kept only once. The operation is idempotent,
        so it is safe to retry after a failure. Other columns are ignored, and empty input returns
        an empty result.
        """
        self._open_latest()
        hashed_docs = materialize_temp_table(
            select_clean_text(docs).select(
                "doc_id",
                text_digest("text").alias("digest"),
                length("text").alias("length"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        canonical_row = expr(
            "min(struct(-length, doc_id IS NULL, doc_id, row_no)) AS best"
        )
        digest_groups = materialize_temp_table(
            hashed_docs.groupBy("digest")
            .agg(canonical_row, count("*").alias("group_size"))
            .selectExpr(
                "digest",
                "group_size",
                "best.doc_id AS best_id",
                "best.row_no AS best_row",
            )
        )
        self.unseen(digest_groups).select("digest", "best_id").write.insertInto(
            self._name
        )
        return hashed_docs.join(
            materialize_temp_table(self._merge(digest_groups, "inner")), "digest"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_no = best_row AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def compact(self, expected_texts: int = 0) -> None:
        """Compact the files written by each append into one sorted file per bucket.

        The bucket count is recomputed from the larger of the entry count and ``expected_texts``.
        The output is a new version that is visible only once complete, so a failure loses no data.
        """
        self._open_latest()
        entries = self.entries()

        def write_compacted(location: str) -> None:
            self._lay_out(location, max(entries.count(), expected_texts))
            table_name, n_buckets = self._register(location)
            entries.repartition(n_buckets, "digest").write.insertInto(table_name)

        self._versions.add(write_compacted)
        self._open_latest()

    def close(self) -> None:
        """Drop the index from the session catalog, leaving its files and earlier results intact."""
        while self._registered:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._registered.pop()}")

    def _lay_out(self, location: str, n_texts: int) -> None:
        n_buckets = shard_count(self._spark, n_texts, DIGESTS_PER_BUCKET)
        write_text(self._spark, f"{location}/_BUCKETS", str(n_buckets))

    def _open_latest(self) -> None:
        self._name, self.buckets = self._register(self._versions.latest())

    def _register(self, location: str) -> tuple[str, int]:
        """Register a version in the session catalog and return its table name and bucket count."""
        table_name = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        n_buckets = int(read_text(self._spark, f"{location}/_BUCKETS"))
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION :path",
            {"path": location},
        )
        self._registered.add(table_name)
        return table_name, n_buckets

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)
