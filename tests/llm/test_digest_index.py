"""Test that exact deduplication keeps the right rows, persists its index and never shuffles it."""

import hashlib
import re
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from fencerow.llm import digest_index
from fencerow.llm.digest_index import DigestIndex
from fencerow.llm.queries import exact_duplicates
from fencerow.llm.sql import EXACT_DUPLICATE_GROUPS
from fencerow.sources import store
from tests.compare import assert_same_rows, assert_same_table, get_query_plan, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, supplied


def add_and_collect_decisions(spark, index, rows):
    decisions_df = index.add(documents(spark, rows))
    return [tuple(row) for row in decisions_df.drop("text_sha256").collect()]


def test_sample_documents_match_sql(spark, supplied_tables):
    table = supplied(supplied_tables, "documents")
    expected = run_sql(supplied_tables, EXACT_DUPLICATE_GROUPS, documents=table)
    assert_same_table(exact_duplicates(spark, supplied_tables).toArrow(), expected)


def test_edge_case_texts_and_hot_key_match_sql(spark, tmp_path):
    long_text = "long text " * 100_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "b",
        "a\u00a0b",
        "ab",
        *["hot"] * 500,
    ]
    docs = documents(spark, enumerate(texts))
    expected = run_sql(str(tmp_path), EXACT_DUPLICATE_GROUPS, documents=docs.toArrow())
    assert_same_table(DigestIndex(spark, str(tmp_path)).add(docs).toArrow(), expected)


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, tmp_path):
    rows = [(1, "\U0001f600b"), (3, "\U0001f600 b"), (2, "\U0001f600\tb")]
    decisions = DigestIndex(spark, str(tmp_path)).add(documents(spark, rows)).collect()
    digest = hashlib.sha256("\U0001f600b".encode()).hexdigest()
    assert sorted(decisions) == [
        (doc_id, 2, 3, doc_id == 2, digest) for doc_id in (1, 2, 3)
    ]


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    assert_same_rows(
        add_and_collect_decisions(spark, DigestIndex(spark, str(tmp_path)), rows),
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False)]
        + [(None, None, 2, True), (None, None, 2, False)],
    )


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    with closing(DigestIndex(spark, index_dir)) as initial_index:
        add_and_collect_decisions(spark, initial_index, [(5, "old text"), (6, "other")])

    index = DigestIndex(spark, index_dir, expected_texts=10**9)
    new_rows = [(1, "old   text"), (2, "new"), (3, "new")]
    expected = [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert sorted(add_and_collect_decisions(spark, index, new_rows)) == expected
    assert sorted(add_and_collect_decisions(spark, index, new_rows)) == expected
    assert sorted(row.keep_id for row in index.entries().collect()) == [2, 5, 6]
    assert index.buckets == 8


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    decisions_df = index.add(documents(spark, [(n, str(n)) for n in range(100)]))
    incoming_df = spark.range(90, 110).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest"
    )
    plan = get_query_plan(index.unseen(incoming_df))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan + get_query_plan(decisions_df))
    assert index.unseen(incoming_df).count() == 10
    assert len(index.entries().inputFiles()) == index.buckets


def test_compaction_adds_buckets_and_writes_one_sorted_file_each(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_BUCKET", 25)
    index = DigestIndex(spark, str(tmp_path))
    for start in (0, 200):
        index.add(documents(spark, [(n, str(n)) for n in range(start, start + 200)]))
    entries_before = sorted(index.entries().collect())

    index.compact()
    file_digests = [
        pq.read_table(uri)["digest"].to_pylist() for uri in index.entries().inputFiles()
    ]
    assert len(file_digests) == index.buckets == 16
    assert all(digests == sorted(digests) for digests in file_digests)
    assert sorted(index.entries().collect()) == entries_before
    new_rows = [(1000 + n, str(n)) for n in range(401)]
    assert [
        row[0] for row in add_and_collect_decisions(spark, index, new_rows) if row[-1]
    ] == [1400]


def test_writer_opened_before_compaction_appends_to_new_version(spark, tmp_path):
    writer = DigestIndex(spark, str(tmp_path))
    with closing(DigestIndex(spark, str(tmp_path))) as compactor:
        compactor.compact()
    writer.add(documents(spark, [(1, "late")]))
    assert [
        row.keep_id for row in DigestIndex(spark, str(tmp_path)).entries().collect()
    ] == [1]


def test_failed_compaction_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("lost before the version was marked complete")

    tables_before = spark.catalog.listTables()
    with closing(DigestIndex(spark, str(tmp_path))) as index:
        index.add(documents(spark, [(1, "old")]))
        files_before = index.entries().inputFiles()
        with monkeypatch.context() as patched, pytest.raises(
            OSError, match="lost before"
        ):
            patched.setattr(store, "write_text", fail_write)
            index.compact()
        assert add_and_collect_decisions(spark, index, [(2, "old")]) == [
            (2, 1, 1, False)
        ]
        assert index.entries().inputFiles() == files_before
    assert spark.catalog.listTables() == tables_before


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert add_and_collect_decisions(spark, DigestIndex(spark, str(tmp_path)), []) == []
