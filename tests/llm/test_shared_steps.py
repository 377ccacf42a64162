"""Tests for shared helpers: connected components, sampling, deduplication by id and batching."""

import subprocess
import sys
from itertools import pairwise
from random import Random

import pyarrow as pa
from pyspark import cloudpickle

from fencerow.frames import create_small_dataframe
from fencerow.llm.batches import BATCH_BYTES, WordCache, split_batches, split_words
from fencerow.llm.components import connected_components
from fencerow.llm.tables import (
    ARROW_BATCH_BYTES_CONF,
    bounded_sample,
    deduplicate_by_id,
    small_transfers,
    select_clean_text,
)
from tests.compare import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    ascii_lower,
    words_of,
)


def test_connected_components_of_path_star_and_random_graphs(spark, many_partitions):
    rng = Random(0)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 200), 100)),
        (7, 7),
        (0, 1),
    ]
    edges += [(599, leaf) for leaf in range(200, 599)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]
    expected = reference_connected_components(range(-300, 600), edges)
    result_df = connected_components(
        create_small_dataframe(spark, edges, "one long, other long")
    )
    assert sorted(result_df.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_sample, second_sample = (
        bounded_sample(spark.range(0, 5000, 1, n), 100) for n in (1, 9)
    )
    assert len(first_sample) == 100 and first_sample.equals(second_sample)
    assert len(bounded_sample(spark.range(7), 100)) == 7


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)]
    first_df, second_df = (
        deduplicate_by_id(documents(spark, data)) for data in (rows, rows[::-1])
    )
    assert first_df.columns == documents(spark, rows).columns
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    assert sorted(row.doc_id for row in first_df.collect()) == [1, 2, 3]


def test_replaces_invalid_utf8_bytes(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(unhex('61ff62')) AS text")
    assert select_clean_text(docs).collect() == [(0, "a\ufffdb")]


def test_splitting_batches_preserves_words():
    texts = [ascii_lower(text) for text in EDGE_CASE_TEXTS]
    batches = list(split_batches(iter([pa.record_batch({"text": texts})]), limit=40))
    actual = []
    for batch in batches:
        offsets, codes, vocabulary = split_words(batch["text"])
        actual += [
            vocabulary.take(codes[a:b]).to_pylist() for a, b in pairwise(offsets)
        ]
    assert len(batches) > 3 and actual == [words_of(text) for text in texts]


def test_arrow_batch_limit_is_scoped_to_context_and_respects_user_setting(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        return max(
            row.size
            for row in texts_df.mapInArrow(measure_batches, "size long").collect()
        )

    with small_transfers(spark):
        assert get_max_batch_bytes() <= BATCH_BYTES
    assert get_max_batch_bytes() > 4 * BATCH_BYTES
    with session_settings(spark, {ARROW_BATCH_BYTES_CONF: "8m"}), small_transfers(
        spark
    ):
        assert BATCH_BYTES < get_max_batch_bytes() < 3 * BATCH_BYTES


def test_full_cache_evicts_most_recently_added_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), pa.int64(), 40
    )
    for words in (["a", "bb"], ["ccc", "bb"], ["bb", "a"], []):
        actual = cache.results(pa.array(words, pa.string()))
        assert actual.to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['fencerow'] = None; "
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b a'])).codes)"
    )
    payload = cloudpickle.dumps(split_words)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"[0 1 0]"
