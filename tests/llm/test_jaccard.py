"""Test that the Jaccard similarity join finds exactly the same pairs as brute force."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fencerow.llm import jaccard, shingle_lists, tables
from fencerow.llm.divide_skip import InvertedIndex, shingle_sets
from fencerow.llm.jaccard import JaccardJoin
from fencerow.llm.queries import jaccard_components
from fencerow.llm.sql import SHINGLE_COMPONENTS
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    make_random_text,
    supplied,
    words_of,
)

SETS = st.sets(st.integers(0, 11), min_size=1)


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        sets[doc_id] = {tuple(words[start : start + shingle_size]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    components = reference_connected_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted((n, len(sets[n]), components[n], degrees[n]) for n in sets)


def make_near_duplicate_rows(seed):
    """Copies, near copies around the threshold, a chain, a common passage and a tiny vocabulary."""
    rng = Random(seed)
    original = make_random_text(rng, 120)
    passage = make_random_text(rng, 60)
    chain_words = make_random_text(rng, 400).split()
    texts = [original] * 40 + [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{passage} {make_random_text(rng, rng.randrange(1, 30))}" for _ in range(80)
    ]
    texts += [
        make_random_text(rng, rng.randrange(1, 90), vocabulary=2) for _ in range(80)
    ]
    texts += [make_random_text(rng, 50) for _ in range(30)] + rng.sample(texts, 30)
    return list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


def test_sample_documents_match_sql(spark, supplied_tables):
    table = supplied(supplied_tables, "documents")
    expected = run_sql(supplied_tables, SHINGLE_COMPONENTS, documents=table)
    assert_same_table(jaccard_components(spark, supplied_tables).toArrow(), expected)


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize("block_docs", [1000, 12])
def test_matches_brute_force_for_any_block_size(spark, block_docs, count_links):
    rows = make_near_duplicate_rows(seed=block_docs + count_links)
    join = JaccardJoin(count_links=count_links, block_docs=block_docs)
    expected = [row[: 3 + count_links] for row in brute_force_clusters(rows)]
    assert sorted(join.classes(documents(spark, rows)).collect()) == expected


def test_custom_settings_match_brute_force_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(shingle_lists, "MAX_HOT_SHINGLES", 150)
    rows = make_near_duplicate_rows(seed=0)
    join = JaccardJoin(width=3, threshold=0.6, count_links=True, block_shingles=5000)
    assert sorted(
        join.classes(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows, 3, 60)


@pytest.mark.parametrize("kind", ["near copies", "common passage"])
def test_skewed_group_avoids_all_pairs_comparison(spark, monkeypatch, kind):
    rng, assignment_counts = Random(2), []
    shared_text = make_random_text(rng, 200)
    original_search = JaccardJoin._search
    if kind == "near copies":
        fragment = " ".join(shared_text.split()[:130])
        texts = [
            fragment,
            *(replace_random_words(rng, shared_text, 1) for _ in range(1000)),
        ]
        n_clusters = 2
    else:
        texts = [f"{shared_text} {make_random_text(rng, 40)}" for _ in range(1000)]
        n_clusters = 1000

    def spy_search(join, docs, assignments):
        assignment_counts.append(assignments.count())
        return original_search(join, docs, assignments)

    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    clusters_df = JaccardJoin(block_docs=10).classes(documents(spark, enumerate(texts)))
    assert clusters_df.select("component_id").distinct().count() == n_clusters
    assert sum(assignment_counts) < 5 * len(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_near_duplicate_group_is_searched_in_one_cell(spark, monkeypatch, count_links):
    rng = Random(4)
    assigned_ids = []
    original_search = JaccardJoin._search
    original = make_random_text(rng, 400)
    notes = [make_random_text(rng, 3) for _ in range(20)]
    # Each revision appends a note, so each is the first document in some posting list.
    texts = [" ".join([original, *notes[:count]]) for count in range(20)]
    rows = list(enumerate([*texts, texts[5], None, ""]))

    def spy_search(join, docs, assignments):
        assigned_ids.extend(row.doc_id for row in assignments.collect())
        return original_search(join, docs, assignments)

    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    docs = documents(spark, [*rows, rows[0], (None, original)])
    actual = JaccardJoin(count_links=count_links).classes(docs).collect()
    assert sorted(actual) == [
        row[: 3 + count_links] for row in brute_force_clusters(rows)
    ]
    assert sorted(assigned_ids) == list(range(len(texts)))


def test_only_candidate_documents_are_fully_indexed(spark, monkeypatch):
    rng, indexed_ids = Random(3), []
    original = make_random_text(rng, 200)
    footer = make_random_text(rng, 20)
    texts = [original, replace_random_words(rng, original, 1), original, None, "", " "]
    rows = list(
        enumerate(texts + [f"{make_random_text(rng, 200)} {footer}" for _ in range(50)])
    )

    def spy_shortest_lists(texts, *args):
        indexed_ids.extend(row.doc_id for row in texts.collect())
        return shingle_lists.shortest_lists(texts, *args)

    monkeypatch.setattr(jaccard, "shortest_lists", spy_shortest_lists)
    docs = documents(spark, [*rows, rows[1], rows[3], rows[-1], (None, original)])
    assert sorted(
        JaccardJoin(count_links=True).classes(docs).collect()
    ) == brute_force_clusters(rows)
    assert sorted(indexed_ids) == [0, 1]


@pytest.mark.parametrize("percent", [35, 80])
def test_finds_similar_pairs_whose_lowest_hashes_differ(spark, percent):
    texts = []
    for size in range(1, 70):
        words = [f"w{size}x{i}" for i in range(size)]
        hashes = np.concatenate(shingle_sets(pa.array(words), 1))
        high_hash_words = [
            words[i] for i in np.argsort(hashes)[size * (100 - percent) // 100 :]
        ]
        texts += [" ".join(words), " ".join(high_hash_words)]
    rows = list(enumerate(texts))
    join = JaccardJoin(width=1, threshold=percent / 100, count_links=True)
    actual = sorted(join.classes(documents(spark, rows)).collect())
    assert actual == brute_force_clusters(rows, 1, percent)
    assert all(row.n_links == 1 for row in actual)


def test_handles_edge_case_rows_long_texts_and_exact_threshold(spark):
    rng = Random(1)
    long_text = make_random_text(rng, 30_000)
    words = make_random_text(rng, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\nB",
        "ab",
        "a b a",
        "é",
        "É",
        "a a a a a",
        "a " * 9,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        f"{long_text} {make_random_text(rng, 10_000)}",
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = list(enumerate(texts))
    docs = documents(spark, [*rows, rows[3], (None, "one")])
    actual = sorted(JaccardJoin(count_links=True).classes(docs).collect())
    assert actual == brute_force_clusters(rows)
    assert [row.n_links for row in actual[-6:]] == [1, 1, 0, 1, 1, 0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "a single text")]])
def test_handles_input_without_similar_pairs(spark, rows):
    clusters_df = JaccardJoin(count_links=True).classes(documents(spark, rows))
    assert sorted(clusters_df.collect()) == brute_force_clusters(rows)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(SETS, min_size=1, max_size=30), SETS, st.integers(1, 10))
def test_divide_skip_finds_all_sets_meeting_threshold(sets, query, threshold_tenths):
    index = InvertedIndex([np.array(sorted(members), np.uint64) for members in sets])
    mask = np.arange(len(sets)) % 5 != 3
    expected = [
        set_id
        for set_id, members in enumerate(sets)
        if mask[set_id]
        and 10 * len(members & query) >= threshold_tenths * len(members | query)
    ]
    actual = index.search(
        np.array(sorted(query), np.uint64), Fraction(threshold_tenths, 10), mask
    )
    assert list(actual) == expected
