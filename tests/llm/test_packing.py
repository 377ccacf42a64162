"""Packing preserves token ids and yields a near-minimal number of gapless, bounded sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from fencerow.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from fencerow.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    pack_documents,
    packed_sequences,
)
from fencerow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    largest_task_share,
    make_edge_case_documents,
    make_random_text,
    read_sample_texts,
)


def tokenize_rows(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]


def assert_valid_packing(pieces, rows, max_tokens=2048):
    """Check pieces and their layout against the tokenizer, and return the number of sequences."""
    expected = Counter()
    for doc_id, ids in tokenize_rows(rows, PACKING_TOKENIZER):
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = ids[start : start + max_tokens]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected[doc_id, piece_index, start, len(piece_tokens), checksum] += 1
    assert Counter(row[:5] for row in pieces) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


def test_packs_sample_documents_near_optimally(spark, supplied_tables):
    pieces = packed_sequences(spark, supplied_tables).collect()
    min_sequences = math.ceil(sum(row.length for row in pieces) / 2048)
    assert (
        assert_valid_packing(pieces, read_sample_texts(supplied_tables))
        <= 1.005 * min_sequences
    )


def test_packs_edge_case_duplicate_and_null_id_rows(spark):
    assert_valid_packing(
        pack_documents(documents(spark, make_edge_case_documents())).collect(),
        make_edge_case_documents(),
    )


def test_splits_only_documents_over_token_limit(spark):
    rows = [(num_words, "a " * num_words) for num_words in (2046, 2047, 2048, 4095)]
    pieces = (
        pack_documents(documents(spark, rows))
        .select("doc_id", "piece", "length")
        .collect()
    )
    assert [length for *_, length in sorted(pieces)] == [
        2047,
        2048,
        2048,
        1,
        2048,
        2048,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_documents_round_trip_through_sequences(spark, name):
    rows = make_edge_case_documents()[:-2]
    by_word = name == PACKING_TOKENIZER
    pieces = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(name), 100, by_word=by_word
    )
    packed_df = pack_pieces(pieces, 100, pool_size=200)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in sorted(packed_df.drop("ids").collect()):
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == dict(tokenize_rows(rows, name))


def test_tie_breaking_is_independent_of_partitioning(spark):
    rng = Random(3)
    docs = documents(
        spark,
        [(n, make_random_text(rng, rng.choice([2, 5, 9]), 10)) for n in range(200)],
    )
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 32, keep_ids=False
    )
    first_df, second_df = (
        pack_pieces(pieces.repartition(n), 32, pool_size=50) for n in (1, 7)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_heavily_duplicated_row_is_distributed_across_pools(spark, many_partitions):
    rng = Random(5)
    rows = [(n, make_random_text(rng, rng.randrange(9), 10)) for n in range(1000)] + [
        (None, "a b")
    ] * 2000
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents(spark, rows), tokenizer_path, 32, keep_ids=False
    )
    first_df, second_df = (
        pack_pieces(pieces.repartition(n), 32, pool_size=50) for n in (1, 7)
    )
    assert largest_task_share(first_df) < 1 / 3
    assert Counter(first_df.collect()) == Counter(second_df.collect())
    assert_valid_packing(first_df.collect(), rows, 32)


def test_pool_memory_scales_with_piece_count_not_token_count(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow

    def apply_with_size_check(grouped_data, func, schema):
        def check_and_apply(group):
            assert group.nbytes < 100 * len(group)
            return func(group)

        return original_apply(grouped_data, check_and_apply, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_size_check)
    rows = [(n % 3, make_random_text(Random(n % 4), 1500)) for n in range(16)]
    pieces = pack_documents(documents(spark, rows), keep_ids=True).collect()
    assert_valid_packing(pieces, rows)
    for row in pieces:
        assert zlib.crc32(struct.pack(f"<{row.length}I", *row.ids)) == row.ids_crc32


def test_best_two_fit_replaces_smallest_item_with_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 50), max_size=25))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    bins = list(best_two_fit(lengths, 50))
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )
    for indices in bins:
        greedy, skipped = [], []
        for size in remaining:
            (greedy if sum(greedy) + size <= 50 else skipped).append(size)
        swaps = [
            sum(greedy[:-1]) + a + b
            for a, b in combinations(skipped, 2)
            if len(greedy) > 1
        ]
        best_fill = max(fill for fill in [sum(greedy), *swaps] if fill <= 50)
        assert sum(lengths[index] for index in indices) == best_fill
        for index in indices:
            remaining.remove(lengths[index])


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="longer than a sequence"):
        list(best_two_fit([3, 11], 10))
