"""Count byte-level BPE tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from fencerow.llm.batches import (
    Batches,
    WordCache,
    EncodedWords,
    byte_lengths,
    get_text_buffers,
    list_sums,
    pack_lists,
    split_batches,
)
from fencerow.llm.tables import select_clean_text
from fencerow.llm.vocabularies import broadcast_tokenizer, read_tokenizer

_WORD_CACHE_SIZE = 2**17


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Counts match encoding the full text with the byte-level BPE tokenizer in the JSON file: no
    special tokens are added, and a special token in the text counts as one. Null or empty text has
    zero tokens. Duplicate rows and rows with a null id are counted like any other. Other columns
    are ignored, and empty input gives empty output.
    """
    definition = read_tokenizer(tokenizer_path)
    _require_plain_byte_level(json.loads(definition))
    get_counter = broadcast_tokenizer(docs.sparkSession, definition, _cached_counter)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            chunks = _split_before_spaces(batch["text"])
            counts = get_counter().results(chunks.vocabulary).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_lengths(batch["text"]),
                    "n_tokens": list_sums(chunks.bounds, counts[chunks.codes]),
                }
            )

    counts_df = select_clean_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def merged_length(ranks: Mapping[tuple[str, str], int], word: str) -> int:
    """Return the number of symbols left in ``word`` after applying the BPE merges.

    Symbols form a linked list, and a heap yields the lowest-rank adjacent pair, leftmost first.
    Stale entries, whose symbols have changed since they were pushed, fail the rank check and are
    skipped. This takes O(n log n) for a word of any length.
    """
    get_rank = ranks.get
    # The trailing empty sentinel also precedes the first symbol (index -1) and never merges.
    symbols = [*word, ""]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 2))
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - num_merges


class _TokenCounter:
    """Counts a text's tokens by splitting on special tokens, then applying BPE to each word."""

    def __init__(self, definition: dict) -> None:
        merges = definition["model"]["merges"]
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        ]
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._word_length = lru_cache(_WORD_CACHE_SIZE)(partial(merged_length, ranks))
        self._words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def __call__(self, text: str) -> int:
        parts = self._special.split(text)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._words(part):
                count += self._word_length(word)
        return count


def _cached_counter(definition: str) -> WordCache:
    return WordCache(partial(map, _TokenCounter(json.loads(definition))), pa.int64())


def _split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split texts between a visible ASCII character and a space; no token spans that boundary."""
    offsets, data = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pc.dictionary_encode(pack_lists(boundaries, data))
    vocabulary = chunks.dictionary.cast(pa.string())
    return EncodedWords(
        np.searchsorted(boundaries, offsets), chunks.indices.to_numpy(), vocabulary
    )


def _require_plain_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, options))
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without a normalizer or other options is supported"
        )
