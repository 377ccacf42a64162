"""Split tokenized documents into pieces and pack them into sequences using best-two-fit.

See Friesen and Langston, "Analysis of a compound bin packing algorithm", SIAM Journal on Discrete
Mathematics, 1991.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from fencerow.llm.batches import (
    Batches,
    WordCache,
    lengths_to_offsets,
    get_text_buffers,
    to_list_array,
    split_batches,
    split_words,
)
from fencerow.llm.tables import assign_hash_partitions, select_clean_text
from fencerow.llm.vocabularies import broadcast_tokenizer, read_tokenizer
from fencerow.sources.store import materialize_temp_table

_TOKEN_DTYPE = np.dtype("<i4")
_WORDS_PER_CALL = 256
_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    *,
    end_id: int = 0,
    by_word: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``keep_ids`` is set,
    ``ids``. Every input row produces pieces, including duplicates and rows with null ids; a null or
    empty text produces only the end token. Other columns are ignored. Empty input returns no rows.

    ``by_word`` tokenizes each distinct word only once. This is several times faster, but is only
    correct for tokenizers that discard whitespace.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    build_encoder = partial(_text_encoder, by_word=by_word)
    get_encoder = broadcast_tokenizer(
        docs.sparkSession, read_tokenizer(tokenizer_path), build_encoder
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encode = get_encoder()
        for batch in split_batches(batches):
            doc_tokens = [
                np.append(ids, _TOKEN_DTYPE.type(end_id))
                for ids in encode(batch["text"])
            ]
            spans = [
                (row, start)
                for row, ids in enumerate(doc_tokens)
                for start in range(0, len(ids), max_tokens)
            ]
            pieces = [
                doc_tokens[row][start : start + max_tokens] for row, start in spans
            ]
            rows, starts = np.array(spans).T
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": (starts // max_tokens).astype(np.int32),
                "start": starts,
                "length": [len(ids) for ids in pieces],
                "ids_crc32": [zlib.crc32(ids) for ids in pieces],
            }
            if keep_ids:
                columns["ids"] = to_list_array(
                    lengths_to_offsets(columns["length"]), np.concatenate(pieces)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return select_clean_text(docs).mapInArrow(
        tokenize_batches, schema + ", ids array<int>" * keep_ids
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pool_size: int = 16_384
) -> DataFrame:
    """Assign each row of ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous ``offset``.

    Pieces are hash-partitioned into pools of about ``pool_size`` and each pool is packed
    independently, which costs about one extra sequence per pool. Ties are broken by id, so the
    result is independent of partitioning. Heavily duplicated pieces are spread across pools. Pools
    hold only keys and lengths; token ids and all other columns are joined to the assignments
    afterwards. Empty input returns no rows.
    """
    row = struct("*").alias("row")
    wrapped = pieces.drop("sequence_id", "offset").select(*_PIECE_KEY, "length", row)
    materialized = materialize_temp_table(
        wrapped.withColumn("row_no", monotonically_increasing_id())
    )
    n_pools = max(1, math.ceil(materialized.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = pool["length"].to_pylist()
        bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for bin_id, bin_items in enumerate(best_two_fit(lengths, max_tokens)):
            offset = 0
            for item in bin_items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += lengths[item]
        sequence_ids = pool["sequence_id"].to_numpy() + bin_ids * n_pools
        return pa.table(
            {"row_no": pool["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Each pool is identified by the id of its first sequence.
    pooled = assign_hash_partitions(
        materialized.drop("row"), "sequence_id", xxhash64(*_PIECE_KEY), n_pools
    )
    schema = "row_no long, sequence_id long, offset long"
    assignments = materialize_temp_table(
        pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)
    )
    # The join distributes rows evenly. Hashing only the assignments avoids sorting the token ids.
    joined = materialized.join(assignments.hint("shuffle_hash"), "row_no")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces with ``ids`` into training rows: ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    columns = [
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    ]
    return packed.groupBy("sequence_id").agg(parts).selectExpr("sequence_id", *columns)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed bin as a list of indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of remaining items, if that reduces the unused space.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
    remaining = _RemainingItems(lengths)
    while remaining.sizes:
        bin_items, gap = [], capacity
        while (size := remaining.longest_within(gap)) is not None:
            bin_items.append(remaining.take(size))
            gap -= size
        shortest = lengths[bin_items[-1]]
        # Never replace a bin's only item: it would need its own bin later, with fewer items left
        # to fill it.
        if (
            gap
            and len(bin_items) > 1
            and (pair := remaining.best_pair(shortest, shortest + gap))
        ):
            replaced = bin_items.pop()
            bin_items += [remaining.take(size) for size in pair]
            remaining.put(replaced, shortest)
        yield bin_items


class _RemainingItems:
    """Items that have not been packed yet, indexed by size."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def longest_within(self, capacity: int) -> int | None:
        index = bisect_right(self.sizes, capacity)
        return self.sizes[index - 1] if index else None

    def best_pair(self, best_sum: int, capacity: int) -> tuple[int, int] | None:
        """Return the two item sizes with the largest sum in ``(best_sum, capacity]``, if any."""
        best = None
        low = 0
        high = bisect_right(self.sizes, capacity) - 1
        while low <= high and best_sum < capacity:
            small, large = self.sizes[low], self.sizes[high]
            if small + large > capacity:
                high -= 1
                continue
            if small + large > best_sum and (low < high or len(self._items[small]) > 1):
                best, best_sum = (large, small), small + large
            low += 1
        return best


def _text_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return partial(_encode_whole_texts, tokenizer)
    return partial(
        _encode_texts_by_word,
        WordCache(partial(_encode_words, tokenizer), pa.large_binary()),
    )


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.to_pylist():
        yield np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_DTYPE
        )


def _encode_texts_by_word(cache: WordCache, texts: pa.Array) -> Iterator[np.ndarray]:
    words = split_words(texts)
    encoded_words = cache.results(words.vocabulary).take(words.codes)
    offsets, data = get_text_buffers(encoded_words)
    for start, stop in pairwise(offsets[words.bounds].tolist()):
        yield data[start:stop].view(_TOKEN_DTYPE)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Yield each word's token ids as bytes."""
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        data = np.array(encoded.ids, _TOKEN_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            * _TOKEN_DTYPE.itemsize
        )
        yield from (data[start:stop] for start, stop in pairwise(offsets.tolist()))
