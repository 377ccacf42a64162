"""Vectorised work on the Arrow batches that a task receives.

Lists of lists are held flat, with *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The text that is worked on at once. Working memory is a small multiple of it.
BATCH_BYTES = 4 * 2**20


class EncodedWords(NamedTuple):
    """The words of some texts, as ``codes`` into their distinct ``vocabulary``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


class WordCache:
    """Remembers a costly result per word, in about ``max_bytes``.

    It grows by chunks and is never copied, as the allocator would keep each outgrown copy. When it
    is full the later half goes, since frequent words are the first to be seen.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
        max_bytes: int = 64 * 2**20,
    ) -> None:
        self._compute = compute
        self._type = result_type
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.string(), "result": result_type}
        ).empty_table()

    def results(self, vocabulary: pa.Array) -> pa.Array:
        """Return the result for each of some distinct words, computing the new ones together."""
        while self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) // 2]
        vocabulary = vocabulary.cast(pa.string())
        asked = pc.index_in(self._known["word"], vocabulary)
        found = self._known["result"].filter(asked.is_valid())
        places = np.full(len(vocabulary), -1)
        places[asked.drop_null().to_numpy()] = np.arange(len(found))
        new = vocabulary.filter(places < 0)
        places[places < 0] = len(found) + np.arange(len(new))
        words = new.to_numpy(zero_copy_only=False).tolist()
        computed = pa.array(list(self._compute(words)), self._type)
        if words:
            added = pa.table({"word": new, "result": computed})
            self._known = pa.concat_tables([self._known, added])
        return pa.concat_arrays([*found.chunks, computed]).take(places)


def split_batches(batches: Batches, limit: int = BATCH_BYTES) -> Batches:
    """Cut batches between rows, so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        filled = np.cumsum(byte_lengths(batch["text"])) // limit
        for start, stop in pairwise(run_bounds(filled).tolist()):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = byte_lengths(flat) > 0
    encoded = pc.dictionary_encode(flat.filter(is_word))
    bounds = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return EncodedWords(bounds, encoded.indices.to_numpy(), encoded.dictionary)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's size in UTF-8."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and the bytes of texts without nulls; the bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def pack_lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Make one binary value of each list, which is far cheaper to shuffle than a row per number."""
    values = np.ascontiguousarray(values)
    offsets = bounds.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return all the numbers of a column that ``pack`` made."""
    if not len(column):
        return np.empty(0, dtype)
    return get_text_buffers(column.combine_chunks())[1].view(dtype)


def sort_into_shards(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the order that groups values by ``shard``, and each group's bounds and number."""
    # NumPy sorts small integer types by radix.
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(shard[order])
    return order, bounds, shard[order[bounds[:-1]]].astype(np.int32)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Make an array column of flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Make an array column of the rows of a matrix."""
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.reshape(-1)
    )


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Make a matrix of a column whose arrays all have ``width`` values."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), width)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the bounds of lists of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of neighbouring rows that are equal in all columns."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_edge)


def list_sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each list; an empty one gives zero."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    is_filled = bounds[1:] > bounds[:-1]
    sums[is_filled] = np.add.reduceat(values, bounds[:-1][is_filled], dtype=sums.dtype)
    return sums
