"""Vectorized tokenization into 64-bit hash keys, with no per-token Python objects or vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fencerow.llm.batches import lengths_to_offsets, get_text_buffers

_SPARK_HASH_SEED = 42
# Inputs below this size take xxHash64's short-input path, which uses these five primes.
_LONG_BYTES = 32
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


class Tokens(NamedTuple):
    """Token byte spans in ``data``, with per-text offsets in ``bounds``. End tokens are empty."""

    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each token's source text."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def keys(self) -> np.ndarray:
        """Return the hash key of each token."""
        return hash_spans(self.data, self.starts, self.stops)

    def words(self) -> pa.Array:
        """Return each token as a string."""
        offsets = pa.py_buffer(
            lengths_to_offsets(self.stops - self.starts).astype(np.int32)
        )
        word_bytes = pa.array(self.data).filter(_is_word_byte(self.data)).buffers()[1]
        return pa.Array.from_buffers(
            pa.string(), len(self.starts), [None, offsets, word_bytes]
        )


class SortedKeyIndex:
    """Index over sorted keys, bucketed by their leading bits. Uses less memory than a hash table."""

    def __init__(self, keys: np.ndarray) -> None:
        prefix_bits = max(len(keys).bit_length(), 1)
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._firsts = np.searchsorted(
            keys, np.arange(2**prefix_bits) << self._shift
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = self._firsts[keys >> self._shift].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                np.flatnonzero(self._keys[positions[pending]] < keys[pending])
            ]
        return np.where(
            (self._keys[positions] == keys) & (positions < len(self._keys) - 1),
            positions,
            -1,
        )


def split_tokens(texts: pa.Array) -> Tokens:
    """Lowercase A-Z, split on ASCII whitespace, and append an empty end token to each text."""
    # Append a space to each text so its last word does not merge with the next text.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    text_bounds, data = get_text_buffers(padded)
    word_edges = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
    bounds = np.searchsorted(word_edges, text_bounds) // 2
    starts, stops = (
        np.insert(word_edges[parity::2], bounds[1:], 0) for parity in (0, 1)
    )
    return Tokens(bounds + np.arange(len(bounds)), data, starts, stops)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte spans with a vectorized equivalent of Spark's ``xxhash64``."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = stops - starts
    keys = lengths.astype(np.uint64) + (_SPARK_HASH_SEED + _P5)
    active = np.flatnonzero(lengths >= 8)
    for offset in range(0, _LONG_BYTES - 8, 8):
        lane = _rotate_left(uint64_view[starts[active] + offset] * _P2, 31) * _P1
        keys[active] = _rotate_left(keys[active] ^ lane, 27) * _P1 + _P4
        active = active[lengths[active] >= offset + 16]
    long_indices = active
    tail_lengths = lengths.astype(np.uint8) & 7
    active = np.flatnonzero(tail_lengths >= 4)
    lane = uint64_view[stops[active] - tail_lengths[active]] & 0xFFFFFFFF
    keys[active] = _rotate_left(keys[active] ^ lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        active = np.flatnonzero(tail_lengths & 3 >= remaining)
        keys[active] = (
            _rotate_left(
                keys[active] ^ padded[stops[active] - remaining] * np.uint64(_P5), 11
            )
            * _P1
        )
    keys = (keys ^ keys >> 33) * _P2
    keys = (keys ^ keys >> 29) * _P3
    keys ^= keys >> 32
    for i in long_indices:
        keys[i] = xxhash.xxh64_intdigest(data[starts[i] : stops[i]], _SPARK_HASH_SEED)
    return keys.view(np.int64)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
