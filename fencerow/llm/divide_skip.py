"""Word shingling and DivideSkip search over the posting lists of one block of documents.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
ICDE 2008.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fencerow.llm.batches import run_bounds, split_words

# The paper's coefficient for the cost of merging a posting list relative to probing it.
MERGE_COST = 0.0085

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingle_hashes = _window_hashes(word_hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            sets.append(_window_hashes(word_hashes[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        postings = np.repeat(np.arange(len(sets)), self._sizes)[order]
        self._bounds = run_bounds(shingles[order])
        self._lengths = np.diff(self._bounds)
        self._shingles = shingles[order[self._bounds[:-1]]]
        self._holders = memoryview(postings)
        # Flatten the posting lists into one sorted array so a single call can search many of them.
        list_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        self._entries = list_ids * len(sets) + postings

    def search(
        self, query: np.ndarray, threshold: Fraction, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidates whose Jaccard similarity to ``query`` is at least ``threshold``.

        The caller may clear entries of ``candidate_mask`` between results to skip those sets too.
        """
        numerator, denominator = threshold.as_integer_ratio()
        required_overlap = -(
            -numerator * (len(query) + self._sizes) // (numerator + denominator)
        )
        candidate_mask &= required_overlap <= np.minimum(len(query), self._sizes)
        if not candidate_mask.any():
            return
        min_overlap = int(required_overlap[candidate_mask].min())
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (MERGE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_list_offsets = list_ids[:n_long] * len(self._sizes)
        for candidate, overlap in self._merge_skip(
            list_ids[n_long:], min_overlap - n_long, candidate_mask
        ):
            probes = long_list_offsets + candidate
            probed_entries = self._entries.take(
                np.searchsorted(self._entries, probes), mode="clip"
            )
            if (
                overlap + np.count_nonzero(probed_entries == probes)
                >= required_overlap[candidate]
            ):
                yield candidate

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate found in at least ``min_overlap`` posting lists, with its count."""
        postings = self._holders
        spans = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(postings[start], start, stop) for start, stop in spans]
        heapify(heap)
        while len(heap) >= min_overlap:
            candidate, popped = heap[0][0], []
            while heap and heap[0][0] == candidate:
                popped.append(heappop(heap))
            if len(popped) >= min_overlap:
                if candidate_mask[candidate]:
                    yield candidate, len(popped)
                target = candidate + 1
            else:
                # Any set before the head of the ``min_overlap``-th list occurs in too few lists.
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = heap[0][0]
            if not candidate_mask[target:].any():
                return
            target += int(candidate_mask[target:].argmax())
            for _, position, stop in popped:
                position = bisect_left(postings, target, position, stop)
                if position < stop:
                    heappush(heap, (postings[position], position, stop))


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
