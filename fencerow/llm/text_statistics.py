"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fencerow.llm.batches import (
    Batches,
    byte_lengths,
    get_text_buffers,
    list_sums,
    matrix_to_list_array,
    run_bounds,
    split_batches,
    split_words,
)
from fencerow.llm.tables import select_clean_text

_BYTE_CLASSES = {
    "lower_case_bytes": string.ascii_lowercase.encode(),
    "upper_case_bytes": string.ascii_uppercase.encode(),
    "digit_bytes": string.digits.encode(),
    "space_bytes": string.whitespace.encode(),
    "stop_bytes": b".,;:",
    "exclamation_bytes": b"!?",
    "symbol_bytes": b"#$%&*+<=>@[\\]^_{|}~",
    "non_ascii_bytes": bytes(range(128, 256)),
}

# Names ending in _bytes, _words or _lines are fractions of the text's bytes, words or lines.
STATISTICS = (
    "size",
    *_BYTE_CLASSES,
    "word_count",
    "mean_word_size",
    "short_words",
    "long_words",
    "alphabetic_words",
    "letterless_words",
    "upper_case_words",
    "capitalised_words",
    "closing_words",
    "repeated_words",
    "commonest_words",
    "repeated_pair_words",
    "repeated_run_words",
    "line_count",
    "repeated_lines",
    "closed_lines",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return every row's ``doc_id`` and ``statistics``, an array in the order of ``STATISTICS``.

    All statistics are zero for a null or empty text.
    """

    def compute_statistics(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = batch["text"]
            stats = [
                *_byte_statistics(texts),
                *_word_statistics(texts),
                _line_statistics(texts),
            ]
            matrix = np.column_stack(stats).astype(np.float32)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "statistics": matrix_to_list_array(matrix)}
            )

    return select_clean_text(docs).mapInArrow(
        compute_statistics, "doc_id long, statistics array<float>"
    )


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    offsets, data = get_text_buffers(texts)
    counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets.tolist())]
    )
    sizes = np.diff(offsets)
    class_counts = [
        counts[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    ]
    return [sizes, *[count / np.maximum(sizes, 1) for count in class_counts]]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    offsets, codes, vocabulary = split_words(texts)
    sizes = byte_lengths(vocabulary)
    counts = np.diff(offsets)
    features = [
        sizes,
        sizes <= 3,
        sizes >= 15,
        pc.utf8_is_alpha(vocabulary),
        pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.ends_with(vocabulary, "."),
    ]
    sums = [list_sums(offsets, np.asarray(feature)[codes]) for feature in features]
    repeats = np.array(
        [_count_repetitions(codes[a:b]) for a, b in pairwise(offsets.tolist())]
    )
    return [counts, *[total / np.maximum(counts, 1) for total in [*sums, *repeats.T]]]


def _count_repetitions(codes: np.ndarray) -> tuple[int, int, int, int]:
    """Count duplicate words, uses of the most frequent word, and duplicate bigrams and 4-grams."""

    def count_duplicates(values: np.ndarray) -> int:
        sorted_values = np.sort(values)
        return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])

    frequencies = np.diff(run_bounds(np.sort(codes)))
    bigrams = codes[:-1].astype(np.uint64) << 32 | codes[1:].astype(np.uint64)
    four_grams = bigrams[:-2] * np.uint64(0x9E3779B97F4A7C15) + bigrams[2:]
    return (
        len(codes) - len(frequencies),
        frequencies.max(initial=0),
        count_duplicates(bigrams),
        count_duplicates(four_grams),
    )


def _line_statistics(texts: pa.Array) -> np.ndarray:
    stats = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        num_punctuated = sum(line[-1] in b'.!?"' for line in lines)
        count = max(len(lines), 1)
        stats.append(
            (len(lines), (len(lines) - len(set(lines))) / count, num_punctuated / count)
        )
    return np.array(stats)
