"""A probabilistic suffix tree over words, stored as a distributed table of n-grams.

See Ron, Singer and Tishby, "The power of amnesia", Machine Learning, 1996.

Each n-gram is identified by a 64-bit hash, its *key*. For n > 1, the key combines the keys of its
*context* (all but the last word) and its *suffix* (all but the first word).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fencerow.frames import union_all
from fencerow.llm.batches import get_text_buffers
from fencerow.llm.keyed_tokens import hash_spans
from fencerow.sources.store import interim_tables, materialize_temp_table

# An overfull Bloom filter passes more keys to the downstream shuffle, but has no false negatives.
MAX_FILTER_CELLS = 2**22

_FILTER_SHIFTS = (0, 6, 12, 18)
_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)


class NGrams(NamedTuple):
    """Occurrences of same-length n-grams; ``places`` holds their ascending end positions."""

    places: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> NGrams:
        """Filter the n-grams by a boolean mask."""
        indices = np.flatnonzero(mask)
        return NGrams(self.places[indices], self.keys[indices])

    def neighbours(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end position, context and suffix of each (n+1)-gram from an adjacent pair.

        ``rows`` maps each token to the row index of its text.
        """
        is_adjacent = (np.diff(self.places) == 1) & (np.diff(rows[self.places]) == 0)
        left = np.flatnonzero(is_adjacent)
        return self.places[left + 1], self.keys[left], self.keys[left + 1]

    def longer(self, rows: np.ndarray) -> NGrams:
        """Return the (n+1)-grams whose context and suffix are both among these n-grams."""
        positions, contexts, suffixes = self.neighbours(rows)
        return NGrams(positions, ngram_keys(contexts, suffixes))


def word_keys(words: pa.Array) -> np.ndarray:
    """Return the unigram keys, which match Spark's ``xxhash64`` of each word."""
    offsets, data = get_text_buffers(words)
    return hash_spans(data, offsets[:-1], offsets[1:])


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys into n-gram keys."""
    mixed = contexts.view(np.uint64) * _HASH_MULTIPLIER
    mixed = ((mixed ^ mixed >> 32) + suffixes.view(np.uint64)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 29).view(np.int64)


def build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter on ``key``, with all bits of a key in one 64-bit cell."""
    cells = np.zeros(
        min(1 << (ngrams.count() // 3).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    cell_index = expr(f"int(shiftright(key, 32) & {len(cells) - 1})").alias("cell")
    cell_masks = (
        ngrams.groupBy(cell_index).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys found in the Bloom filter; false positives are possible."""
    masks = reduce(np.bitwise_or, (1 << (keys >> n & 63) for n in _FILTER_SHIFTS))
    return cells[keys >> 32 & len(cells) - 1] & masks == masks


def false_positive_rate(cells: np.ndarray) -> float:
    """Estimate the false positive rate of a filter from ``build_bloom_filter``."""
    fill_ratios = np.bitwise_count(cells.view(np.uint64)) / np.float32(64)
    return float(np.mean(fill_ratios ** len(_FILTER_SHIFTS)))


def build_suffix_tree(
    words: DataFrame,
    count_next_level: Callable[[DataFrame], list[DataFrame]],
    depth: int,
    discount: float,
    prior: float,
    min_divergence: float,
) -> list[DataFrame]:
    """Smooth the next-word distributions of frequent contexts and select the tree's states.

    ``words`` has ``key``, ``count`` and the root probability ``chance``. ``count_next_level`` is
    called with the n-grams of each length up to ``depth``. It returns ``key``, ``context``,
    ``suffix`` and ``count`` for the next length, in chunks that are computed sequentially.
    A context becomes a state if its count times the Kullback-Leibler divergence of its distribution
    from its suffix's is at least ``min_divergence`` per successor. Its suffixes are also retained.
    Levels are joined one at a time, and each level's intermediate tables are dropped when it ends.

    Returns one table per length: ``key``, ``length``, ``count``, ``is_state``, ``back_off`` and
    ``lift``. A word's probability in a state is its probability in the state's suffix, times the
    state's back-off factor, times the lift of the n-gram formed by state and word. Back-off and
    lift are stored as log10 values and are 0 where they do not apply, so a text's log-likelihood
    gain over the root is their sum over its n-grams, in any order.
    """
    spark = words.sparkSession
    root = words.withColumn("suffix", lit(None).cast("long"))
    empty_states = root.selectExpr("key AS context", "suffix", "0D AS back_off").limit(
        0
    )

    def build_levels(
        prev_level: DataFrame, length: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the states in ``prev_level`` and the final tables for ``length`` and above."""
        if length > depth + 1:
            return empty_states, []
        with interim_tables(spark) as store_level:
            with interim_tables(spark) as store_counts:
                counts = union_all(
                    [store_counts(chunk) for chunk in count_next_level(prev_level)]
                )
                if counts.isEmpty():
                    return empty_states, []
                level = store_level(_smooth(counts, prev_level, discount, prior))
            level_states, deeper_levels = build_levels(level, length + 1)
            states = store_states(_select_states(level, level_states, min_divergence))
            lift = expr("nvl(log10(chance / inherited) - back_off, 0) AS lift")
            lift_df = level.join(states, "context", "left").select("key", "count", lift)
            return states, [
                _finalize_level(lift_df, length, level_states),
                *deeper_levels,
            ]

    with interim_tables(spark) as store_states:
        states, deeper_levels = build_levels(root, 2)
        return [
            _finalize_level(words.selectExpr("key", "count", "0D AS lift"), 1, states),
            *deeper_levels,
        ]


def _finalize_level(lift_df: DataFrame, length: int, states: DataFrame) -> DataFrame:
    """Materialize the n-grams of one length, adding the back-off of those in ``states``."""
    state_exprs = "back_off IS NOT NULL AS is_state", "nvl(back_off, 0) AS back_off"
    joined = lift_df.join(
        states.selectExpr("context AS key", "back_off"), "key", "left"
    )
    return materialize_temp_table(
        joined.selectExpr("key", f"{length} AS length", "count", *state_exprs, "lift")
    )


def _smooth(
    ngrams: DataFrame, prev_level: DataFrame, discount: float, prior: float
) -> DataFrame:
    """Add each n-gram's smoothed probability ``chance`` and its lower-order one, ``inherited``."""
    contexts = prev_level.selectExpr(
        "key AS context", "count AS total", "suffix AS context_suffix"
    )
    suffixes = prev_level.selectExpr("key AS suffix", "chance AS inherited")
    prob = (col("count") - discount + prior * col("inherited")) / (col("total") + prior)
    # Join on context last to co-locate its successors, so they are aggregated before a shuffle.
    return (
        ngrams.join(suffixes, "suffix")
        .join(contexts, "context")
        .withColumn("chance", prob)
    )


def _select_states(
    successors: DataFrame, child_states: DataFrame, min_divergence: float
) -> DataFrame:
    """Return the contexts that meet the divergence threshold or are the suffix of a child state."""
    contexts = successors.groupBy("context").agg(
        expr("first(context_suffix) AS context_suffix"),
        expr("first(total) AS total"),
        expr("count(*) AS followers"),
        expr("1 - sum(chance) AS left_over"),
        expr("(1 - sum(chance)) / (1 - sum(inherited)) AS factor"),
        expr("sum(chance * ln(chance / inherited)) AS gain"),
    )
    divergence = expr("total * (gain + left_over * ln(factor))")
    required_contexts = child_states.selectExpr(
        "suffix AS context", "true AS is_needed"
    ).distinct()
    return (
        contexts.join(required_contexts, "context", "left")
        .where((divergence >= min_divergence * col("followers")) | col("is_needed"))
        .selectExpr("context", "context_suffix AS suffix", "log10(factor) AS back_off")
    )
