"""Train a probabilistic suffix tree on a full corpus and use it to score texts.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The root is a
unigram model over all corpus tokens with add-one smoothing. Both the root and the higher-order
levels are distributed tables that grow with the corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from fencerow.frames import union_all
from fencerow.llm.batches import (
    BATCH_BYTES,
    Batches,
    lengths_to_offsets,
    byte_lengths,
    list_sums,
    to_list_array,
    pack_lists,
    run_bounds,
    split_batches,
    sort_into_shards,
    unpack_values,
)
from fencerow.llm.gains import sum_gains
from fencerow.llm.keyed_tokens import SortedKeyIndex, split_tokens
from fencerow.llm.suffix_tree import (
    NGrams,
    false_positive_rate,
    ngram_keys,
    build_suffix_tree,
    build_bloom_filter,
    might_contain,
    word_keys,
)
from fencerow.llm.tables import (
    by_shard,
    min_shard_count,
    small_transfers,
    select_clean_text,
)
from fencerow.sources.store import (
    VersionedFolder,
    interim_tables,
    read_text,
    materialize_temp_table,
    write_text,
)

# Words are never empty, so the end token cannot collide with one.
END = ""
# Broadcast limits for the most frequent words and n-grams during scoring; the rest are joined.
MAX_HOT_WORDS = 250_000
MAX_HOT_NGRAMS = 1_000_000
MAX_HOT_WORD_BYTES = 64
NGRAMS_PER_SHARD = 4_000_000
TEXT_BYTES_PER_SHARD = 32 * 2**20

# Larger corpora shuffle more n-grams per token. Shuffling in slices, each cleaned up before the
# next, keeps disk usage proportional to the input. Each slice costs a scan, so one is added only
# per this many n-grams to count, or bytes of text to score.
SLICE_GRAMS = 16_000_000
SLICE_BYTES = 64 * 2**20
# Target number of n-gram lookups in one scoring slice, per token of the full input.
LOOKUPS_PER_TOKEN = 1 / 8
MAX_SCORING_SLICES = 12

# Pre-aggregating larger batches leaves fewer partial counts to shuffle.
_COUNTING_BATCH_BYTES = 2 * BATCH_BYTES
# N-gram extraction is memory-intensive per token, so batches are processed in chunks of this size.
_CHUNK_BYTES = 2**18
# N-grams with the same context are counted in one shard, unless they could fill this fraction of it.
_SKEW_FRACTION = 1 / 8
_GAIN_SQL = "back_off + lift AS gain"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree and its ``vocabulary`` (``word``, ``count``), fit on ``n_tokens`` tokens."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    tree: DataFrame
    depth: int

    def score(
        self,
        docs: DataFrame,
        hot_words: int = MAX_HOT_WORDS,
        hot_grams: int = MAX_HOT_NGRAMS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        Scores are log10 probabilities of the whole text: ``base_score`` uses only the unigram
        root, and ``score`` uses the longest matching context before each token. A null or empty
        text consists of just the end token. Duplicate rows and rows with a null id are scored like
        any other. A model fit on an empty corpus gives scores of 0. Other columns are ignored, and
        empty input produces empty output.

        ``hot_words`` and ``hot_grams`` limit the broadcast size and do not affect the scores.
        Large inputs are scanned once per slice, so materialize ``docs`` first if it is expensive
        to compute or non-deterministic.
        """
        spark = docs.sparkSession
        with _eager_shuffle_cleanup(spark):
            is_hot = _top_count_condition(self.tree, hot_grams)
            gains = (
                self.tree.where(~is_hot).selectExpr("key", _GAIN_SQL).where("gain != 0")
            )
            slices = self._score_frequent(docs, hot_words, is_hot)
            slice_results = [
                _look_up_ngrams(slice_df, gains, i, len(slices))
                for i, slice_df in enumerate(slices)
            ]
        partial_scores, rare_gains = map(union_all, zip(*slice_results))
        # Broadcast words are excluded from this join. Both sides are materialized, so Spark can
        # split any remaining skewed join key, such as a frequent word too long to broadcast.
        rare_word_scores = (
            partial_scores.select("row_no", explode("rare_words").alias("word"))
            .join(self.vocabulary.hint("shuffle_hash"), "word")
            .groupBy("row_no")
            .agg(
                expr("count(*) AS rare_known"),
                expr("sum(log10(count + 1)) AS rare_weight"),
            )
        )
        log_normalizer = math.log10(self.n_tokens + self.n_words + 1)
        base_score = (
            expr("weight + nvl(rare_weight, 0)") - col("n_tokens") * log_normalizer
        )
        joined = partial_scores.join(rare_word_scores, "row_no", "left").join(
            rare_gains, "row_no", "left"
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            expr("known + nvl(rare_known, 0) AS n_known"),
            base_score.alias("base_score"),
            (base_score + expr("lift + nvl(gain, 0)")).alias("score"),
        )

    def save(self, path: str) -> None:
        """Save the model as the latest version at ``path``. Unsaved models are session-scoped."""
        spark = self.vocabulary.sparkSession
        metadata = {
            "n_tokens": self.n_tokens,
            "n_words": self.n_words,
            "depth": self.depth,
        }

        def write_version(version_dir: str) -> None:
            self.vocabulary.write.parquet(f"{version_dir}/vocabulary")
            self.tree.write.parquet(f"{version_dir}/tree")
            write_text(spark, f"{version_dir}/sizes", json.dumps(metadata))

        VersionedFolder(spark, path).add(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTreeModel:
        """Load the latest model version saved at ``path``."""
        version_dir = VersionedFolder(spark, path).latest()
        metadata = json.loads(read_text(spark, f"{version_dir}/sizes"))
        return cls(
            spark.read.parquet(f"{version_dir}/vocabulary"),
            metadata["n_tokens"],
            metadata["n_words"],
            spark.read.parquet(f"{version_dir}/tree"),
            metadata["depth"],
        )

    def _score_frequent(
        self, docs: DataFrame, hot_words: int, is_hot: Column
    ) -> list[DataFrame]:
        """Score each text's broadcast words and n-grams, and list the rest for a later join.

        Returns one DataFrame per slice. The slice count grows with the n-gram lookups per token.
        """
        short_vocab = self.vocabulary.where(octet_length("word") <= MAX_HOT_WORD_BYTES)
        hot_vocab = short_vocab.where(
            _top_count_condition(short_vocab, hot_words)
        ).toArrow()
        hot_gains = (
            self.tree.where(is_hot)
            .selectExpr("key", _GAIN_SQL)
            .toArrow()
            .sort_by("key")
        )
        cold_ngrams = self.tree.where(~is_hot)
        cold_filter = build_bloom_filter(cold_ngrams)
        tree = (
            SortedKeyIndex(hot_gains["key"].to_numpy()),
            np.append(hot_gains["gain"].to_numpy(), 0),
            cold_filter,
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (_index_words(hot_vocab), tree)
        )
        depth = self.depth

        def score_batches(batches: Batches) -> Batches:
            # A reused worker may still hold memory allocated for an earlier shard.
            pa.default_memory_pool().release_unused()
            (index, vocab_words, weights), hot_tree = broadcast_model.value
            for batch in split_batches(batches, 2 * _CHUNK_BYTES):
                tokens = split_tokens(batch["text"])
                bounds = tokens.bounds
                keys = tokens.keys()
                words = tokens.words()
                word_ids = index.find(keys)
                # A word whose hash collides with a broadcast word falls back to the string join.
                matched_words = vocab_words.take(pa.array(word_ids, mask=word_ids < 0))
                rare_indices = np.flatnonzero(
                    pc.not_equal(words, matched_words).fill_null(True)
                )
                word_ids[rare_indices] = -1
                lifts, rare_ngrams = _score_hot_ngrams(
                    keys, tokens.rows(), depth, *hot_tree
                )
                rare_bounds = np.searchsorted(rare_indices, bounds)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(bounds),
                        "known": np.diff(bounds - rare_bounds),
                        "weight": list_sums(bounds, weights[word_ids]),
                        "lift": lifts,
                        "rare_words": to_list_array(
                            rare_bounds, words.take(rare_indices)
                        ),
                        "rare_grams": rare_ngrams,
                    }
                )

        score_fields = "n_tokens long, known long, weight double, lift double"
        lookup_fields = "rare_words array<string>, rare_grams binary"
        lookup_rate = _occurrences_per_token(
            cold_ngrams, self.n_tokens
        ) + false_positive_rate(cold_filter) * (depth + 1)
        slices = _text_slices(
            docs, min(round(lookup_rate / LOOKUPS_PER_TOKEN), MAX_SCORING_SLICES)
        )
        return [
            texts.mapInArrow(
                score_batches, f"doc_id long, {score_fields}, {lookup_fields}"
            )
            for texts in slices
        ]


@dataclass(frozen=True)
class SuffixTreeLearner:
    """Fits a suffix tree with contexts of up to ``depth`` words from corpus-wide counts.

    A (context, next token) pair is a candidate if it occurs at least ``min_count`` times,
    regardless of corpus size. Its count is reduced by ``discount`` and smoothed towards the
    suffix's estimate with ``prior`` pseudo-counts. See ``build_suffix_tree`` for
    ``min_divergence``.
    """

    depth: int = 3
    min_count: int = 4
    discount: float = 0.9
    prior: float = 20.0
    min_divergence: float = 2.0

    def __post_init__(self) -> None:
        if not (self.prior > 0 and 0 < self.discount <= self.min_count):
            raise ValueError("prior must be positive, and discount in (0, min_count]")

    def fit(self, docs: DataFrame) -> SuffixTreeModel:
        """Fit on all rows by counting words, then the n-grams of each order in up to n scans."""
        spark = docs.sparkSession
        with _eager_shuffle_cleanup(spark), small_transfers(
            spark, _COUNTING_BATCH_BYTES
        ):
            return self._fit(select_clean_text(docs))

    def _fit(self, texts: DataFrame) -> SuffixTreeModel:
        spark = texts.sparkSession
        vocabulary = materialize_temp_table(_word_counts(texts))
        n_tokens, n_words = vocabulary.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        unigram_prob = (col("count") + 1) / (n_tokens + n_words + 1)
        unigrams = vocabulary.where(col("count") >= self.min_count).select(
            xxhash64("word").alias("key"), "count", unigram_prob.alias("chance")
        )

        n_shards = min_shard_count(spark, n_tokens, NGRAMS_PER_SHARD)
        bloom_filters = []

        def count_next_order(prev_ngrams: DataFrame) -> list[DataFrame]:
            bloom_filters.append(
                spark.sparkContext.broadcast(build_bloom_filter(prev_ngrams))
            )
            is_skewed = col("count") > _SKEW_FRACTION * n_tokens / n_shards
            skewed_contexts = (
                prev_ngrams.where(is_skewed).select("key").toArrow()["key"].to_numpy()
            )
            pass_rate = min(
                _occurrences_per_token(prev_ngrams, n_tokens)
                + false_positive_rate(bloom_filters[-1].value),
                1,
            )
            # Both context and suffix must pass the filter, and longer n-grams repeat less per batch.
            estimated_slices = pass_rate**2 * min(
                len(bloom_filters) + 1, n_tokens / SLICE_GRAMS
            )
            n_slices = max(round(estimated_slices), 1)
            return [
                _count_frequent_ngrams(
                    texts,
                    bloom_filters,
                    self.min_count,
                    n_shards,
                    skewed_contexts,
                    slice_id,
                    n_slices,
                )
                for slice_id in range(n_slices)
            ]

        smoothing_params = self.discount, self.prior, self.min_divergence
        levels = build_suffix_tree(
            unigrams, count_next_order, self.depth, *smoothing_params
        )
        return SuffixTreeModel(
            vocabulary, n_tokens, n_words, union_all(levels), len(levels) - 1
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _top_count_condition(counts_df: DataFrame, rows: int) -> Column:
    """Return the loosest ``count`` threshold predicate that matches at most ``rows`` rows."""
    histogram = counts_df.groupBy("count").agg(expr("count(*) AS size")).collect()
    for count, size in sorted(histogram, reverse=True):
        rows -= size
        if rows < 0:
            return col("count") > count
    return lit(True)


def _occurrences_per_token(counts_df: DataFrame, n_tokens: int) -> float:
    """Return the total occurrences of the n-grams in ``counts_df`` per token."""
    return counts_df.selectExpr("nvl(sum(count), 0)").first()[0] / max(n_tokens, 1)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]


def _text_slices(docs: DataFrame, max_slices: int) -> list[DataFrame]:
    """Hash-partition ``docs`` into up to ``max_slices`` slices and apply ``select_clean_text``."""
    n_slices = (
        min(max_slices, math.ceil(_total_text_bytes(docs) / SLICE_BYTES))
        if max_slices > 1
        else 1
    )
    if n_slices <= 1:
        return [select_clean_text(docs)]
    slice_id = pmod(xxhash64("doc_id", "text"), n_slices)
    return [select_clean_text(docs.where(slice_id == i)) for i in range(n_slices)]


def _look_up_ngrams(
    partial_scores: DataFrame, gains: DataFrame, slice_id: int, n_slices: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize one slice's partial scores with a ``row_no``, and its summed rare n-gram gains."""
    spark = partial_scores.sparkSession
    row_no = monotonically_increasing_id() * n_slices + slice_id
    with interim_tables(spark) as materialize:
        with small_transfers(spark):
            staged = materialize(partial_scores.withColumn("row_no", row_no))
        rare_gains = sum_gains(staged.selectExpr("row_no", "rare_grams AS keys"), gains)
        # The n-grams dominate disk usage, so drop them before any further shuffle.
        return materialize_temp_table(staged.drop("rare_grams")), rare_gains


def _index_words(word_counts: pa.Table) -> tuple[SortedKeyIndex, pa.Array, np.ndarray]:
    """Return an index of distinct word keys, their words, and weights (trailing 0 for misses)."""
    words = word_counts["word"].combine_chunks()
    keys, first_indices = np.unique(word_keys(words), return_index=True)
    weights = np.log10(word_counts["count"].to_numpy()[first_indices] + 1)
    return SortedKeyIndex(keys), words.take(first_indices), np.append(weights, 0)


def _score_hot_ngrams(
    keys: np.ndarray,
    rows: np.ndarray,
    depth: int,
    hot: SortedKeyIndex,
    gains: np.ndarray,
    cold_filter: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Sum the ``gains`` of each text's ``hot`` n-grams, and list misses that pass ``cold_filter``."""
    ngrams = NGrams(np.arange(len(rows)), keys)
    n_rows = rows[-1] + 1
    lifts, rare_ngrams = np.zeros(n_rows), []
    for _ in range(depth + 1):
        hot_indices = hot.find(ngrams.keys)
        lifts += np.bincount(rows[ngrams.places], gains[hot_indices], n_rows)
        is_rare = hot_indices < 0
        missing = np.flatnonzero(is_rare)
        is_rare[missing] = might_contain(cold_filter, ngrams.keys[missing])
        rare_ngrams.append(ngrams.where(is_rare))
        ngrams = ngrams.where((hot_indices >= 0) | is_rare).longer(rows)
    positions, keys = map(np.concatenate, zip(*rare_ngrams))
    bounds = lengths_to_offsets(np.bincount(rows[positions], minlength=n_rows))
    return lifts, pack_lists(bounds, keys[np.argsort(rows[positions], kind="stable")])


def _count_frequent_ngrams(
    texts: DataFrame,
    broadcast_filters: list[Broadcast],
    least: int,
    n_shards: int,
    skewed_contexts: np.ndarray,
    slice_id: int,
    n_slices: int,
) -> DataFrame:
    """Count next-order n-grams, given a Bloom filter of the frequent n-grams of each lower order.

    N-grams are sharded by context, so a batch emits each context as one contiguous run. Only those
    with a context in ``skewed_contexts`` are salted across all shards. Contexts are also
    hash-partitioned into ``n_slices`` slices, and each call counts only the slice ``slice_id``.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bloom_filters = [broadcast.value for broadcast in broadcast_filters]
        contexts, suffixes, counts = _count_ngrams(
            batch["text"], bloom_filters, slice_id, n_slices
        )
        shard_keys = contexts.copy()
        skewed_indices = np.flatnonzero(pd.Index(contexts).isin(skewed_contexts))
        shard_keys[skewed_indices] = ngram_keys(
            contexts[skewed_indices], suffixes[skewed_indices]
        )
        order, bounds, shard_ids = sort_into_shards(
            (shard_keys >> 32).astype(np.int32) % n_shards
        )
        return pa.record_batch(
            {
                "shard": shard_ids,
                "contexts": pack_lists(bounds, contexts[order]),
                "suffixes": pack_lists(bounds, suffixes[order]),
                "counts": pack_lists(bounds, counts[order]),
            }
        )

    def count_batches(batches: Batches) -> Batches:
        return map(count_batch, split_batches(batches, _COUNTING_BATCH_BYTES))

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        contexts, suffixes = (
            unpack_values(shard[name], np.int64) for name in ("contexts", "suffixes")
        )
        keys, first_indices, counts = _sum_ngram_counts(
            contexts, suffixes, unpack_values(shard["counts"], np.uint32)
        )
        frequent = np.flatnonzero(counts >= least)
        ngram_columns = {
            "context": contexts[first_indices[frequent]],
            "suffix": suffixes[first_indices[frequent]],
        }
        return pa.table(
            {"key": keys[frequent], **ngram_columns, "count": counts[frequent]}
        )

    packed_schema = "shard int, contexts binary, suffixes binary, counts binary"
    partial_counts = by_shard(texts.mapInArrow(count_batches, packed_schema))
    return partial_counts.applyInArrow(
        aggregate_shard, "key long, context long, suffix long, count long"
    )


def _count_ngrams(
    texts: pa.Array,
    bloom_filters: list[np.ndarray],
    slice_id: int = 0,
    n_slices: int = 1,
) -> tuple:
    """Return context, suffix and count of the distinct n-grams whose parts pass ``bloom_filters``.

    The output is clustered by context so that it compresses well.
    """
    chunk_ranges = pairwise(
        run_bounds(np.cumsum(byte_lengths(texts)) // _CHUNK_BYTES).tolist()
    )
    chunk_ngrams = (
        _find_ngrams(texts[start:stop], bloom_filters, slice_id, n_slices)
        for start, stop in chunk_ranges
    )
    contexts, suffixes = map(np.concatenate, zip(*chunk_ngrams))
    # Plain integers sort fastest, so pack context bits, suffix bits and the index into one sort key.
    # If two n-grams collide on those bits, a count may be split into several partial counts.
    index_bits = len(contexts).bit_length()
    order = contexts ^ (suffixes >> 1 & 2 ** (32 + index_bits // 2) - 1)
    order &= -(2**index_bits)
    order |= np.arange(len(order))
    order.sort()
    order &= 2**index_bits - 1
    contexts = contexts[order]
    suffixes = suffixes[order]
    bounds = run_bounds(contexts, suffixes)
    return (
        contexts[bounds[:-1]],
        suffixes[bounds[:-1]],
        np.diff(bounds).astype(np.uint32),
    )


def _find_ngrams(
    texts: pa.Array, bloom_filters: list[np.ndarray], slice_id: int, n_slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return context and suffix of each n-gram in one slice whose parts pass ``bloom_filters``."""
    tokens = split_tokens(texts)
    keys, rows = tokens.keys(), tokens.rows()
    ngrams = NGrams(np.arange(len(keys)), keys)
    # An n-gram cannot be more frequent than either of its (n-1)-grams. The bigram filter, when
    # present, also prunes rare words.
    if len(bloom_filters) == 1:
        ngrams = ngrams.where(might_contain(bloom_filters[0], keys))
    for bloom_filter in bloom_filters[1:]:
        ngrams = ngrams.longer(rows)
        ngrams = ngrams.where(might_contain(bloom_filter, ngrams.keys))
    _, contexts, suffixes = ngrams.neighbours(rows)
    in_slice = np.flatnonzero((contexts & 0xFFFF) * n_slices >> 16 == slice_id)
    return contexts[in_slice], suffixes[in_slice]


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return the key of each distinct n-gram, one of its positions, and its total count."""
    keys = ngram_keys(contexts, suffixes)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    first_indices = order[bounds[:-1]]
    return keys[first_indices], first_indices, list_sums(bounds, counts[order])


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count all tokens, shuffling each batch's counts as one packed row per shard, not per word."""
    n_shards = min_shard_count(
        texts.sparkSession, _total_text_bytes(texts), TEXT_BYTES_PER_SHARD
    )

    def count_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _COUNTING_BATCH_BYTES):
            chunks = split_batches([batch], 2 * _CHUNK_BYTES)
            tokens = pa.chunked_array(
                split_tokens(chunk["text"]).words() for chunk in chunks
            )
            words, counts = tokens.value_counts().flatten()
            order, bounds, shard_ids = sort_into_shards(word_keys(words) % n_shards)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "words": pc.binary_join(
                        to_list_array(bounds, words.take(order)), " "
                    ),
                    "counts": pack_lists(
                        bounds, counts.to_numpy().astype(np.uint32)[order]
                    ),
                }
            )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        words = pc.list_flatten(pc.split_pattern(shard["words"], " "))
        counts = unpack_values(shard["counts"], np.uint32).astype(np.int64)
        by_word = pa.table({"word": words, "count": counts}).group_by(
            "word", use_threads=False
        )
        totals = by_word.aggregate([("count", "sum")])
        return pa.table({"word": totals["word"], "count": totals["count_sum"]})

    partial_counts = by_shard(
        texts.mapInArrow(count_batches, "shard int, words string, counts binary")
    )
    return partial_counts.applyInArrow(aggregate_shard, "word string, count long")
