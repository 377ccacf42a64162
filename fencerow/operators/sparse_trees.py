"""Sparse gradient-boosted regression trees whose cost scales with the number of stored entries.

MLlib stores and scans a bin for every feature of every row. Here each task builds histograms from
the stored vector entries only, and derives each feature's implicit zeros by subtracting from the
node total. Thresholds, splits and step sizes match ``GBTRegressor``, except that ties between
equally good splits are broken by taking the first.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, inline

from fencerow.functions.vectors import stored_entries
from fencerow.operators.features import FEATURES_COLUMN

# MLlib's GBT defaults.
MAX_BINS = 32
THRESHOLD_ROWS = 10_000
STEP_SIZE = 0.1

ROWS_PER_TASK = 1_000_000

# Above this many tasks, histograms are partially merged on the executors first.
_FAN_IN = 64
# Relative gain differences below this tolerance are treated as rounding error.
_TIE_TOLERANCE = 1e-9

# A batch of rows: the row count, then the row and bin index of each stored entry, sorted by bin.
Block = tuple[int, np.ndarray, np.ndarray]
# The highest bin routed to the left child for each level and node, then the leaf values.
Tree = tuple[list[list[int]], list[float]]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FeatureBins:
    """The bins defined by each feature's ``thresholds``, indexed consecutively across features."""

    def __init__(self, thresholds: Sequence[Sequence[float]]) -> None:
        bins_per_feature = [len(edges) + 1 for edges in thresholds]
        self.bounds = np.cumsum([0, *bins_per_feature], dtype=np.int32)
        self.slots = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
        self._ends = _encode_sort_keys(
            self.slots, np.concatenate([[*edges, np.inf] for edges in thresholds])
        )
        self.zeros = self._find(
            np.arange(len(bins_per_feature)), np.zeros(len(bins_per_feature))
        )

    def block(self, entries: pa.Array) -> Block:
        """Bin the ``stored_entries`` of a batch of vectors."""
        bin_ids = self._find(
            *(field.to_numpy() for field in entries.flatten().flatten())
        )
        row_ids = np.repeat(
            np.arange(len(entries), dtype=np.int32), entries.value_lengths()
        )
        order = np.argsort(bin_ids, kind="stable")
        return len(entries), row_ids[order], bin_ids[order]

    def nodes(self, splits: Sequence[Sequence[int]], block: Block) -> np.ndarray:
        """Return the index of the node each row reaches after applying all levels of ``splits``."""
        n_rows, row_ids, bin_ids = block
        split_features = np.unique(
            [self.slots[bin_id] for level in splits for bin_id in level]
        )
        dense_bins = np.empty((len(split_features), n_rows), np.int32)
        for column, feature_id in zip(dense_bins, split_features):
            entry_slice = slice(
                *np.searchsorted(bin_ids, self.bounds[feature_id : feature_id + 2])
            )
            column[:] = self.zeros[feature_id]
            column[row_ids[entry_slice]] = bin_ids[entry_slice]
        node_ids = np.zeros(n_rows, np.intp)
        row_offsets = np.arange(n_rows)
        for level in map(np.array, splits):
            starts = np.searchsorted(split_features, self.slots[level]) * n_rows
            node_ids = 2 * node_ids + (
                dense_bins.take(starts[node_ids] + row_offsets) > level[node_ids]
            )
        return node_ids

    def predict(self, tree: Tree, block: Block) -> np.ndarray:
        """Return the leaf value for each row."""
        splits, leaf_values = tree
        return np.array(leaf_values)[self.nodes(splits, block)]

    def _find(self, feature_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._ends, _encode_sort_keys(feature_ids, values)
        ).astype(np.int32)


def find_thresholds(
    train_df: DataFrame, n_rows: int, n_features: int, seed: int
) -> list[list[float]]:
    """Return each feature's candidate split thresholds, using quantiles of the same sample as MLlib."""
    spark = train_df.sparkSession
    sample_fraction = min(1.0, THRESHOLD_ROWS / n_rows)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = train_df._jdf.javaRDD().sample(False, sample_fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, train_df._jdf.schema()), spark
    )
    counts = defaultdict(Counter)
    for feature_id, value in sample_df.select(
        inline(stored_entries(FEATURES_COLUMN))
    ).collect():
        if value != 0:
            counts[feature_id][value] += 1
    return [
        _compute_bin_thresholds(
            counts[i], sample_fraction * n_rows, min(MAX_BINS, n_rows)
        )
        for i in range(n_features)
    ]


def fit_boosted_trees(
    train_df: DataFrame, n_rows: int, cells: FeatureBins, n_trees: int, depth: int
) -> list[Tree]:
    """Fit boosted trees to the ``label`` of all ``n_rows`` examples, with one pass per tree level."""
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    blocks_rdd = _blocks(
        train_df.coalesce(max(parallelism, n_rows // ROWS_PER_TASK)), cells
    )
    trees, cached_rdds = [], []
    try:
        for _ in range(n_trees):
            cached_rdds.append(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            # The gradient of the squared error is twice the residual.
            trees.append(
                _fit_tree(blocks_rdd, cells, depth, 2 * STEP_SIZE if trees else 1.0)
            )
            blocks_rdd = blocks_rdd.map(partial(_update_residuals, cells, trees[-1]))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def predict_ensemble(cells: FeatureBins, trees: Sequence[Tree]) -> Column:
    """Return the boosted ensemble's prediction for the ``features`` vector column."""

    def predict_batch(entries: pa.Array) -> pa.Array:
        block = cells.block(entries)
        return pa.array(sum(cells.predict(tree, block) for tree in trees))

    return arrow_udf(predict_batch, "double")(stored_entries(FEATURES_COLUMN))


def _encode_sort_keys(feature_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers that sort by feature, then value; NaN is treated as +inf."""
    return (
        np.column_stack([feature_ids, np.fmin(values, np.inf)])
        .view(np.complex128)
        .ravel()
    )


def _compute_bin_thresholds(
    counts: Mapping[float, float], total: float, n_bins: int
) -> list[float]:
    """Compute roughly equal-frequency bin thresholds from a feature's nonzero value counts."""
    zero_count = total - sum(counts.values())
    counts = {**counts, 0.0: zero_count} if zero_count > 0.5 else counts
    thresholds = []
    cumulative = 0.0
    target = total / n_bins
    for low, high in pairwise(sorted(counts)):
        cumulative += counts[low]
        if len(counts) <= n_bins or abs(cumulative - target) < abs(
            cumulative + counts[high] - target
        ):
            thresholds.append((low + high) / 2)
            target += total / n_bins
    return thresholds


def _blocks(train_df: DataFrame, cells: FeatureBins) -> RDD:
    """Convert the training examples to an RDD of (block, labels) pairs."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [*cells.block(batch["entries"])[1:], batch["label"].to_numpy()]
            yield pa.record_batch(
                [[a.tobytes()] for a in arrays], ["rows", "cells", "labels"]
            )

    def deserialize_block(row: Row) -> tuple[Block, np.ndarray]:
        labels = np.frombuffer(row.labels)
        return (
            len(labels),
            *(np.frombuffer(buffer, np.int32) for buffer in row[:2]),
        ), labels

    label = col("label").cast("double")
    entries_df = train_df.select(
        stored_entries(FEATURES_COLUMN).alias("entries"), label
    )
    return entries_df.mapInArrow(
        serialize_blocks, "rows binary, cells binary, labels binary"
    ).rdd.map(deserialize_block)


def _update_residuals(
    cells: FeatureBins, tree: Tree, item: tuple[Block, np.ndarray]
) -> tuple[Block, np.ndarray]:
    block, residuals = item
    return block, residuals - cells.predict(tree, block)


def _fit_tree(
    blocks_rdd: RDD, cells: FeatureBins, depth: int, step_size: float
) -> Tree:
    """Fit one tree to the residuals. Each leaf value is its mean residual times ``step_size``."""
    splits = []
    reduce_depth = 1 if blocks_rdd.getNumPartitions() <= _FAN_IN else 2
    for _ in range(depth):
        histograms = blocks_rdd.mapPartitions(
            partial(_build_histograms, cells, splits)
        ).treeReduce(np.add, reduce_depth)
        level_splits, (counts, residual_sums) = _best_splits(cells, histograms)
        splits = [*splits, level_splits]
    return splits, (step_size * residual_sums / np.maximum(counts, 1)).tolist()


def _build_histograms(
    cells: FeatureBins, splits: list[list[int]], items: Iterator
) -> Iterator[np.ndarray]:
    """Count rows and sum residuals by node and bin. An extra final bin holds each node's totals."""
    n_nodes = 2 ** len(splits)
    n_bins = len(cells.slots) + 1
    histograms = np.zeros((2, n_nodes, n_bins))
    for block, residuals in items:
        _, row_ids, bin_ids = block
        node_ids = cells.nodes(splits, block)
        flat_indices = (node_ids * n_bins).take(row_ids) + bin_ids
        histograms[0] += np.bincount(flat_indices, None, histograms[0].size).reshape(
            n_nodes, -1
        )
        histograms[1] += np.bincount(
            flat_indices, residuals.take(row_ids), histograms[0].size
        ).reshape(n_nodes, -1)
        histograms[..., -1] += [
            np.bincount(node_ids, weights, n_nodes) for weights in (None, residuals)
        ]
    yield histograms


def _best_splits(
    cells: FeatureBins, histograms: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return each node's best split and its child counts and sums. With no gain, all rows go left."""
    histograms, totals, starts = (
        histograms[..., :-1].copy(),
        histograms[..., -1:],
        cells.bounds[:-1],
    )
    histograms[..., cells.zeros] += totals - np.add.reduceat(
        histograms, starts, axis=-1
    )
    cumulative = histograms.cumsum(axis=-1)
    left = cumulative - (cumulative - histograms)[..., starts[cells.slots]]
    right = totals - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * mean_diff**2
    max_gains = gains.max(axis=1)
    first_best_bins = (gains >= max_gains[:, None] * (1 - _TIE_TOLERANCE)).argmax(
        axis=1
    )
    split_bins = np.where(max_gains > 0, first_best_bins, len(cells.slots) - 1)
    child_stats = np.stack(
        [side[:, np.arange(len(split_bins)), split_bins] for side in (left, right)], -1
    )
    return split_bins.tolist(), child_stats.reshape(2, -1)
