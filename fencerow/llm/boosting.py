"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, in breadth-first order.

    The children of node ``i`` are ``2i + 1`` and ``2i + 2``, and a value above the threshold goes
    right. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trains trees by Newton boosting on the logistic loss, with histogram-based split finding."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_weight: float = 0.5
    min_gain: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit on finite features and 0/1 labels. A model fit on empty input always predicts 0.5."""
        n_internal = 2**self.depth - 1
        model = BoostedTrees(
            prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.n_trees, n_internal), np.intp),
            thresholds=np.full((self.n_trees, n_internal), np.inf),
            leaves=np.zeros((self.n_trees, n_internal + 1)),
        )
        if not len(samples):
            return model
        quantiles = np.arange(1, self.n_bins + 1) / self.n_bins
        edges = np.quantile(samples.astype(float), quantiles, axis=0).T
        edges[:, -1] = np.inf
        bins = np.array(
            [np.searchsorted(upper, values) for upper, values in zip(edges, samples.T)]
        )
        margin = np.full(len(samples), model.prior)
        row_indices = np.arange(len(samples))
        for tree in range(self.n_trees):
            probability = _sigmoid(margin)
            residual, hessian = labels - probability, probability * (1 - probability)
            node = np.zeros(len(samples), np.intp)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    bins, node, 2**level, residual, hessian
                )
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, nodes] = feature
                model.thresholds[tree, nodes] = edges[feature, split_bin]
                node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
            residual_sum, hessian_sum = (
                np.bincount(node, values, n_internal + 1)
                for values in (residual, hessian)
            )
            model.leaves[tree] = (
                self.learning_rate * residual_sum / (hessian_sum + self.penalty)
            )
            margin += model.leaves[tree, node]
        return model

    def _best_splits(
        self,
        bins: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        *gradient_stats: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each node of a level, the best feature and the last bin that goes left."""
        histogram_indices = bins + node * self.n_bins

        def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
            sums = np.array(
                [
                    np.bincount(indices, values, n_nodes * self.n_bins)
                    for indices in histogram_indices
                ]
            )
            return (
                sums.reshape(len(bins), n_nodes, self.n_bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return residual_sum**2 / (hessian_sum + self.penalty)

        left_residual, left_hessian = map(build_cumulative_histogram, gradient_stats)
        total_residual = left_residual[:, :, -1:]
        total_hessian = left_hessian[:, :, -1:]
        split_score = score_leaf(left_residual, left_hessian) + score_leaf(
            total_residual - left_residual, total_hessian - left_hessian
        )
        is_valid_split = (
            np.minimum(left_hessian, total_hessian - left_hessian)
            >= self.min_leaf_weight
        )
        gain = np.where(
            is_valid_split, split_score - score_leaf(total_residual, total_hessian), 0
        ).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.n_bins)
        return feature, np.where(
            gain.max(axis=1) > self.min_gain, split_bin, self.n_bins - 1
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
