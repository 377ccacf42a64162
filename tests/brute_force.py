"""Single-machine reference implementations for calculations that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from numpy.typing import ArrayLike


def sorted_non_missing(values: Iterable[float | None]) -> list[float]:
    """Return the values that are neither null nor NaN, sorted."""
    return sorted(
        value for value in values if value is not None and not math.isnan(value)
    )


def assert_rank_near(
    value: float, values: Sequence[float], quantile: float, error: float
) -> None:
    """Assert that ``value`` occurs in ``values`` at a rank within error*n+1 of quantile*n."""
    min_rank = sum(v < value for v in values) + 1
    max_rank = sum(v <= value for v in values)
    tol = error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tol <= quantile * len(values) <= max_rank + tol
    )


def iqr_fences(values: Sequence[float]) -> tuple[float, float]:
    """Return the lower and upper 1.5 * IQR outlier bounds. ``values`` must be sorted."""
    q1, q3 = (
        values[math.ceil(quantile * len(values)) - 1] for quantile in (0.25, 0.75)
    )
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def fit_logistic(
    features: ArrayLike, labels: ArrayLike, reg_param: float = 0.0
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimising mean log loss plus L2 penalty (Newton's method)."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    means = features.mean(axis=0)
    design = np.column_stack([features - means, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    ridge = np.diag([reg_param * len(labels)] * len(means) + [0])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + ridge
        weights += np.linalg.lstsq(
            hessian, design.T @ (labels - probs) - ridge @ weights
        )[0]
    return weights[:-1], weights[-1] - means @ weights[:-1]


def probabilities(
    features: ArrayLike, weights: np.ndarray, intercept: float
) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.asarray(features, float) @ weights + intercept)))


def pairwise_auc(scores: ArrayLike, labels: ArrayLike) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def weighted_metrics(predictions: ArrayLike, labels: ArrayLike) -> dict[str, float]:
    predictions = np.asarray(predictions)
    labels = np.asarray(labels)
    totals = np.zeros(3)
    for label in set(labels):
        true_positives = ((labels == label) & (predictions == label)).sum()
        precision = true_positives / max((predictions == label).sum(), 1)
        recall = true_positives / (labels == label).sum()
        f1 = 2 * precision * recall / (precision + recall) if true_positives else 0
        totals += (labels == label).mean() * np.array([precision, recall, f1])
    names = ["weighted_precision", "weighted_recall", "weighted_f1"]
    return {"accuracy": (predictions == labels).mean(), **dict(zip(names, totals))}


def rmse(actual: ArrayLike, predicted: ArrayLike) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(actual, float) - np.asarray(predicted)) ** 2))
    )
