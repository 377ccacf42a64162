"""Classification metrics as column expressions over confusion matrix counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide

WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def class_metrics(
    actual: Column, predicted: Column, correct: Column
) -> dict[str, Column]:
    """Return one class's precision, recall and F1 from its actual, predicted and correct counts."""
    return {
        "precision": safe_divide(correct, predicted),
        "recall": safe_divide(correct, actual),
        "f1": safe_divide(2 * correct, actual + predicted),
    }


def weighted_metrics() -> dict[str, Column]:
    """Return the ``WEIGHTED_METRICS`` for binary classification, weighted by class support.

    Requires the columns test_rows, positives, true_positives and false_positives.
    """
    total = col("test_rows")
    positives = col("positives")
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    negatives = total - positives
    predicted_positives = true_positives + false_positives
    true_negatives = negatives - false_positives
    pos_metrics = class_metrics(positives, predicted_positives, true_positives)
    neg_metrics = class_metrics(negatives, total - predicted_positives, true_negatives)
    accuracy = safe_divide(true_positives + true_negatives, total)

    def weighted(metric: str) -> Column:
        return safe_divide(
            positives * pos_metrics[metric] + negatives * neg_metrics[metric], total
        )

    # Support-weighted recall reduces to correct / total, which equals accuracy.
    return dict(
        zip(
            WEIGHTED_METRICS,
            [accuracy, weighted("precision"), accuracy, weighted("f1")],
        )
    )


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error as an aggregate; null if no row has both values."""
    error = actual - predicted
    return sqrt(avg(error * error))
