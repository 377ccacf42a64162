"""Evaluation metrics for scores and predictions, returned as DataFrames.

Ranking metrics are exact. Rows are first aggregated to counts per distinct score, so ties add no
cost. Running totals are then computed over score ranges, so no single task processes every score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, when

from fencerow.frames import name_positions, unpivot_numeric
from fencerow.functions.columns import column, quoted
from fencerow.functions.missing import number, number_sql
from fencerow.functions.scores import class_metrics, rmse, weighted_metrics
from fencerow.operators.running import running_totals

# Pairs of a negative at this score and a higher-scoring positive; tied pairs count as half.
_CONCORDANT_PAIRS_SQL = "negatives * (positives_through - positives / 2)"


def score_ranking(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score``, with running totals.

    Totals accumulate in descending score order. Rows with a missing score, or with a label other
    than 0 or 1, are ignored.
    """
    counts_df = (
        df.where(f"{quoted(label)} IN (0, 1) AND {number_sql(score)} IS NOT NULL")
        .groupBy(*map(column, by), number(score).alias("score"))
        .agg(
            expr(f"count_if({quoted(label)} = 1) AS positives"),
            expr(f"count_if({quoted(label)} = 0) AS negatives"),
        )
    )
    sum_cols = {"positives": "positives", "negatives": "negatives"}
    return running_totals(counts_df, [-col("score")], sum_cols, by)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that ``threshold``."""
    return score_ranking(df, label, score).selectExpr(
        "score AS threshold",
        "positives_through AS true_positives",
        "negatives_through AS false_positives",
        "try_divide(positives_through, positives_total) AS tpr",
        "try_divide(negatives_through, negatives_total) AS fpr",
    )


def area_under_roc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts and ``auc``, the probability that a positive scores above a negative.

    Ties count as half. ``auc`` is null if either class is absent.
    """
    ranked_df = score_ranking(df, label, score, by)
    return ranked_df.groupBy(*map(column, by)).agg(
        *_class_counts(), _auc(_CONCORDANT_PAIRS_SQL).alias("auc")
    )


def column_aucs(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Return the univariate ``area_under_roc`` of each column, in one scan."""
    scores_df = unpivot_numeric(df, columns, keep=[label])
    auc_df = area_under_roc(scores_df, label, "_value", by=["_position"])
    return name_positions(auc_df, columns).fillna(0, ["positives", "negatives"])


def binned_auc(
    df: DataFrame, label: str, score: str, num_bins: int = 1000
) -> DataFrame:
    """Return ``auc_exact`` and ``auc_binned``, which treats scores in the same bin as tied.

    Bins cover equal steps along the ROC curve rather than equal row counts. This keeps the error
    below 2/``num_bins`` even with class imbalance or many ties. The ``bins`` output column is the
    number of bins actually used.
    """
    roc_offset_sql = """
        coalesce(try_divide(positives_through - positives, positives_total), 0)
        + coalesce(try_divide(negatives_through - negatives, negatives_total), 0)
    """
    binned_df = (
        score_ranking(df, label, score)
        .groupBy(expr(f"floor(({roc_offset_sql}) / 2 * {num_bins})"))
        .agg(
            *_class_counts(),
            F.max("positives_through").alias("positives_through"),
            expr(f"sum({_CONCORDANT_PAIRS_SQL}) AS exact_wins"),
        )
    )
    return binned_df.agg(
        *_class_counts(),
        _auc("exact_wins").alias("auc_exact"),
        _auc(_CONCORDANT_PAIRS_SQL).alias("auc_binned"),
        count("*").cast("int").alias("bins"),
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return one row of test_rows, positives, true_positives and false_positives."""
    return df.selectExpr(*_confusion_sql(label, f"{quoted(prediction)} = 1"))


def class_report(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return the row counts, precision, recall and F1 for each ``outcome`` class (0 and 1)."""
    count_cols = ["actual_rows", "predicted_rows", "correct_rows"]
    per_class_df = confusion_counts(df, label, prediction).selectExpr(f"""stack(
            2,
            0, test_rows - positives, test_rows - true_positives - false_positives,
               test_rows - positives - false_positives,
            1, positives, true_positives + false_positives, true_positives
        ) AS (outcome, {", ".join(count_cols)})""")
    metrics = class_metrics(*map(col, count_cols))
    return per_class_df.withColumns(
        {f"class_{name}": value for name, value in metrics.items()}
    )


def threshold_metrics(
    df: DataFrame,
    label: str,
    threshold_pcts: Sequence[int],
    probability: str = "probability",
) -> DataFrame:
    """Return confusion counts and weighted metrics, predicting 1 above each percent threshold."""

    def build_counts_sql(threshold_pct: int) -> str:
        confusion_exprs = _confusion_sql(
            label, f"{quoted(probability)} > {threshold_pct}D / 100"
        )
        return f"struct({threshold_pct} AS threshold_pct, {', '.join(confusion_exprs)})"

    counts_df = df.selectExpr(
        f"array({', '.join(map(build_counts_sql, threshold_pcts))}) AS cut_offs"
    )
    return counts_df.select(inline("cut_offs")).withColumns(weighted_metrics())


def classification_metrics(
    df: DataFrame,
    label: str,
    probability: str = "probability",
    threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``test_rows``, ``auc`` and the weighted metrics in a single scan of the scores.

    A row is predicted as 1 above ``threshold``. All metrics are null if either class is absent.
    """

    def sum_above_threshold(count_col: str) -> Column:
        return F.sum(when(col("score") > threshold, col(count_col)).otherwise(0))

    counts_df = (
        score_ranking(df, label, probability, by)
        .groupBy(*map(column, by))
        .agg(
            expr("coalesce(sum(positives + negatives), 0) AS test_rows"),
            F.sum("positives").alias("positives"),
            sum_above_threshold("positives").alias("true_positives"),
            sum_above_threshold("negatives").alias("false_positives"),
            _auc(_CONCORDANT_PAIRS_SQL).alias("auc"),
        )
    )
    has_both_classes = col("auc").isNotNull()
    metrics = [
        when(has_both_classes, value).alias(name)
        for name, value in weighted_metrics().items()
    ]
    return counts_df.select(*map(column, by), "test_rows", "auc", *metrics)


def regression_errors(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``prediction`` and ``baseline`` against the label; supports streaming DataFrames.

    ``test_rows`` counts all rows, while errors are computed over labelled rows only.
    """
    actual = number(label)
    return df.groupBy(*map(column, by)).agg(
        count("*").alias("test_rows"),
        avg(actual).alias(f"mean_{label}"),
        avg("prediction").alias("mean_prediction"),
        rmse(actual, col("prediction")).alias("rmse"),
        rmse(actual, col("baseline")).alias("baseline_rmse"),
    )


def _class_counts() -> list[Column]:
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("positives", "negatives")
    ]


def _auc(concordant_sql: str) -> Column:
    # Cast to double, as the pair count overflows a 64-bit integer at a few billion rows.
    return expr(
        f"try_divide(sum({concordant_sql}), double(sum(positives)) * sum(negatives))"
    )


def _confusion_sql(label: str, predicted_positive_sql: str) -> list[str]:
    label = quoted(label)
    return [
        f"count_if({label} IN (0, 1)) AS test_rows",
        f"count_if({label} = 1) AS positives",
        f"count_if({label} = 1 AND {predicted_positive_sql}) AS true_positives",
        f"count_if({label} = 0 AND {predicted_positive_sql}) AS false_positives",
    ]
