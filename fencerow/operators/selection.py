"""Model selection by cross-validation, without using the test set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fencerow.frames import union_all
from fencerow.functions.columns import column
from fencerow.operators.metrics import area_under_roc
from fencerow.operators.models import LogisticClassifier
from fencerow.session import run_concurrently


def cross_validated_aucs(
    features_df: DataFrame,
    candidates: Sequence[LogisticClassifier],
    fold_col: str,
    n_folds: int,
) -> list[float | None]:
    """Return each candidate's mean ROC AUC across folds numbered from 0.

    Each fold is scored by a model trained on the other folds. All AUCs are None if any fold is
    missing a class. Models are trained concurrently and their scores are ranked in a single pass.
    ``features_df`` is read many times, so it should be materialised first.
    """
    label_col = candidates[0].label
    is_valid = column(label_col).isin(0, 1) & column(fold_col).between(0, n_folds - 1)
    fold_classes_df = (
        features_df.where(is_valid)
        .select(column(fold_col), column(label_col))
        .distinct()
    )
    if fold_classes_df.count() < 2 * n_folds:
        return [None] * len(candidates)

    def score_fold(candidate_index: int, validation_fold: int) -> DataFrame:
        model = candidates[candidate_index].fit(
            features_df.where(column(fold_col) != validation_fold)
        )
        scored_df = model.transform(
            features_df.where(column(fold_col) == validation_fold)
        )
        candidate_col = lit(candidate_index).alias("_candidate")
        return scored_df.select(
            candidate_col, column(fold_col), column(label_col), "log_odds"
        )

    trials = [
        partial(score_fold, i, fold)
        for i in range(len(candidates))
        for fold in range(n_folds)
    ]
    scores_df = union_all(run_concurrently(features_df.sparkSession, *trials))
    auc_rows = area_under_roc(
        scores_df, label_col, "log_odds", by=["_candidate", fold_col]
    ).collect()
    return [
        fmean(row.auc for row in auc_rows if row["_candidate"] == candidate_index)
        for candidate_index in range(len(candidates))
    ]
