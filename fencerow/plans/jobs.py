"""Shared helpers for the three end-to-end jobs: writing tables and evaluating classifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fencerow.functions.scores import WEIGHTED_METRICS
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.metrics import classification_metrics
from fencerow.operators.models import LogisticModel
from fencerow.operators.split import filter_test_rows, train_rows
from fencerow.operators.steps import require_choice
from fencerow.session import run_concurrently
from fencerow.sources.store import replace_table

# The rows used to fit imputation values, IQR bounds, caps, ranks and scales. 'train' prevents test
# data from leaking into the model; 'all' makes the preprocessed table independent of the split.
FitOn = Literal["all", "train"]


def select_fit_rows(split_df: DataFrame, fit_on: FitOn) -> DataFrame:
    """Return the rows of a split DataFrame used to fit the preprocessing steps."""
    require_choice("fit_on", fit_on, FitOn)
    return train_rows(split_df) if fit_on == "train" else split_df


def write_output_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build independent tables concurrently, write each under its name, and return them."""

    def build_and_write(name: str) -> DataFrame:
        return replace_table(builders[name](), f"{output_dir}/{name}")

    tables = run_concurrently(
        spark, *[partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, tables))


def evaluate_classifier(
    model: LogisticModel,
    features: DataFrame,
    label: str,
    predictions_path: str | None = None,
) -> DataFrame:
    """Score the test split of ``features`` and return one row of split sizes and test metrics.

    The metrics are null if either split is missing a class. If ``predictions_path`` is set, the
    test predictions are written there and the metrics are computed from the written table.
    """
    predictions = model.transform(filter_test_rows(features)).drop(
        FEATURES_COLUMN, "side"
    )
    if predictions_path:
        predictions = replace_table(predictions, predictions_path)
    metrics = classification_metrics(predictions, label)
    metrics = metrics.selectExpr(f"{model.train_rows}L AS train_rows", "*")
    if model.saw_both_classes:
        return metrics
    null_metric = lit(None).cast("double")
    return metrics.withColumns(dict.fromkeys(["auc", *WEIGHTED_METRICS], null_metric))
