"""Baseline predictors, fitted on the training set and evaluated on the test set.

A baseline predicts a constant per group, so its test error can be derived from a few train and
test aggregates per group. This takes a single scan and no joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from fencerow.frames import checkpoint_frame
from fencerow.functions.columns import column, double_literal
from fencerow.functions.missing import number_sql
from fencerow.functions.scores import WEIGHTED_METRICS, weighted_metrics
from fencerow.operators.split import TEST, TRAIN


def majority_baselines(
    split_df: DataFrame, label: str, by: Sequence[str], grouped_name: str
) -> DataFrame:
    """Return the weighted metrics of majority-class baselines for a 0/1 label; ties predict 0.

    The ``baseline`` 'overall' uses the majority class of all training rows. ``grouped_name`` uses
    that of the row's group, falling back to the overall one if the group has no training rows.
    """
    group_stats, overall_mean = _group_means(split_df, label, by)

    def build_confusion_exprs(mean: str) -> list[str]:
        prediction = f"int(({mean} > 0.5) IS TRUE)"
        return [
            "coalesce(sum(test_rows), 0) AS test_rows",
            "sum(test_sum) AS positives",
            f"sum({prediction} * test_sum) AS true_positives",
            f"sum({prediction} * (test_rows - test_sum)) AS false_positives",
        ]

    baselines = {
        "overall": build_confusion_exprs(overall_mean),
        grouped_name: build_confusion_exprs(f"coalesce(train_mean, {overall_mean})"),
    }
    metrics = _aggregate_baselines(group_stats, baselines).withColumns(
        weighted_metrics()
    )
    return metrics.select("baseline", "test_rows", *WEIGHTED_METRICS)


def mean_baselines(
    split_df: DataFrame, label: str, by: Sequence[str], grouped_name: str
) -> DataFrame:
    """Return the ``rmse`` of predicting the mean training label; null if train or test is empty.

    The ``baseline`` 'overall' uses the mean of all training rows. ``grouped_name`` uses the group
    mean, or the overall mean for the ``fallback_rows``, whose group has no training rows.
    """
    group_stats, overall_mean = _group_means(split_df, label, by)

    def build_error_exprs(mean: str, is_fallback: str) -> list[str]:
        squared_error = (
            f"test_rows * (test_variance + pow(test_sum / test_rows - {mean}, 2))"
        )
        return [
            "coalesce(sum(test_rows), 0) AS test_rows",
            f"coalesce(sum(if({is_fallback}, test_rows, 0)), 0) AS fallback_rows",
            f"sqrt(sum({squared_error}) / sum(test_rows)) AS rmse",
        ]

    baselines = {
        "overall": build_error_exprs(overall_mean, "false"),
        grouped_name: build_error_exprs(
            f"coalesce(train_mean, {overall_mean})", "train_mean IS NULL"
        ),
    }
    return _aggregate_baselines(group_stats, baselines)


def _group_means(
    split_df: DataFrame, label: str, by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return label aggregates for groups with test rows, and the overall training mean as SQL."""
    train_label = f"if(side = '{TRAIN}', {number_sql(label)}, null)"
    test_label = f"if(side = '{TEST}', {number_sql(label)}, null)"
    group_stats = checkpoint_frame(
        split_df.groupBy(*map(column, by)).agg(
            expr(f"count({train_label}) AS train_rows"),
            expr(f"sum({train_label}) AS train_sum"),
            expr(f"avg({train_label}) AS train_mean"),
            expr(f"count({test_label}) AS test_rows"),
            expr(f"sum({test_label}) AS test_sum"),
            expr(f"var_pop({test_label}) AS test_variance"),
        )
    )
    [(overall_mean,)] = group_stats.selectExpr(
        "try_divide(sum(train_sum), sum(train_rows))"
    ).collect()
    return group_stats.where("test_rows > 0"), double_literal(overall_mean)


def _aggregate_baselines(
    group_stats: DataFrame, baselines: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute all baselines in a single aggregation and return one row per ``baseline``."""
    structs = [
        struct(lit(name).alias("baseline"), *map(expr, aggregates))
        for name, aggregates in baselines.items()
    ]
    return group_stats.agg(array(*structs).alias("rules")).select(inline("rules"))
