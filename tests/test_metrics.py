"""Test metrics against MLlib evaluators and brute-force references on multi-partition data."""

import math
import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql.functions import spark_partition_id

from fencerow.frames import create_small_dataframe
from fencerow.operators import metrics, running
from fencerow.operators.running import running_totals
from fencerow.operators.targets import select_top_fraction
from tests.brute_force import pairwise_auc
from tests.compare import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_scored_rows(count=3000):
    """Return (label, score) rows: a third tied at 0.5, with over 1,000 distinct scores by default."""
    rng = Random(5)
    scores = [0.5 if i % 3 == 0 else round(rng.random(), 4) for i in range(count)]
    return [(float(rng.random() < score), score) for score in scores]


def create_scored_df(spark, rows):
    return create_small_dataframe(spark, rows, "label double, probability double")


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_classification_metrics_match_mllib_evaluators(spark, threshold):
    df = create_scored_df(spark, generate_scored_rows())
    [actual] = metrics.classification_metrics(
        df, "label", threshold=threshold
    ).collect()
    predictions_df = df.selectExpr(
        "label", f"double(probability > {threshold}) AS prediction"
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(df)
    weighted_metrics = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    assert actual == pytest.approx([3000, auc, *weighted_metrics])


def test_rmse_matches_mllib_evaluator(spark):
    df = create_scored_df(spark, generate_scored_rows(50)).toDF("label", "prediction")
    with_baseline_df = df.selectExpr("*", "0.5D AS baseline")
    [actual] = metrics.regression_errors(with_baseline_df, "label").collect()
    assert actual.rmse == pytest.approx(RegressionEvaluator().evaluate(df))
    assert actual.baseline_rmse == 0.5


def test_area_under_roc_curve_matches_pairwise_auc(spark):
    rows = generate_scored_rows()
    invalid_rows = [(9.0, 0.3), (None, 0.3), (1.0, None), (0.0, math.nan)]
    df = create_scored_df(spark, rows + invalid_rows)
    curve = metrics.roc_curve(df, "label", "probability").collect()
    points = [(0, 0), *sorted((point.fpr, point.tpr) for point in curve)]
    auc = sum(
        (x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:])
    )
    labels, scores = zip(*rows)
    assert auc == pytest.approx(pairwise_auc(scores, labels))


def test_binned_auc_is_accurate_for_imbalanced_classes(spark):
    rows = [(float(i in (4990, 4999)), i / 5000) for i in range(5000)]
    [result] = metrics.binned_auc(
        create_scored_df(spark, rows), "label", "probability", 100
    ).collect()
    assert result.bins <= 100 and result.auc_binned == pytest.approx(
        result.auc_exact, abs=0.02
    )


@pytest.mark.parametrize("broadcast_bytes", [running.BROADCAST_BYTES, 0])
def test_running_totals_accumulate_across_range_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(running, "BROADCAST_BYTES", broadcast_bytes)
    groups = {"hot": range(900), None: range(50), "one": range(1)}
    rows = [(key, number) for key, numbers in groups.items() for number in numbers]
    df = create_small_dataframe(spark, rows, "area string, number int")
    expected = [
        (key, number, running_sum, sum(numbers))
        for key, numbers in groups.items()
        for number, running_sum in zip(numbers, accumulate(numbers))
    ]
    totals_df = running_totals(df, ["number"], {"sum": "number"}, by=["area"])
    assert_same_rows(totals_df.collect(), expected)


def test_single_group_is_shuffled_once_without_skew_under_default_config(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    totals_df = running_totals(session.range(20_000), ["id"], {"sum": "id"})
    plan = get_query_plan(totals_df)
    assert (
        len(re.findall(r"\) Exchange\nInput.*\bid#", plan)) == 1
        and "BuildLeft" not in plan
    )
    partition_sizes = Counter(
        row[0] for row in totals_df.select(spark_partition_id(), "*").collect()
    )
    assert len(partition_sizes) >= 7 and max(partition_sizes.values()) < 20_000 / 5


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0])
def test_select_top_fraction_breaks_ties_by_key(spark, share):
    rows = [(key, score) for key, (_, score) in enumerate(generate_scored_rows(301))]
    df = create_small_dataframe(
        spark, [*rows, (-1, None), (-2, math.nan)], "key int, score double"
    )
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))[: math.ceil(301 * share)]
    top_df = select_top_fraction(df, "score", "key", share).select(
        "rank", "key", "score"
    )
    assert_same_rows(
        top_df.collect(), [(rank, *row) for rank, row in enumerate(expected, 1)]
    )
