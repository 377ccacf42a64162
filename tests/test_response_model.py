"""Test the response model queries against a reference fit computed with Newton's method."""

import math

import numpy as np
import pandas as pd
import pytest

from fencerow.plans.campaign import models, prospects
from fencerow.plans.campaign.cleaning import (
    CATEGORIES,
    OUTLIER_FEATURES,
    NUMERIC_FEATURES,
)
from fencerow.plans.campaign.sql import USABLE_CUSTOMERS
from fencerow.plans.sql import side
from fencerow.sources.store import read_stored_table
from fencerow.streaming.prospects import stream_prospect_scores
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


class ReferenceFit:
    """Reference feature encoding and logistic regression, fitted on all usable customers."""

    def __init__(self, data_dir):
        customers_sql = f"SELECT *, {side('id', 1234)} AS side {USABLE_CUSTOMERS}"
        self.customers = run_sql(data_dir, customers_sql).to_pandas()
        self.train = self.customers[self.customers.side == "train"]
        self.test = self.customers[self.customers.side == "test"]
        self.ranks = {}
        for name in CATEGORIES:
            counts = self.customers[name].value_counts()
            ordered = sorted(counts.index, key=lambda value: (-counts[value], value))
            self.ranks[name] = {value: rank for rank, value in enumerate(ordered)}
        self.model = self.fit(self.customers)

    def encode(self, pdf, coding="index"):
        def encode_unscaled(input_pdf):
            parts = [input_pdf[NUMERIC_FEATURES]]
            for name, ranks in self.ranks.items():
                rank = input_pdf[name].map(ranks).fillna(len(ranks))
                parts += (
                    [rank]
                    if coding == "index"
                    else [rank == r for r in range(len(ranks) - 1)]
                )
            return pd.concat(parts, axis=1).to_numpy(float)

        return encode_unscaled(pdf) / encode_unscaled(self.customers).std(
            axis=0, ddof=1
        )

    def fit(self, pdf, coding="index"):
        return brute_force.fit_logistic(self.encode(pdf, coding), pdf.response)

    def score(self, pdf):
        return brute_force.probabilities(self.encode(pdf), *self.model)

    def score_test_side(self, train_pdf, coding="index"):
        model = self.fit(train_pdf, coding)
        return brute_force.probabilities(self.encode(self.test, coding), *model)


@pytest.fixture(scope="module", params=["supplied", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def optimum(tables):
    return ReferenceFit(tables)


@pytest.fixture(scope="module")
def best_scores(tables, optimum):
    pdf = run_sql(
        tables, "SELECT DISTINCT * FROM campaign_prospects ORDER BY id"
    ).to_pandas()
    return pdf.assign(probability=optimum.score(pdf)).set_index("id")


def test_coefficients_match_maximum_likelihood_estimates(spark, tables, optimum):
    effects = models.campaign_logistic_fit(spark, tables).toPandas().set_index("term")
    features = effects.loc[NUMERIC_FEATURES + CATEGORIES]
    intercept = effects.loc["intercept"]
    assert len(effects) == 20 and set(effects.train_rows) == {len(optimum.customers)}
    assert features.coefficient.to_numpy() == pytest.approx(optimum.model[0], abs=1e-3)
    assert features.odds_ratio.to_numpy() == pytest.approx(np.exp(features.coefficient))

    log_odds = (
        optimum.encode(optimum.customers) @ features.coefficient + intercept.coefficient
    )
    assert intercept.odds_ratio == pytest.approx(math.exp(log_odds.mean()))
    response_rate = optimum.customers.response.mean()
    assert np.mean(1 / (1 + np.exp(-log_odds))) == pytest.approx(
        response_rate, abs=1e-4
    )


def test_binned_auc_approximates_exact_auc(spark, tables, optimum):
    [row] = models.campaign_model_auc_approx(spark, tables).collect()
    labels = optimum.customers.response
    exact_auc = brute_force.pairwise_auc(optimum.score(optimum.customers), labels)
    assert (row.positives, row.negatives) == (labels.sum(), (1 - labels).sum())
    assert row.auc_exact == pytest.approx(exact_auc, abs=1e-4)
    assert row.auc_binned == pytest.approx(row.auc_exact, abs=0.002)
    assert min(len(labels), 1000) * 0.7 < row.bins <= 1000


def test_holdout_is_scored_by_model_fitted_on_train_split(spark, tables, optimum):
    sort_cols = ["id", "probability"]
    actual = (
        models.campaign_test_predictions(spark, tables)
        .toPandas()
        .sort_values(sort_cols)
    )
    expected = optimum.test.assign(probability=optimum.score_test_side(optimum.train))
    expected = expected.sort_values(sort_cols)
    assert list(zip(actual.id, actual.response)) == list(
        zip(expected.id, expected.response)
    )
    assert actual.probability.to_numpy() == pytest.approx(
        expected.probability, rel=0.002
    )


def test_metrics_match_reference_at_each_threshold(spark, tables, optimum):
    rows = sorted(models.campaign_threshold_metrics(spark, tables).collect())
    scores = optimum.score_test_side(optimum.train)
    labels = optimum.test.response.to_numpy()
    assert [row.threshold_pct for row in rows] == list(range(5, 100, 5))
    for row in rows:
        assert (row.test_rows, row.positives) == (len(labels), labels.sum())
        predictions = np.zeros(len(labels))
        for label, predicted_positives in [
            (1, row.true_positives),
            (0, row.false_positives),
        ]:
            margins = scores[labels == label] - row.threshold_pct / 100
            assert (
                (margins > 0.001).sum()
                <= predicted_positives
                <= (margins > -0.001).sum()
            )
            predictions[np.flatnonzero(labels == label)[:predicted_positives]] = 1
        expected = brute_force.weighted_metrics(predictions, labels)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_variants_differ_only_in_training_rows_and_encoding(spark, supplied_tables):
    optimum = ReferenceFit(supplied_tables)
    inliers = optimum.train
    labels = optimum.test.response
    for name in OUTLIER_FEATURES:
        inliers = inliers[
            inliers[name].between(*brute_force.iqr_fences(sorted(inliers[name])))
        ]
    variants = models.campaign_model_variants(spark, supplied_tables).collect()
    assert len({row[:2] for row in variants}) == len(variants) == 4
    for row in variants:
        train_pdf = inliers if row.outliers_removed else optimum.train
        scores = optimum.score_test_side(train_pdf, row.category_coding)
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(labels))
        assert row.auc == pytest.approx(
            brute_force.pairwise_auc(scores, labels), abs=0.001
        )
        assert row.accuracy == pytest.approx(
            ((scores > 0.5) == labels).mean(), abs=0.001
        )


def test_prospects_are_scored_once_by_saved_model(spark, tables, best_scores, tmp_path):
    scores_df = prospects.prospect_scores(spark, tables, str(tmp_path))
    scores = scores_df.toPandas().sort_values("id")
    assert list(scores.id) == list(best_scores.index)
    assert list(scores.is_scored) == list(best_scores.probability.notna())
    expected = pytest.approx(best_scores.probability.to_numpy(), rel=0.002, nan_ok=True)
    assert scores.probability.to_numpy() == expected
    predictions = np.where(scores.is_scored, scores.probability > 0.5, np.nan)
    np.testing.assert_array_equal(scores.prediction, predictions)
    stored_df = read_stored_table(spark, f"{tmp_path}/prospect_scores")
    assert_same_rows(stored_df.collect(), scores_df.collect())


def test_top_targets_are_highest_scoring_decile(spark, tables, best_scores):
    targets = (
        prospects.prospect_top_targets(spark, tables)
        .toPandas()
        .sort_values("target_rank")
    )
    reference_scores = best_scores.probability.dropna()
    target_count = math.ceil(len(reference_scores) / 10)
    assert (
        list(targets.target_rank) == list(range(1, target_count + 1))
        and targets.id.is_unique
    )
    sort_keys = list(zip(-targets.probability, targets.id))
    assert sort_keys == sorted(sort_keys)
    for expected in (
        reference_scores.nlargest(target_count),
        reference_scores[targets.id],
    ):
        assert targets.probability.to_numpy() == pytest.approx(
            expected.to_numpy(), rel=0.002
        )
    assert targets.expected_responses.to_numpy() == pytest.approx(
        targets.probability.cumsum()
    )


def test_streaming_scores_are_aggregated_by_utc_day(spark, tables, best_scores):
    days = [
        None if pd.isna(ts) else ts.tz_convert("UTC").date()
        for ts in best_scores.created_at
    ]
    totals = stream_prospect_scores(spark, tables).collect()
    assert len(totals) == len(set(days))
    for row in totals:
        scores = best_scores.probability[[day == row.created_day for day in days]]
        assert (row.prospects, row.scored_prospects) == (len(scores), scores.count())
        assert row.expected_responses == pytest.approx(scores.sum(), rel=0.002)


def test_constant_features_have_zero_coefficients(spark, hollow_tables):
    rows = models.campaign_logistic_fit(spark, hollow_tables).collect()
    effects = {row.term: row for row in rows}
    for name in ("income", "kidhome", "education"):
        assert (effects[name].coefficient, effects[name].odds_ratio) == (0, 1)
    assert effects["recency"].coefficient < 0


def test_null_numeric_feature_prevents_scoring_even_with_zero_coefficient(
    spark, hollow_tables
):
    null_features_sql = (
        "SELECT id FROM campaign_prospects WHERE kidhome IS NULL OR income IS NULL"
    )
    ids = run_sql(hollow_tables, null_features_sql)["id"].to_pylist()
    scores = {
        row.id: row[1:]
        for row in prospects.prospect_scores(spark, hollow_tables).collect()
    }
    assert ids and all(
        scores[prospect_id] == (False, None, None) for prospect_id in ids
    )


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (models.campaign_logistic_fit, 20),
        (models.campaign_model_auc_approx, 1),
        (models.campaign_threshold_metrics, 19),
        (models.campaign_model_variants, 4),
        (prospects.prospect_scores, 0),
        (prospects.prospect_top_targets, 0),
        (stream_prospect_scores, 0),
    ],
)
def test_report_row_counts_on_empty_input(spark, empty_tables, query, row_count):
    assert len(query(spark, empty_tables).collect()) == row_count
