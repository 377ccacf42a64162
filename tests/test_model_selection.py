"""Test regularization tuning and model selection against single-machine reference fits."""

import numpy as np
import pandas as pd
import pytest

from fencerow.operators.features import FeatureEncoder
from fencerow.operators.models import (
    BoostedRegressor,
    LogisticClassifier,
    SparseBoostedModel,
)
from fencerow.plans.campaign.sql import SCALED_FEATURES
from fencerow.plans.campaign.tuning import PENALTIES, campaign_tuning_job
from fencerow.plans.listings.cleaning import CATEGORIES
from fencerow.plans.listings.selection import listing_model_selection_job
from fencerow.plans.listings.sql import PREPARED_LISTINGS
from fencerow.plans.sql import bucket
from fencerow.sources.store import read_stored_table
from tests.brute_force import fit_logistic, pairwise_auc, rmse
from tests.compare import run_sql
from tests.made_up import make_edge_case_tables, write_tables


def assign_buckets(data_dir, rows_sql):
    bucketed_sql = f"SELECT *, {bucket('id', 1234)} AS bucket FROM ({rows_sql})"
    return run_sql(data_dir, bucketed_sql).to_pandas()


def test_cross_validation_auc_matches_reference_fits(spark, supplied_tables):
    rows = assign_buckets(supplied_tables, SCALED_FEATURES)
    features = rows.drop(columns=["id", "response", "bucket"])
    is_train = rows.bucket < 80

    def compute_reference_auc(penalty, fit_mask, eval_mask):
        scaled = features / features[fit_mask].std()
        weights, _ = fit_logistic(scaled[fit_mask], rows.response[fit_mask], penalty)
        return pairwise_auc(scaled[eval_mask] @ weights, rows.response[eval_mask])

    report = sorted(campaign_tuning_job(spark, supplied_tables).collect())
    folds = [is_train & (rows.bucket % 5 == fold) for fold in range(5)]
    best = max(report, key=lambda row: (row.cv_auc, row.penalty))
    for row, penalty in zip(report, PENALTIES, strict=True):
        assert row[:3] == (penalty, is_train.sum(), (~is_train).sum())
        expected = np.mean(
            [compute_reference_auc(penalty, is_train & ~fold, fold) for fold in folds]
        )
        assert row.cv_auc == pytest.approx(expected, rel=1e-4)
        assert row.is_best == (row is best) == (row.test_auc is not None)
    assert best.test_auc == pytest.approx(
        compute_reference_auc(best.penalty, is_train, ~is_train), rel=1e-4
    )


@pytest.mark.parametrize("customers", [0, 6])
def test_no_penalty_is_selected_when_a_fold_lacks_a_class(spark, tmp_path, customers):
    rows = make_edge_case_tables()["campaign_customers"][:customers]
    report_df = campaign_tuning_job(
        spark, write_tables(tmp_path, {"campaign_customers": rows})
    )
    assert [row[3:] for row in report_df.collect()] == [(None, False, None)] * 4


def test_only_best_validation_model_is_evaluated_on_test_split(
    spark, supplied_tables, tmp_path
):
    rows = assign_buckets(supplied_tables, PREPARED_LISTINGS)
    split_ids = np.digitize(rows.bucket, [60, 80])
    train, validation, test = (rows[split_ids == split_id] for split_id in range(3))
    results = listing_model_selection_job(
        spark, supplied_tables, str(tmp_path)
    ).collect()
    report = {row.model_kind: row for row in results}
    best = min(results, key=lambda row: row.validation_rmse)
    assert report.keys() == {"linear", "forest", "boosted"}
    for row in results:
        assert row[1:4] == (len(train), len(validation), len(test))
        assert row.baseline_rmse == pytest.approx(
            rmse(validation.price, train.price.mean())
        )
        assert max(row.train_rmse, row.validation_rmse) < 0.8 * row.baseline_rmse
        assert row.is_best == (row is best) == (row.test_rmse is not None)

    design_matrix = pd.get_dummies(
        train.drop(columns=["id", "price", "bucket"]), columns=CATEGORIES
    )
    design_matrix = design_matrix.to_numpy(float)
    ols_rmse = rmse(
        train.price, design_matrix @ np.linalg.lstsq(design_matrix, train.price)[0]
    )
    assert report["linear"].train_rmse == pytest.approx(ols_rmse, rel=1e-4)
    predictions = read_stored_table(
        spark, f"{tmp_path}/selected_price_predictions"
    ).toPandas()
    assert sorted(predictions.id) == sorted(test.id)
    assert best.test_rmse == pytest.approx(
        rmse(predictions.price, predictions.prediction)
    )


@pytest.mark.parametrize("listings", [0, 200])
def test_no_model_is_selected_without_prices(spark, tmp_path, listings):
    rows = [
        row | {"price": None} for row in make_edge_case_tables()["listings"][:listings]
    ]
    data_dir = write_tables(tmp_path, {"listings": rows})
    report = listing_model_selection_job(spark, data_dir).collect()
    assert [row[4:] for row in report] == [(None, None, None, False, None)] * 3
    assert all((row.test_rows > 0) == bool(listings) for row in report)


def test_sparse_boosting_predictions_match_dense_boosting(spark, tmp_path):
    df = spark.range(15_000).selectExpr(
        "id",
        "sin(id) AS wave",
        "id % 7 AS day",
        "string(int(sqrt(pmod(hash(id), 900)))) AS street",
        "40 * wave * day + pmod(hash(street), 200) + pmod(hash(id, 1), 997) / 50 AS price",
    )
    features_df = FeatureEncoder(["wave", "day"], ["street"]).fit(df).transform(df)
    dense_model, sparse_model = (
        BoostedRegressor("price", ["id"], trees=3, max_dense_bins=bins).fit(features_df)
        for bins in (2**30, 0)
    )
    assert (
        isinstance(sparse_model, SparseBoostedModel)
        and dense_model.predictor is not None
    )
    sparse_model.save(f"{tmp_path}/model")
    expected, actual = (
        dict(model.transform(features_df).select("id", "prediction").collect())
        for model in (dense_model, SparseBoostedModel.load(f"{tmp_path}/model"))
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_logistic_fit_raises_when_not_converged(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 7 AS day", "int(id % 9 < id / 20) AS bought"
    )
    features_df = FeatureEncoder(["id", "day"], []).fit(df).transform(df)
    with pytest.raises(RuntimeError, match="not converged after 2 iterations"):
        LogisticClassifier("bought", max_iterations=2).fit(features_df)
