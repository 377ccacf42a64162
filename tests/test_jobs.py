"""End-to-end tests that jobs write their output tables and report metrics consistent with them."""

import math
from functools import partial

import pyarrow as pa
import pytest

from fencerow.frames import create_small_dataframe
from fencerow.operators.steps import load_step
from fencerow.plans.campaign.job import campaign_response_job, run_response_job
from fencerow.plans.campaign.models import ResponseModel
from fencerow.plans.campaign.sql import (
    BOX_PLOT_STATISTICS,
    CUSTOMERS_WITHIN_FENCES,
    SCALED_FEATURES,
)
from fencerow.plans.intake import sql as intake_sql
from fencerow.plans.listings.job import listing_price_job, run_price_job
from fencerow.plans.listings.models import PriceModel
from fencerow.plans.listings.sql import PREPARED_LISTINGS
from fencerow.plans.passengers.job import passenger_survival_job, run_survival_job
from fencerow.plans.passengers.models import SurvivalModel
from fencerow.plans.passengers.sql import PREPARED_PASSENGERS
from fencerow.sources.delimited import RECORD_KEY
from fencerow.sources.store import read_stored_table
from fencerow.sources.uploads import UPLOAD_LAYOUTS, read_upload_records, upload_records
from tests import brute_force
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.made_up import delimited_text, make_edge_case_tables


@pytest.fixture(params=["supplied", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def delivered(spark, tmp_path):
    return lambda name: read_stored_table(spark, f"{tmp_path}/{name}")


def parse_uploaded_rows(spark, table_name, rows):
    layout = UPLOAD_LAYOUTS[table_name]
    csv_text = delimited_text(
        [layout.types, *[map(row.get, layout.types) for row in rows]], ","
    )
    return upload_records(
        create_small_dataframe(spark, [(0, csv_text)], "file_id long, csv_text string"),
        layout,
    )


def assert_test_split_is_one_fifth(result):
    assert abs(result.test_rows - result.model_rows / 5) <= 2 * math.sqrt(
        result.model_rows
    )


def assert_saved_model_reproduces_predictions(
    spark, output_dir, model_class, loaded_df, score_col
):
    predictions_df = read_stored_table(spark, f"{output_dir}/predictions").select(
        *RECORD_KEY, score_col
    )
    test_df = loaded_df.join(predictions_df, list(RECORD_KEY), "left_semi")
    scored_df = load_step(spark, model_class, f"{output_dir}/model").transform(test_df)
    assert_same_rows(
        scored_df.select(predictions_df.columns).collect(), predictions_df.collect()
    )


def compute_reference_metrics(scores, labels):
    auc = brute_force.pairwise_auc(scores, labels)
    return {"auc": auc, **brute_force.weighted_metrics(scores > 0.5, labels)}


def assert_classifier_results_valid(result, predictions, label_col, vectors, labels):
    assert_test_split_is_one_fifth(result)
    assert (result.model_rows, result.test_rows) == (len(labels), len(predictions))
    expected = compute_reference_metrics(
        predictions.probability, predictions[label_col]
    )
    reported = {name: result[name] for name in expected}
    assert reported == pytest.approx(expected)
    in_sample_scores = brute_force.probabilities(
        vectors, *brute_force.fit_logistic(vectors, labels)
    )
    tolerance = 2.5 / math.sqrt(result.test_rows)
    assert reported == pytest.approx(
        compute_reference_metrics(in_sample_scores, labels), abs=tolerance
    )


def test_response_job(spark, tables, tmp_path, delivered):
    [result] = campaign_response_job(spark, tables, str(tmp_path)).collect()
    loaded = run_sql(tables, intake_sql.TYPED_CAMPAIGN_RECORDS).drop_columns("file_id")
    query_loaded = partial(run_sql, tables, campaign_customers=loaded)
    features = query_loaded(SCALED_FEATURES).to_pandas()
    assert result.loaded_rows == len(loaded)
    predictions = delivered("predictions").toPandas()
    vectors = features.drop(columns=["id", "response"])
    assert_classifier_results_valid(
        result, predictions, "response", vectors, features.response
    )
    assert_saved_model_reproduces_predictions(
        spark, tmp_path, ResponseModel, delivered("customers"), "probability"
    )

    expected_nulls = {name: loaded[name].null_count for name in loaded.column_names}
    summary = delivered("summary").collect()
    assert {
        row.column_name: len(loaded) - row.value_count for row in summary
    } == expected_nulls
    actual_nulls = {
        row.column_name: row.null_count for row in delivered("missing_counts").collect()
    }
    assert actual_nulls == {
        name: expected_nulls[name] for name in loaded.column_names[3:]
    }
    assert delivered("missing_income").count() == expected_nulls["income"]
    assert_same_table(
        delivered("box_stats").toArrow(), query_loaded(BOX_PLOT_STATISTICS)
    )
    assert_same_table(
        delivered("without_outliers").drop("file_id", "record_no").toArrow(),
        query_loaded(CUSTOMERS_WITHIN_FENCES).drop_columns("id"),
    )


def test_price_job(spark, tables, tmp_path, delivered):
    [result] = listing_price_job(spark, tables, str(tmp_path)).collect()
    loaded = run_sql(tables, intake_sql.TYPED_LISTING_RECORDS)
    exact_iqr_filtered = run_sql(tables, PREPARED_LISTINGS, listings=loaded)
    assert result.loaded_rows == len(loaded) == delivered("filled").dropna().count()
    assert result.price_fill == pytest.approx(loaded.to_pandas().price.mean())
    assert result.model_rows == pytest.approx(len(exact_iqr_filtered), rel=0.1)
    assert_test_split_is_one_fifth(result)

    features = delivered("features").drop("features").toPandas()
    assert result.model_rows == len(features) == delivered("without_outliers").count()
    predictions = delivered("predictions").toPandas()
    assert (
        len(predictions)
        == len(predictions.merge(features[features.side == "test"]))
        == result.test_rows
    )
    training_mean = features.price[features.side == "train"].mean()
    assert result.rmse == pytest.approx(
        brute_force.rmse(predictions.price, predictions.prediction)
    )
    assert result.baseline_rmse == pytest.approx(
        brute_force.rmse(predictions.price, training_mean)
    )
    assert result.rmse < 0.8 * result.baseline_rmse
    assert_saved_model_reproduces_predictions(
        spark, tmp_path, PriceModel, delivered("listings"), "prediction"
    )


def test_survival_job(spark, tables, tmp_path, delivered):
    [result] = passenger_survival_job(spark, tables, str(tmp_path)).collect()
    loaded = run_sql(tables, intake_sql.TYPED_PASSENGER_RECORDS).drop_columns("file_id")
    passengers = loaded.rename_columns({"destination": "home_dest"})
    passengers = passengers.append_column("had_age", pa.compute.is_valid(loaded["age"]))
    prepared = run_sql(tables, PREPARED_PASSENGERS, passengers=passengers).to_pandas()
    assert result.loaded_rows == len(loaded)
    assert {result.age_fill} == set(prepared.age[~prepared.had_age])
    assert result.fare_cap == prepared.fare.max()

    features = delivered("features").collect()
    vectors = [row.features for row in features]
    labels = [row.survived for row in features]
    assert sorted(labels) == sorted(prepared.survived)
    predictions = delivered("predictions").toPandas()
    assert_classifier_results_valid(result, predictions, "survived", vectors, labels)
    assert_saved_model_reproduces_predictions(
        spark, tmp_path, SurvivalModel, delivered("passengers"), "probability"
    )

    actual_nulls = {
        row.column_name: row.null_count for row in delivered("missing_counts").collect()
    }
    assert actual_nulls == {
        name: loaded[name].null_count for name in loaded.column_names
    }
    stats_by_column = {row.column_name: row for row in delivered("box_stats").collect()}
    assert (
        stats_by_column["age"].value_count
        == stats_by_column["fare"].value_count
        == len(prepared)
    )


@pytest.mark.parametrize(
    "job", [campaign_response_job, listing_price_job, passenger_survival_job]
)
@pytest.mark.parametrize("kind", ["hollow", "empty"])
def test_jobs_without_usable_records_report_no_metrics(spark, request, kind, job):
    [result] = job(spark, request.getfixturevalue(f"{kind}_tables")).collect()
    assert result.loaded_rows == (kind == "hollow")
    assert {value for name, value in result.asDict().items() if "rows" not in name} == {
        None
    }


def test_metrics_are_null_for_single_class_labels(spark, tmp_path):
    passengers = [
        row | {"survived": 1} for row in make_edge_case_tables()["passengers"]
    ]
    records = parse_uploaded_rows(spark, "passenger_files", passengers)
    [result] = run_survival_job(records, str(tmp_path)).collect()
    assert result.test_rows > 0 and result[-5:] == (None,) * 5


def test_price_job_reports_row_counts_when_no_price_parses(spark, tmp_path, delivered):
    listings = [row | {"price": "$120"} for row in make_edge_case_tables()["listings"]]
    [result] = run_price_job(
        parse_uploaded_rows(spark, "listing_files", listings), str(tmp_path)
    ).collect()
    assert result.model_rows == delivered("without_outliers").count() > 0
    assert result.test_rows == delivered("predictions").count() and result.rmse is None
    assert_test_split_is_one_fifth(result)


def test_response_job_can_train_without_outliers(spark, odd_tables, tmp_path):
    records = read_upload_records(spark, odd_tables, "campaign_files")
    [unfiltered] = run_response_job(records, str(tmp_path)).collect()
    [filtered] = run_response_job(
        records,
        str(tmp_path),
        fit_on="train",
        coding="one_hot",
        train_on_outliers=False,
    ).collect()
    assert (
        filtered.model_rows < unfiltered.model_rows
        and filtered.test_rows == unfiltered.test_rows
    )
    assert filtered.auc > 0.6


def test_price_job_can_fit_on_training_split_only(
    spark, odd_tables, tmp_path, delivered
):
    records = read_upload_records(spark, odd_tables, "listing_files")
    [result] = run_price_job(records, str(tmp_path), fit_on="train").collect()
    imputed = delivered("filled").toPandas()
    priced_df = delivered("listings").where(
        "outcome = 'accepted' AND price IS NOT NULL"
    )
    assert len(imputed) == priced_df.count()
    assert result.test_rows == (imputed.side == "test").sum()
    assert result.price_fill == pytest.approx(
        imputed.price[imputed.side == "train"].mean()
    )
