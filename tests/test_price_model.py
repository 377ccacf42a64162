"""Test that the price forest beats the mean baseline on held-out data and its queries agree."""

import pandas as pd
import pytest

from fencerow.operators.explain import forest_importances
from fencerow.operators.steps import load_step
from fencerow.plans.listings import models
from fencerow.plans.listings.cleaning import CATEGORIES, MEASURES, read_listings
from fencerow.plans.listings.features import split_listings
from fencerow.plans.listings.sql import (
    CONVERTED_MEASURES,
    FEATURE_LAYOUT,
    PREPARATION_STEPS,
)
from fencerow.plans.sql import side
from fencerow.streaming.monitors import stream_feed_daily_rmse
from tests.brute_force import rmse
from tests.compare import assert_same_rows, run_sql
from tests.made_up import START, make_edge_case_tables, write_tables

SPLIT_SQL = side("id", 1234)


def load_prepared_split(data_dir, split_name):
    query = f"WITH {PREPARATION_STEPS} FROM kept WHERE {SPLIT_SQL} = '{split_name}' ORDER BY id"
    return run_sql(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def many_odd_tables(tmp_path_factory):
    """Write edge-case tables with over 300 test rows, so a few zero prices don't dominate RMSE."""
    rows_by_table = make_edge_case_tables(listing_count=3000, message_count=3000)
    return write_tables(tmp_path_factory.mktemp("many_odd"), rows_by_table)


@pytest.fixture(scope="module", params=["supplied", "many_odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def training_prices(tables):
    return load_prepared_split(tables, "train").price


@pytest.fixture(scope="module")
def predictions(spark, tables):
    return models.listing_forest_predictions(spark, tables).toPandas().sort_values("id")


@pytest.fixture(scope="module")
def messages(tables):
    typed_feed_sql = (
        f"SELECT DISTINCT * REPLACE ({CONVERTED_MEASURES}) FROM listing_feed"
    )
    return run_sql(tables, typed_feed_sql).select(
        ["message_id", "id", "price", "scraped_at"]
    )


@pytest.fixture(scope="module")
def estimates(spark, tables):
    return models.listing_feed_price_estimates(spark, tables).toArrow()


def test_forest_beats_mean_baseline_on_held_out_listings(
    tables, training_prices, predictions
):
    test = load_prepared_split(tables, "test")
    assert_same_rows(zip(predictions.id, predictions.price), zip(test.id, test.price))
    assert predictions.prediction.between(
        training_prices.min(), training_prices.max()
    ).all()
    baseline_rmse = rmse(test.price, training_prices.mean())
    assert rmse(test.price, predictions.prediction) < 0.8 * baseline_rmse


def test_segment_metrics_match_grouped_predictions(
    spark, tables, training_prices, predictions
):
    test = load_prepared_split(tables, "test").merge(predictions[["id", "prediction"]])
    expected = [
        (*segment, len(rows), rows.price.mean(), rows.prediction.mean())
        + (rmse(rows.price, rows.prediction), rmse(rows.price, training_prices.mean()))
        for segment, rows in test.groupby(["neighbourhood_group", "room_type"])
    ]
    assert_same_rows(
        models.listing_forest_rmse_by_segment(spark, tables).collect(), expected
    )


def test_importances_are_summed_per_source_column(spark, tables):
    importances = models.listing_forest_importances(spark, tables).toPandas()
    importances = importances.set_index("column_name")
    slot_counts = run_sql(tables, FEATURE_LAYOUT).to_pandas().column_name.value_counts()
    assert importances.slots.to_dict() == slot_counts.to_dict()
    assert (
        importances.importance.min() >= 0
        and importances.importance.sum() == pytest.approx(1)
    )
    assert importances.importance.idxmax() == "room_type"


def test_forest_trains_on_all_features_of_wide_vector(spark, tmp_path):
    listings = make_edge_case_tables(listing_count=6000)["listings"]
    for row in listings[1000:]:
        row["neighbourhood"] = f"Lane {row['id']}"
    tables = write_tables(tmp_path, {"listings": listings})
    model = models.fit_price_model(read_listings(spark, tables))
    assert model.regressor.predictor.numFeatures == model.encoding.width() > 2000
    importances = forest_importances(model.encoding, model.regressor).collect()
    assert max(importances, key=lambda row: row.importance).column_name == "room_type"
    assert (
        model.transform(read_listings(spark, tables)).where("prediction > 0").count()
        == 6000
    )


def test_forest_is_independent_of_partitioning(spark, supplied_tables):
    listings_df = read_listings(spark, supplied_tables)
    coalesced_predictions_df, repartitioned_predictions_df = (
        models.fit_price_model(df, hold_out=True)
        .transform(listings_df)
        .select("id", "prediction")
        for df in (listings_df.coalesce(1), listings_df.repartition(32))
    )
    assert_same_rows(
        coalesced_predictions_df.collect(), repartitioned_predictions_df.collect()
    )


def test_segments_report_row_counts_when_all_prices_are_null(spark, tmp_path):
    unpriced_listings = [
        row | {"price": None} for row in make_edge_case_tables()["listings"]
    ]
    tables = write_tables(tmp_path, {"listings": unpriced_listings})
    segments = models.listing_forest_rmse_by_segment(spark, tables).collect()
    assert (
        sum(row.test_rows for row in segments)
        == len(load_prepared_split(tables, "test"))
        > 0
    )


def test_constant_columns_have_zero_importance(spark, hollow_tables):
    importances = models.listing_forest_importances(spark, hollow_tables).collect()
    stats_by_column = {name: stats for name, *stats in importances}
    assert (
        stats_by_column["room_type"] == stats_by_column["neighbourhood_group"] == [0, 0]
    )
    assert stats_by_column["latitude"] == stats_by_column["minimum_nights"] == [1, 0]


def test_exported_trees_reproduce_saved_model_predictions(spark, odd_tables, tmp_path):
    node_rows = models.listing_forest_model(spark, odd_tables, str(tmp_path)).collect()
    nodes = {(node.tree, node.node): node for node in node_rows}
    assert len(nodes) == len(node_rows) and max(node.depth for node in node_rows) == 5

    def predict_with_tree(tree_id, listing):
        node = nodes[tree_id, 0]
        while not node.is_leaf:
            column, is_indicator, category = node.feature.partition("=")
            value = listing[column] == category if is_indicator else listing[column]
            is_left = value <= node.threshold + 1e-9
            parent = node
            node = nodes[tree_id, node.left_child if is_left else node.right_child]
            assert node.depth == parent.depth + 1
        return node.prediction

    model = load_step(spark, models.PriceModel, f"{tmp_path}/full_price_model")
    prepared_df = model.preparation.transform(read_listings(spark, odd_tables))
    scored_rows = model.transform(prepared_df).collect()
    assert len(scored_rows) == model.regressor.train_rows
    for listing in scored_rows:
        expected = (
            sum(predict_with_tree(tree_id, listing) for tree_id in range(20)) / 20
        )
        assert listing.prediction == pytest.approx(expected)


def test_holdout_fits_on_training_split_and_keeps_all_test_rows(spark, tables):
    priced_sql = f"FROM listings WHERE price IS NOT NULL AND {SPLIT_SQL}"
    prepared_sql = (
        f"WITH {PREPARATION_STEPS} SELECT price, fence_price.* FROM kept, fence_price"
    )
    train = run_sql(
        tables, prepared_sql, listings=run_sql(tables, f"{priced_sql} = 'train'")
    ).to_pandas()
    listings_df = split_listings(read_listings(spark, tables))
    model = models.fit_price_model(
        listings_df.where("price IS NOT NULL AND side = 'train'")
    )
    predicted = model.transform(listings_df).select("id", "prediction").toPandas()
    test = run_sql(tables, f"{priced_sql} = 'test'").to_pandas().merge(predicted)
    test_inliers = test[test.price.between(train.lower_fence[0], train.upper_fence[0])]

    overall_metrics, inlier_metrics = sorted(
        models.listing_price_holdout(spark, tables).collect()
    )
    assert (overall_metrics.test_set, inlier_metrics.test_set) == ("all", "usual_price")
    for row, test_set in [(overall_metrics, test), (inlier_metrics, test_inliers)]:
        assert (row.train_rows, row.test_rows) == (len(train), len(test_set))
        assert row.rmse == pytest.approx(rmse(test_set.price, test_set.prediction))
        assert row.baseline_rmse == pytest.approx(
            rmse(test_set.price, train.price.mean())
        )
    assert (
        inlier_metrics.test_rows >= 300
        and inlier_metrics.rmse < 0.8 * inlier_metrics.baseline_rmse
    )


@pytest.mark.parametrize("kind", ["supplied", "odd"])
def test_forest_beats_mean_baseline_with_outliers_in_test_split(spark, request, kind):
    holdout_df = models.listing_price_holdout(
        spark, request.getfixturevalue(f"{kind}_tables")
    )
    [overall_metrics] = holdout_df.where("test_set = 'all'").collect()
    assert overall_metrics.rmse < overall_metrics.baseline_rmse


def test_every_message_gets_one_estimate(messages, estimates, training_prices):
    columns = ["message_id", "id", "price"]
    assert estimates.select(columns).sort_by("message_id").to_pylist() == (
        messages.select(columns).sort_by("message_id").to_pylist()
    )
    rows = estimates.to_pandas()
    price_range = (training_prices.min(), training_prices.max())
    assert rows.estimate.between(*price_range).all()
    inliers = rows[rows.price.between(*price_range)]
    assert len(inliers) >= 300
    assert rmse(inliers.price, inliers.estimate) < 0.8 * rmse(
        inliers.price, training_prices.mean()
    )


def test_feed_estimates_match_predictions_regardless_of_asking_price(spark, tmp_path):
    listings = make_edge_case_tables()["listings"]
    feed = [
        {"message_id": row["id"], "received_at": START, **row}
        | {name: str(row[name]) for name in MEASURES}
        | {"price": "123456"}
        for row in listings
    ]
    feed.append(
        {
            "message_id": 9999,
            "received_at": START,
            **dict.fromkeys(CATEGORIES, "Unseen"),
        }
    )
    tables = write_tables(tmp_path, {"listings": listings, "listing_feed": feed})
    estimates = models.listing_feed_price_estimates(spark, tables).collect()
    estimates_by_message_id = {row.message_id: row.estimate for row in estimates}
    assert estimates_by_message_id[9999] > 0
    for row in models.listing_forest_predictions(spark, tables).collect():
        assert estimates_by_message_id[row.id] == pytest.approx(row.prediction)


def test_streaming_daily_rmse_matches_batch_estimates(
    spark, tables, messages, estimates, training_prices
):
    rows = pd.merge(
        estimates.to_pandas(), messages.to_pandas()[["message_id", "scraped_at"]]
    )
    rows = rows[rows.price.between(training_prices.min(), training_prices.max())]
    expected = [
        (
            day,
            len(group),
            rmse(group.price, group.estimate),
            rmse(group.price, training_prices.mean()),
        )
        for day, group in rows.groupby(rows.scraped_at.dt.tz_convert("UTC").dt.date)
    ]
    assert_same_rows(stream_feed_daily_rmse(spark, tables).collect(), expected)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (models.listing_forest_model, 0),
        (models.listing_forest_rmse_by_segment, 0),
        (models.listing_forest_importances, 10),
        (models.listing_price_holdout, 2),
        (models.listing_feed_price_estimates, 0),
        (stream_feed_daily_rmse, 0),
    ],
)
def test_report_row_counts_for_empty_input(spark, empty_tables, query, row_count):
    assert len(query(spark, empty_tables).collect()) == row_count
