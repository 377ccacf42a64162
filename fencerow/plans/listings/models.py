"""Random forest price model: training, interpretation, evaluation and inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fencerow.frames import create_small_dataframe
from fencerow.operators.baselines import mean_baselines
from fencerow.operators.explain import forest_importances, forest_nodes
from fencerow.operators.features import FEATURES_COLUMN, FeatureEncoding
from fencerow.operators.metrics import regression_errors
from fencerow.operators.missing import drop_missing
from fencerow.operators.models import ForestModel, ForestRegressor
from fencerow.operators.split import filter_test_rows, train_rows
from fencerow.operators.steps import FittedStep, save_step
from fencerow.plans.listings.cleaning import (
    CATEGORIES,
    LABEL,
    ListingPreparation,
    convert_measures,
    fit_preparation,
    read_listings,
)
from fencerow.plans.listings.features import build_listing_encoder, split_listings
from fencerow.sources.store import output_folder
from fencerow.sources.tables import read_table


@dataclass(eq=False)
class PriceModel(FittedStep):
    """Predicts prices for raw listings without dropping rows or modifying ``price``."""

    preparation: ListingPreparation
    encoding: FeatureEncoding
    regressor: ForestModel

    def _transform(self, listings: DataFrame) -> DataFrame:
        imputed_df = self.preparation.fills.without(LABEL).transform(listings)
        return self.regressor.transform(self.encoding.transform(imputed_df)).drop(
            FEATURES_COLUMN
        )


def fit_price_encoding(prepared_df: DataFrame) -> FeatureEncoding:
    """Fit the feature encoder, rounding its scales so they do not depend on partitioning."""
    return build_listing_encoder().fit(prepared_df).with_rounded_scales()


def build_price_forest(row_key: Sequence[str]) -> ForestRegressor:
    """Build a random forest (20 trees, max depth 5) for listings keyed by ``row_key``."""
    return ForestRegressor(LABEL, row_key, trees=20, max_depth=5)


def fit_price_model(listings: DataFrame, hold_out: bool = False) -> PriceModel:
    """Fit preprocessing and encoding on ``listings``, then a random forest on the prepared rows.

    With ``hold_out``, the forest is fitted on the training split only.
    """
    preparation = fit_preparation(listings)
    prepared_df = preparation.transform(listings)
    encoding = fit_price_encoding(prepared_df)
    train_df = train_rows(split_listings(prepared_df)) if hold_out else prepared_df
    regressor = build_price_forest(["id"]).fit(encoding.transform(train_df))
    return PriceModel(preparation, encoding, regressor)


def listing_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the overall and per-category mean price baselines."""
    labelled_df = drop_missing(read_listings(spark, data_dir), [LABEL])
    return mean_baselines(split_listings(labelled_df), LABEL, CATEGORIES, "by_category")


def listing_forest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the forest on all prepared listings, save it, and return its splits and leaf values."""
    output_dir = output_dir or output_folder(spark, data_dir)
    model = fit_price_model(read_listings(spark, data_dir))
    model_path = save_step(spark, model, f"{output_dir}/full_price_model")
    return forest_nodes(model.encoding, model.regressor, f"{model_path}/regressor")


def listing_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the prepared training split and return the test predictions."""
    return _predict_test_set(spark, data_dir).select("id", LABEL, "prediction")


def listing_forest_rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's test RMSE by district and room type to find its weakest segments."""
    segment_columns = ["neighbourhood_group", "room_type"]
    return regression_errors(
        _predict_test_set(spark, data_dir), LABEL, by=segment_columns
    )


def listing_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's feature importances, aggregating one-hot features by source column."""
    model = fit_price_model(read_listings(spark, data_dir), hold_out=True)
    return forest_importances(model.encoding, model.regressor)


def listing_price_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest on all test listings and on those priced within the IQR bounds.

    To reflect production performance, labels are not imputed, every step is fitted on training
    rows only, and no test rows are dropped.
    """
    split_df = split_listings(drop_missing(read_listings(spark, data_dir), [LABEL]))
    model = fit_price_model(train_rows(split_df))
    in_bounds = model.preparation.fences.of(LABEL).inside_sql()
    predictions = model.transform(filter_test_rows(split_df)).selectExpr(
        "*",
        f"explode(if({in_bounds}, array('all', 'usual_price'), array('all'))) AS test_set",
    )
    test_sets = create_small_dataframe(
        spark, [("all",), ("usual_price",)], "test_set string"
    )
    metrics = regression_errors(predictions, LABEL, by=["test_set"])
    return test_sets.join(metrics, "test_set", "left").selectExpr(
        "test_set",
        f"{model.regressor.train_rows}L AS train_rows",
        "coalesce(test_rows, 0) AS test_rows",
        "rmse",
        "baseline_rmse",
    )


def listing_feed_price_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the price model, score the feed, and deduplicate by ``message_id``."""
    output_dir = output_dir or output_folder(spark, data_dir)
    model = fit_price_model(read_listings(spark, data_dir), hold_out=True)
    model_path = save_step(spark, model, f"{output_dir}/price_model")
    messages = convert_measures(read_table(spark, data_dir, "listing_feed"))
    return (
        PriceModel.load(model_path)
        .transform(messages)
        .selectExpr("message_id", "id", LABEL, "prediction AS estimate")
        .dropDuplicates(["message_id"])
    )


def _predict_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_listings(spark, data_dir)
    model = fit_price_model(listings, hold_out=True)
    return model.transform(
        filter_test_rows(split_listings(model.preparation.transform(listings)))
    )
