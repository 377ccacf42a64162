"""Price model selection using a validation split."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fencerow.frames import create_small_dataframe
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.metrics import regression_errors
from fencerow.operators.models import BoostedRegressor, LinearRegressor, RegressionModel
from fencerow.operators.split import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_test_rows,
    key_split,
    count_split_rows,
    train_rows,
)
from fencerow.operators.steps import Step
from fencerow.plans.listings.cleaning import LABEL, fit_preparation, read_listings
from fencerow.plans.listings.features import SPLIT_SEED
from fencerow.plans.listings.models import fit_price_encoding, build_price_forest
from fencerow.session import run_concurrently
from fencerow.sources.store import output_folder, replace_table, materialize_temp_table

_REPORT_SCHEMA = (
    "model_kind string, train_rows bigint, validation_rows bigint, test_rows bigint,"
    " train_rmse double, validation_rmse double, baseline_rmse double,"
    " is_best boolean, test_rmse double"
)


def listing_model_selection_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train linear, forest and boosted models, and test the one with the lowest validation RMSE.

    Listings are split 60/20/20 by id, and ties are broken alphabetically by model name. The best
    model's test predictions are written to ``output_dir``. If any split has no non-null price, all
    RMSE values are null and no model is selected.
    """
    output_dir = output_dir or output_folder(spark, data_dir)
    listings = read_listings(spark, data_dir)
    prepared_df = fit_preparation(listings).transform(listings)
    split_df = key_split(
        prepared_df, "id", SPLIT_SEED, train_percent=60, validation_percent=20
    )
    encoded_df = fit_price_encoding(prepared_df).transform(split_df)
    vectors = materialize_temp_table(
        encoded_df.select("id", "side", LABEL, FEATURES_COLUMN)
    )
    candidates = {
        "linear": LinearRegressor(LABEL),
        "forest": build_price_forest(["id"]),
        "boosted": BoostedRegressor(LABEL, ["id"]),
    }
    split_names = (TRAIN, VALIDATION, TEST)
    sizes = count_split_rows(vectors, split_names)
    if not all(count_split_rows(vectors.where(isnotnull(LABEL)), split_names)):
        null_metric_rows = [
            (name, *sizes, None, None, None, False, None) for name in candidates
        ]
        return create_small_dataframe(spark, null_metric_rows, _REPORT_SCHEMA)

    trials = [
        partial(_fit_and_validate, candidate, vectors)
        for candidate in candidates.values()
    ]
    models, metrics = (
        dict(zip(candidates, values))
        for values in zip(*run_concurrently(spark, *trials))
    )
    _, best_name = min(
        (validation_rmse, name) for name, (_, validation_rmse, _) in metrics.items()
    )
    scored_df = (
        models[best_name]
        .transform(filter_test_rows(vectors))
        .drop(FEATURES_COLUMN, "side")
    )
    predictions = replace_table(scored_df, f"{output_dir}/selected_price_predictions")
    test_rmse = regression_errors(predictions, LABEL).first().rmse
    report_rows = [
        (
            name,
            *sizes,
            *metrics[name],
            name == best_name,
            test_rmse if name == best_name else None,
        )
        for name in candidates
    ]
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)


def _fit_and_validate(
    candidate: Step, vectors: DataFrame
) -> tuple[RegressionModel, list[float]]:
    """Fit a model and return it with its training, validation and baseline RMSE."""
    model = candidate.fit(train_rows(vectors))
    predictions = model.transform(vectors.where(col("side") != TEST))
    metrics = {
        row.side: row
        for row in regression_errors(predictions, LABEL, ["side"]).collect()
    }
    return model, [
        metrics[TRAIN].rmse,
        metrics[VALIDATION].rmse,
        metrics[VALIDATION].baseline_rmse,
    ]
