"""End-to-end listing job, from delimited files to an evaluated random forest price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.functions.columns import double_literal
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.metrics import regression_errors
from fencerow.operators.missing import drop_missing
from fencerow.operators.split import filter_test_rows, random_split, train_rows
from fencerow.operators.steps import save_step
from fencerow.plans.jobs import FitOn, write_output_tables, select_fit_rows
from fencerow.plans.listings.cleaning import LABEL, MODEL_COLUMNS, fit_preparation
from fencerow.plans.listings.features import SPLIT_SEED
from fencerow.plans.listings.models import (
    PriceModel,
    fit_price_encoding,
    build_price_forest,
)
from fencerow.session import run_concurrently
from fencerow.sources.delimited import RECORD_KEY, RawRecords, accepted_records
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.uploads import read_upload_records


def run_price_job(
    records: RawRecords, output_dir: str, fit_on: FitOn = "all"
) -> DataFrame:
    """Load and preprocess listings, train the price model, and return one row of test metrics.

    With ``fit_on='all'``, price is imputed and IQR-filtered in both splits like any numeric column.
    With 'train', listings without a price are dropped and outliers stay in the test split.
    Writes the listings, filled, without_outliers, features, predictions and metrics tables to
    ``output_dir``, and saves a ``PriceModel`` there as ``model``.
    """
    spark = records.lines.sparkSession
    loaded_df = accepted_records(records.load(f"{output_dir}/listings"))
    split_df = random_split(
        loaded_df.select(*RECORD_KEY, *MODEL_COLUMNS), RECORD_KEY, SPLIT_SEED
    )
    if fit_on == "train":
        split_df = drop_missing(split_df, [LABEL])
    preparation = fit_preparation(
        select_fit_rows(split_df, fit_on), relative_error=0.01
    )
    imputed_df = preparation.fills.transform(split_df)
    filtered_df = preparation.fences.transform(imputed_df)
    if fit_on == "train":
        filtered_df = train_rows(filtered_df).unionByName(filter_test_rows(imputed_df))

    def train_and_evaluate() -> DataFrame:
        encoding = fit_price_encoding(select_fit_rows(filtered_df, fit_on))
        vectors = encoding.transform(filtered_df).select(
            *RECORD_KEY, "side", LABEL, FEATURES_COLUMN
        )
        vectors = replace_table(vectors, f"{output_dir}/features")
        forest = build_price_forest(RECORD_KEY).fit(train_rows(vectors))
        model = PriceModel(preparation, encoding, forest)
        scored_df = forest.transform(filter_test_rows(vectors)).drop(
            FEATURES_COLUMN, "side"
        )
        predictions, _ = run_concurrently(
            spark,
            lambda: replace_table(scored_df, f"{output_dir}/predictions"),
            lambda: save_step(spark, model, f"{output_dir}/model"),
        )
        return regression_errors(predictions, LABEL).selectExpr(
            f"{loaded_df.count()}L AS loaded_rows",
            f"{double_literal(preparation.fills.numbers[LABEL])} AS price_fill",
            f"{vectors.count()}L AS model_rows",
            "test_rows",
            "rmse",
            "baseline_rmse",
        )

    builders = {
        "filled": lambda: imputed_df,
        "without_outliers": lambda: filtered_df,
        "metrics": train_and_evaluate,
    }
    return write_output_tables(spark, output_dir, builders)["metrics"]


def listing_price_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the price job on the uploaded listing files."""
    output_dir = output_dir or f"{output_folder(spark, data_dir)}/price_job"
    return run_price_job(
        read_upload_records(spark, data_dir, "listing_files"), output_dir
    )
