"""End-to-end campaign pipeline, from delimited files to an evaluated response classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.functions.columns import numeric_columns
from fencerow.operators.boxplot import box_stats
from fencerow.operators.features import CategoryEncoding
from fencerow.operators.missing import drop_missing, filter_missing
from fencerow.operators.models import LogisticClassifier
from fencerow.operators.profile import missing_counts, summarize
from fencerow.operators.quantiles import compute_discrete_and_interpolated_quartiles
from fencerow.operators.split import filter_test_rows, random_split, train_rows
from fencerow.operators.steps import save_step
from fencerow.plans.campaign.cleaning import (
    METADATA_COLUMNS,
    LABEL,
    remove_outliers,
    filter_usable_customers,
)
from fencerow.plans.campaign.features import SPLIT_SEED, build_customer_encoder
from fencerow.plans.campaign.models import ResponseModel
from fencerow.plans.jobs import (
    FitOn,
    write_output_tables,
    evaluate_classifier,
    select_fit_rows,
)
from fencerow.session import run_concurrently
from fencerow.sources.delimited import RECORD_KEY, RawRecords, accepted_records
from fencerow.sources.store import output_folder
from fencerow.sources.uploads import read_upload_records


def run_response_job(
    records: RawRecords,
    output_dir: str,
    fit_on: FitOn = "all",
    coding: CategoryEncoding = "index",
    train_on_outliers: bool = True,
) -> DataFrame:
    """Load and profile campaign records, train a classifier, and return one row of test metrics.

    Writes the tables customers, summary, missing_counts, missing_income, box_stats,
    without_outliers, predictions and metrics to ``output_dir``, and saves a ``ResponseModel``
    in its ``model`` subdirectory.
    """
    spark = records.lines.sparkSession
    accepted_df = accepted_records(records.load(f"{output_dir}/customers"))
    customers = accepted_df.drop("id", *METADATA_COLUMNS)

    def train_and_evaluate() -> DataFrame:
        split_df = random_split(
            filter_usable_customers(customers), RECORD_KEY, SPLIT_SEED
        )
        if not train_on_outliers:
            split_df = remove_outliers(train_rows(split_df)).unionByName(
                filter_test_rows(split_df)
            )
        encoder_model = build_customer_encoder(coding).fit(
            select_fit_rows(split_df, fit_on)
        )
        features = encoder_model.transform(split_df)
        classifier = LogisticClassifier(LABEL).fit(train_rows(features))
        metrics, _ = run_concurrently(
            spark,
            lambda: evaluate_classifier(
                classifier, features, LABEL, f"{output_dir}/predictions"
            ),
            lambda: save_step(
                spark, ResponseModel(encoder_model, classifier), f"{output_dir}/model"
            ),
        )
        return metrics.selectExpr(
            f"{accepted_df.count()}L AS loaded_rows",
            "train_rows + test_rows AS model_rows",
            "*",
        ).drop("train_rows")

    def write_profiles() -> None:
        profile_df = accepted_df.drop(*RECORD_KEY)
        discrete, interpolated = compute_discrete_and_interpolated_quartiles(
            profile_df, numeric_columns(profile_df)
        )
        box_plot_cols = numeric_columns(customers, exclude=RECORD_KEY)
        profile_builders = {
            "summary": lambda: summarize(profile_df, found=discrete),
            "box_stats": lambda: box_stats(
                customers, box_plot_cols, found=interpolated
            ),
        }
        write_output_tables(spark, output_dir, profile_builders)

    table_builders = {
        "missing_counts": lambda: missing_counts(customers.drop(*RECORD_KEY)),
        "missing_income": lambda: filter_missing(customers, ["income"]).hint(
            "rebalance"
        ),
        "without_outliers": lambda: remove_outliers(
            drop_missing(customers, ["income"])
        ),
        "metrics": train_and_evaluate,
    }
    outputs, _ = run_concurrently(
        spark,
        lambda: write_output_tables(spark, output_dir, table_builders),
        write_profiles,
    )
    return outputs["metrics"]


def campaign_response_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the response job on the uploaded campaign files."""
    output_dir = output_dir or f"{output_folder(spark, data_dir)}/response_job"
    return run_response_job(
        read_upload_records(spark, data_dir, "campaign_files"), output_dir
    )
