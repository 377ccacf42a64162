"""End-to-end passenger job, from delimited files to an evaluated survival classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.functions.columns import double_literal
from fencerow.operators.boxplot import box_stats
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.models import LogisticClassifier
from fencerow.operators.profile import missing_counts
from fencerow.operators.split import random_split, train_rows
from fencerow.operators.steps import save_step
from fencerow.plans.jobs import (
    FitOn,
    write_output_tables,
    evaluate_classifier,
    select_fit_rows,
)
from fencerow.plans.passengers.cleaning import (
    LABEL,
    PassengerPreparer,
    filter_usable_passengers,
)
from fencerow.plans.passengers.features import SPLIT_SEED, build_passenger_encoder
from fencerow.plans.passengers.models import SurvivalModel
from fencerow.plans.passengers.profiling import MEASURES
from fencerow.session import run_concurrently
from fencerow.sources.delimited import RECORD_KEY, RawRecords, accepted_records
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.uploads import read_upload_records


def run_survival_job(
    records: RawRecords, output_dir: str, fit_on: FitOn = "all"
) -> DataFrame:
    """Load and profile passenger records, train a classifier, and return one row of test metrics.

    Writes the passengers, missing_counts, box_stats, features, predictions and metrics tables to
    ``output_dir``, and saves a ``SurvivalModel`` under ``model``. Box plot statistics use uncapped
    fares.
    """
    spark = records.lines.sparkSession
    loaded_df = accepted_records(records.load(f"{output_dir}/passengers"))
    split_df = random_split(
        filter_usable_passengers(loaded_df.drop("body")), RECORD_KEY, SPLIT_SEED
    )
    preparation = PassengerPreparer().fit(select_fit_rows(split_df, fit_on))

    def train_and_evaluate() -> DataFrame:
        prepared_df = preparation.transform(split_df)
        encoding = build_passenger_encoder().fit(select_fit_rows(prepared_df, fit_on))
        features_df = encoding.transform(prepared_df).select(
            *RECORD_KEY, "side", LABEL, FEATURES_COLUMN
        )
        features_df = replace_table(features_df, f"{output_dir}/features")
        classifier = LogisticClassifier(LABEL).fit(train_rows(features_df))
        model = SurvivalModel(preparation, encoding, classifier)
        metrics_df, _ = run_concurrently(
            spark,
            lambda: evaluate_classifier(
                classifier, features_df, LABEL, f"{output_dir}/predictions"
            ),
            lambda: save_step(spark, model, f"{output_dir}/model"),
        )
        return metrics_df.selectExpr(
            f"{loaded_df.count()}L AS loaded_rows",
            "train_rows + test_rows AS model_rows",
            f"{double_literal(preparation.fills.numbers['age'])} AS age_fill",
            f"{double_literal(preparation.caps.caps['fare'])} AS fare_cap",
            "* EXCEPT (train_rows)",
        )

    table_builders = {
        "missing_counts": lambda: missing_counts(loaded_df.drop(*RECORD_KEY)),
        "box_stats": lambda: box_stats(preparation.fills.transform(split_df), MEASURES),
        "metrics": train_and_evaluate,
    }
    return write_output_tables(spark, output_dir, table_builders)["metrics"]


def passenger_survival_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the survival job on the uploaded passenger files."""
    output_dir = output_dir or f"{output_folder(spark, data_dir)}/survival_job"
    return run_survival_job(
        read_upload_records(spark, data_dir, "passenger_files"), output_dir
    )
