"""The survival classifier, its leakage-free evaluation, and majority-class baselines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fencerow.operators.baselines import majority_baselines
from fencerow.operators.explain import logistic_effects
from fencerow.operators.features import FEATURES_COLUMN, FeatureEncoding
from fencerow.operators.metrics import class_report, classification_metrics
from fencerow.operators.missing import drop_missing
from fencerow.operators.models import LogisticClassifier, LogisticModel
from fencerow.operators.split import filter_test_rows, train_rows
from fencerow.operators.steps import FittedStep
from fencerow.plans.passengers.cleaning import (
    LABEL,
    PassengerPreparation,
    read_passengers,
    filter_usable_passengers,
)
from fencerow.plans.passengers.features import (
    build_feature_pipeline,
    split_passengers,
    split_and_encode,
)


@dataclass(eq=False)
class SurvivalModel(FittedStep):
    """Transformer that imputes, caps and scores raw passenger records.

    Rows still missing a numeric feature after imputation get null scores.
    """

    preparation: PassengerPreparation
    encoding: FeatureEncoding
    classifier: LogisticModel

    def _transform(self, passengers: DataFrame) -> DataFrame:
        features_df = self.encoding.transform(self.preparation.transform(passengers))
        return self.classifier.transform(features_df).drop(FEATURES_COLUMN)


def passenger_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate majority-class baselines, both overall and grouped by sex and passenger class."""
    group_cols = ["sex", "pclass"]
    valid_df = drop_missing(read_passengers(spark, data_dir), group_cols).where(
        col(LABEL).isin(0, 1)
    )
    return majority_baselines(
        split_passengers(valid_df), LABEL, group_cols, "sex_and_class"
    )


def passenger_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all valid passengers and report each feature's effect on the odds of survival."""
    valid_df = filter_usable_passengers(read_passengers(spark, data_dir))
    pipeline_model = build_feature_pipeline().fit(valid_df)
    _, encoding = pipeline_model.stages
    return logistic_effects(
        encoding, LogisticClassifier(LABEL).fit(pipeline_model.transform(valid_df))
    )


def passenger_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and the classifier on the training set only, then score the test set."""
    features_df, _ = split_and_encode(
        filter_usable_passengers(read_passengers(spark, data_dir))
    )
    scored_df = (
        LogisticClassifier(LABEL)
        .fit(train_rows(features_df))
        .transform(filter_test_rows(features_df))
    )
    return scored_df.select(
        "passenger_id", LABEL, "log_odds", "probability", "prediction"
    )


def passenger_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class confusion counts, precision, recall and F1 on the test set."""
    return class_report(passenger_test_predictions(spark, data_dir), LABEL)


def passenger_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test AUC and weighted metrics for comparison with the baselines."""
    return classification_metrics(passenger_test_predictions(spark, data_dir), LABEL)
