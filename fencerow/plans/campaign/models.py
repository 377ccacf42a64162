"""Training, interpretation and evaluation of the response model and its variants."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fencerow.frames import union_all
from fencerow.functions.missing import any_missing
from fencerow.operators.explain import logistic_effects
from fencerow.operators.features import (
    FEATURES_COLUMN,
    CategoryEncoding,
    FeatureEncoding,
)
from fencerow.operators.metrics import binned_auc, threshold_metrics
from fencerow.operators.models import LogisticClassifier, LogisticModel
from fencerow.operators.split import filter_test_rows, train_rows
from fencerow.operators.steps import FittedStep
from fencerow.plans.campaign.cleaning import (
    LABEL,
    read_customers,
    remove_outliers,
    filter_usable_customers,
)
from fencerow.plans.campaign.features import build_customer_encoder, split_customers
from fencerow.plans.jobs import evaluate_classifier
from fencerow.session import run_concurrently

THRESHOLD_PERCENTS = range(5, 100, 5)


@dataclass(eq=False)
class ResponseModel(FittedStep):
    """Scores raw customer rows.

    Rows with a missing numeric feature get null scores and ``is_scored`` set to false.
    """

    encoding: FeatureEncoding
    classifier: LogisticModel

    def _transform(self, customers: DataFrame) -> DataFrame:
        is_scored = ~any_missing(customers, self.encoding.numeric)
        scored = self.classifier.transform(self.encoding.transform(customers)).drop(
            FEATURES_COLUMN
        )
        score_cols = {
            name: when(is_scored, col(name))
            for name in ("log_odds", "probability", "prediction")
        }
        return scored.withColumns({"is_scored": is_scored, **score_cols})


def fit_response_model(
    usable_df: DataFrame, train_df: DataFrame | None = None
) -> ResponseModel:
    """Fit the encoder on ``usable_df`` and the classifier on ``train_df`` (default: all rows)."""
    encoder_model = build_customer_encoder().fit(usable_df)
    train_features = encoder_model.transform(
        usable_df if train_df is None else train_df
    )
    return ResponseModel(encoder_model, LogisticClassifier(LABEL).fit(train_features))


def fit_on_all_customers(spark: SparkSession, data_dir: str) -> ResponseModel:
    """Fit the production model on all usable customers, with no holdout set."""
    return fit_response_model(filter_usable_customers(read_customers(spark, data_dir)))


def campaign_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's effect on the odds of a response, per standard deviation."""
    model = fit_on_all_customers(spark, data_dir)
    return logistic_effects(model.encoding, model.classifier)


def campaign_model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's exact ROC AUC with an approximation using about 1,000 score bins."""
    usable_df = filter_usable_customers(read_customers(spark, data_dir))
    return binned_auc(
        fit_response_model(usable_df).transform(usable_df), LABEL, "probability"
    )


def campaign_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training set and score each row of the test set."""
    split_df = split_customers(filter_usable_customers(read_customers(spark, data_dir)))
    scored = fit_response_model(split_df, train_rows(split_df)).transform(
        filter_test_rows(split_df)
    )
    return scored.select("id", LABEL, "log_odds", "probability", "prediction")


def campaign_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test metrics at each probability threshold, to guide campaign targeting."""
    return threshold_metrics(
        campaign_test_predictions(spark, data_dir), LABEL, THRESHOLD_PERCENTS
    )


def campaign_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index and one-hot category encoding, each with and without outlier removal.

    Outliers are removed from the training set only, so all four variants share the same test set.
    """
    split_df = split_customers(filter_usable_customers(read_customers(spark, data_dir)))
    encoder_model, train_inliers = run_concurrently(
        spark,
        lambda: build_customer_encoder().fit(split_df),
        lambda: remove_outliers(train_rows(split_df)),
    )

    def evaluate_variant(
        category_encoding: CategoryEncoding, outliers_removed: bool
    ) -> DataFrame:
        encode = replace(encoder_model, coding=category_encoding).transform
        train_df = train_inliers if outliers_removed else train_rows(split_df)
        classifier = LogisticClassifier(LABEL).fit(encode(train_df))
        return evaluate_classifier(classifier, encode(split_df), LABEL).select(
            lit(category_encoding).alias("category_coding"),
            lit(outliers_removed).alias("outliers_removed"),
            "train_rows",
            "test_rows",
            "auc",
            "accuracy",
        )

    variants = [
        partial(evaluate_variant, encoding, removed)
        for encoding in ("index", "one_hot")
        for removed in (False, True)
    ]
    return union_all(run_concurrently(spark, *variants))
