"""Tuning the response model's regularisation penalty with cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencerow.frames import create_small_dataframe
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.metrics import area_under_roc
from fencerow.operators.models import LogisticClassifier
from fencerow.operators.selection import cross_validated_aucs
from fencerow.operators.split import (
    filter_test_rows,
    key_bucket,
    count_split_rows,
    train_rows,
)
from fencerow.operators.steps import save_step
from fencerow.plans.campaign.cleaning import (
    LABEL,
    read_customers,
    filter_usable_customers,
)
from fencerow.plans.campaign.features import (
    SPLIT_SEED,
    build_customer_encoder,
    split_customers,
)
from fencerow.plans.campaign.models import ResponseModel
from fencerow.sources.store import output_folder, materialize_temp_table

PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5

_REPORT_SCHEMA = (
    "penalty double, train_rows bigint, test_rows bigint,"
    " cv_auc double, is_best boolean, test_auc double"
)


def campaign_tuning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate each penalty on the training set, then refit, save and test the best model.

    Folds are grouped by customer id, and ties go to the larger penalty. If any fold is missing a
    class, no penalty is selected and no model is saved.
    """
    output_dir = output_dir or output_folder(spark, data_dir)
    split_df = split_customers(filter_usable_customers(read_customers(spark, data_dir)))
    encoder_model = build_customer_encoder().fit(split_df)
    fold = (key_bucket("id", SPLIT_SEED) % FOLDS).alias("fold")
    features = materialize_temp_table(
        encoder_model.transform(split_df).select("side", fold, LABEL, FEATURES_COLUMN)
    )

    candidates = [LogisticClassifier(LABEL, penalty) for penalty in PENALTIES]
    cv_aucs = cross_validated_aucs(train_rows(features), candidates, "fold", FOLDS)
    best_penalty = test_auc = None
    if None not in cv_aucs:
        _, best_penalty = max(zip(cv_aucs, PENALTIES))
        classifier = LogisticClassifier(LABEL, best_penalty).fit(train_rows(features))
        save_step(
            spark,
            ResponseModel(encoder_model, classifier),
            f"{output_dir}/tuned_response_model",
        )
        test_predictions = classifier.transform(filter_test_rows(features))
        test_auc = area_under_roc(test_predictions, LABEL, "log_odds").first().auc
    split_counts = count_split_rows(features)
    report_rows = [
        (
            penalty,
            *split_counts,
            cv_auc,
            penalty == best_penalty,
            test_auc if penalty == best_penalty else None,
        )
        for penalty, cv_auc in zip(PENALTIES, cv_aucs)
    ]
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)
