"""Classify document quality using gradient-boosted trees over text statistics."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fencerow.llm.batches import Batches, list_array_to_matrix
from fencerow.llm.boosting import BoostedTrees, GradientBoostingTrainer
from fencerow.llm.tables import bounded_sample
from fencerow.llm.text_statistics import STATISTICS, text_statistics
from fencerow.sources.store import (
    VersionedFolder,
    read_text,
    materialize_temp_table,
    write_text,
)

MAX_TRAINING_ROWS = 200_000


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on the labelled documents and score all documents, reading each text once.

    Returns ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates and rows
    with null ids. A score depends only on the full text, and null text is treated as empty. If
    there are no valid labels, every score is 0.5, so nothing is rejected. Other columns are
    ignored. Empty input returns no rows.
    """
    statistics = materialize_temp_table(text_statistics(docs))
    return score_quality(statistics, fit_quality(statistics, labels, max_training_rows))


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
) -> BoostedTrees:
    """Fit trees to the rows of ``text_statistics`` whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_training_rows`` rows are sampled by hash; each uses about 100 bytes.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    sample = bounded_sample(
        materialize_temp_table(statistics.join(valid_labels, "doc_id")),
        max_training_rows,
    )
    features = list_array_to_matrix(sample["statistics"], len(STATISTICS))
    return trainer.fit(features, np.asarray(sample["quality"], float))


def score_quality(statistics: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], and ``predicted`` (1 if ``score >= 0.5``)."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = list_array_to_matrix(batch["statistics"], len(STATISTICS))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probabilities(features)}
            )

    scored = statistics.mapInArrow(score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def save_quality_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save ``model`` as the latest version at ``path``, for scoring new texts without labels."""
    trees = {name: np.asarray(values).tolist() for name, values in vars(model).items()}
    payload = json.dumps({"statistics": list(STATISTICS), "trees": trees})
    VersionedFolder(spark, path).add(
        lambda folder: write_text(spark, f"{folder}/model", payload)
    )


def load_quality_model(spark: SparkSession, path: str) -> BoostedTrees:
    """Load the model last stored at ``path``; raises ``ValueError`` if it read other statistics."""
    payload = json.loads(
        read_text(spark, f"{VersionedFolder(spark, path).latest()}/model")
    )
    if payload["statistics"] != list(STATISTICS):
        raise ValueError(
            f"the model in {path} was fitted on other statistics; fit it again"
        )
    prior = payload["trees"].pop("prior")
    return BoostedTrees(
        prior, **{name: np.array(rows) for name, rows in payload["trees"].items()}
    )
