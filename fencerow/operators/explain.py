"""Tables that explain a fitted model in terms of the columns it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, get

from fencerow.frames import create_small_dataframe
from fencerow.functions.columns import array_literal, double_literal
from fencerow.operators.features import FeatureEncoding
from fencerow.operators.models import ForestModel, LogisticModel


def slot_names(encoding: FeatureEncoding) -> DataFrame:
    """Return the layout with a ``feature`` name per slot: 'column', or 'column=value' if one-hot."""
    return encoding.layout().withColumn(
        "feature", concat_ws("=", "column_name", "category")
    )


def logistic_effects(encoding: FeatureEncoding, model: LogisticModel) -> DataFrame:
    """Return each ``term``'s ``coefficient`` and ``odds_ratio`` per standard deviation.

    Features are not centred, so the intercept describes an all-zero row that may be far from the
    real data. Its ``odds_ratio`` therefore reports the odds with every feature at its mean.
    """
    weights, intercept = [], None
    if model.regression is not None:
        weights = model.regression.coefficients.toArray().tolist()
        intercept = model.regression.intercept
    weight = get(array_literal(weights, "double"), "slot")
    terms_df = slot_names(encoding).withColumn("weight", weight)
    intercept_sql = double_literal(intercept)
    mean_logit_sql = (
        f"{intercept_sql} + sum(coalesce(try_divide(weight * mean, stddev), 0))"
    )
    effects_df = terms_df.selectExpr("feature", "weight", "exp(weight)").union(
        terms_df.selectExpr("'intercept'", intercept_sql, f"exp({mean_logit_sql})")
    )
    return effects_df.toDF("term", "coefficient", "odds_ratio").selectExpr(
        "term", f"{model.train_rows}L AS train_rows", "coefficient", "odds_ratio"
    )


def forest_importances(encoding: FeatureEncoding, model: ForestModel) -> DataFrame:
    """Return each source column's number of ``slots`` and their total feature importance."""
    importances = (
        [] if model.predictor is None else model.predictor.featureImportances.toArray()
    )
    rows = [
        (name, len(slots), float(sum(importances[slots.start : slots.stop])))
        for name, slots in encoding.slots().items()
    ]
    spark = encoding.index.ranks.sparkSession
    return create_small_dataframe(
        spark, rows, "column_name string, slots int, importance double"
    )


def forest_nodes(
    encoding: FeatureEncoding, model: ForestModel, model_path: str
) -> DataFrame:
    """Return one row per tree node of the ``ForestModel`` saved at ``model_path``.

    A row goes to ``left_child`` if its ``feature`` is at most ``threshold``, which is in the
    column's original units. ``prediction`` is the mean label of the ``sample_rows`` that reached
    the node, and ``gain`` is the variance reduction from its split. Leaves have no split.
    """
    slots_df = slot_names(encoding).select("slot", "feature", "stddev")
    spark = slots_df.sparkSession
    nodes = []
    depths = {}
    if model.predictor is not None:
        # Tree count and depth bound the size of this collect. Parents sort before their children.
        for tree_id, node in sorted(
            spark.read.parquet(f"{model_path}/predictor/data").collect()
        ):
            depth = depths.get((tree_id, node.id), 0)
            is_leaf = node.leftChild < 0
            depths[tree_id, node.leftChild] = depths[tree_id, node.rightChild] = (
                depth + 1
            )
            split = [None] * 5
            if not is_leaf:
                [threshold] = node.split.leftCategoriesOrThreshold
                split = [
                    node.split.featureIndex,
                    threshold,
                    node.leftChild,
                    node.rightChild,
                    node.gain,
                ]
            nodes.append(
                (
                    tree_id,
                    node.id,
                    depth,
                    is_leaf,
                    node.rawCount,
                    node.prediction,
                    *split,
                )
            )
    nodes_df = create_small_dataframe(
        spark,
        nodes,
        "tree int, node int, depth int, is_leaf boolean, sample_rows bigint, prediction double,"
        " slot int, scaled_threshold double, left_child int, right_child int, gain double",
    )
    # Filter to the slots used in splits first, so the lookup stays small even for wide vectors.
    used_slots_df = slots_df.join(nodes_df, "slot", "left_semi")
    return nodes_df.join(used_slots_df, "slot", "left").selectExpr(
        *nodes_df.columns, "feature", "scaled_threshold * stddev AS threshold"
    )
