"""Training and scoring with MLlib's distributed linear models and tree ensembles.

All models use the full ``features`` vector column. An empty training set produces no model and null
predictions instead of an error, so a job on an empty table still produces its reports.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, greatest, least, lit, nanvl

from fencerow.functions.columns import column, quoted
from fencerow.functions.missing import number_sql
from fencerow.operators.features import FEATURES_COLUMN
from fencerow.operators.sparse_trees import (
    FeatureBins,
    Tree,
    fit_boosted_trees,
    find_thresholds,
    predict_ensemble,
)
from fencerow.operators.steps import FittedStep, Step

# Tree training samples rows per partition. The partition count depends only on the row count, so
# the model is independent of cluster size and file layout.
MIN_TREE_PARTITIONS = 8
ROWS_PER_TREE_PARTITION = 100_000
# MLlib's GBT stores a bin per row and feature, and scans them all for each level of each tree.
MAX_DENSE_BINS = 2**27


@dataclass(eq=False)
class LogisticModel(FittedStep):
    """Adds ``log_odds``, the ``probability`` of label 1, and a 0/1 ``prediction``.

    All three are null for a row with a NaN feature. ``positives`` and ``negatives`` count the
    training rows with label 1 and 0.
    """

    regression: LogisticRegressionModel | None
    positives: int
    negatives: int
    threshold: float = 0.5

    @property
    def train_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def saw_both_classes(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    def _transform(self, df: DataFrame) -> DataFrame:
        log_odds = lit(None).cast("double")
        if self.regression is not None:
            df = self.regression.transform(df)
            log_odds = nanvl(vector_to_array(col("_margins"))[1], log_odds)
        return (
            df.withColumn("log_odds", log_odds)
            .withColumn("probability", expr("1 / (1 + exp(-log_odds))"))
            .withColumn("prediction", (col("probability") > self.threshold).cast("int"))
            .drop("_margins")
        )


@dataclass(eq=False)
class LogisticClassifier(Step):
    """Fits a logistic regression with an intercept to a 0/1 ``label`` by maximum likelihood.

    ``penalty`` is the L2 regularisation strength: it adds ``penalty / 2`` times the squared weights
    of the standardised features to the mean loss. Raises ``RuntimeError`` if the fit does not
    converge within ``max_iterations``.

    The tolerance is tighter than MLlib's default because weights are reported and applied to rows
    far from the mean, where a small weight error causes a large probability error. Tightening it
    further only makes the line search fail on floating-point noise.
    """

    label: str
    penalty: float = 0.0
    max_iterations: int = 2000
    tolerance: float = 1e-7

    def _fit(self, df: DataFrame) -> LogisticModel:
        train_df = _prepare_examples(df, self.label)
        [class_counts] = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).collect()
        if not any(class_counts):
            return LogisticModel(None, *class_counts)
        model = LogisticRegression(
            family="binomial",
            regParam=self.penalty,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            rawPredictionCol="_margins",
            probabilityCol="",
            predictionCol="",
        ).fit(train_df)
        _require_convergence(model, self.max_iterations)
        return LogisticModel(model, *class_counts)


@dataclass(eq=False)
class RegressionModel(FittedStep):
    """Adds the ``predictor``'s ``prediction``, and the mean training label as a ``baseline``."""

    train_rows: int
    label_mean: float | None
    label_min: float | None
    label_max: float | None
    predictor: LinearRegressionModel | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("baseline", lit(self.label_mean).cast("double"))
        if self.predictor is None:
            return df.withColumn("prediction", col("baseline"))
        return self.predictor.transform(df).withColumn(
            "prediction", self._final_prediction()
        )

    def _final_prediction(self) -> Column:
        return col("prediction")


@dataclass(eq=False)
class ForestModel(RegressionModel):
    """A random forest with predictions clipped to the range of the training labels."""

    predictor: RandomForestRegressionModel | None = None

    def _final_prediction(self) -> Column:
        # The mean of the leaf values can fall outside the label range only due to rounding error.
        return least(greatest("prediction", lit(self.label_min)), lit(self.label_max))


@dataclass(eq=False)
class BoostedModel(RegressionModel):
    """A gradient-boosted tree ensemble."""

    predictor: GBTRegressionModel | None = None


@dataclass(eq=False)
class SparseBoostedModel(RegressionModel):
    """An ensemble of gradient-boosted ``trees`` over features binned by ``thresholds``."""

    thresholds: Sequence[Sequence[float]] = ()
    trees: Sequence[Tree] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction = predict_ensemble(FeatureBins(self.thresholds), self.trees)
        return super()._transform(df).withColumn("prediction", prediction)


@dataclass(eq=False)
class LinearRegressor(Step):
    """Fits a linear regression with an intercept to a numeric ``label`` by least squares.

    One-hot encodings of nested categories are collinear. The tiny ``ridge`` penalty selects the
    minimum-norm solution among those that fit equally well.
    """

    label: str
    ridge: float = 1e-6
    max_iterations: int = 2000

    def _fit(self, df: DataFrame) -> RegressionModel:
        train_df = _prepare_examples(df, self.label)
        label_stats = _describe_labels(train_df)
        if not label_stats.rows:
            return RegressionModel(*label_stats)
        model = LinearRegression(regParam=self.ridge, maxIter=self.max_iterations).fit(
            train_df
        )
        _require_convergence(model, self.max_iterations)
        return RegressionModel(*label_stats, model)


@dataclass(eq=False)
class ForestRegressor(Step):
    """Fits a random forest to a numeric ``label``, averaging trees trained on bootstrap samples.

    Training is deterministic as long as ``row_key`` uniquely identifies each row.
    """

    label: str
    row_key: Sequence[str]
    trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 0

    def _fit(self, df: DataFrame) -> ForestModel:
        train_df, label_stats = _prepare_tree_examples(df, self.label, self.row_key)
        estimator = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return ForestModel(
            *label_stats, estimator.fit(train_df) if label_stats.rows else None
        )


@dataclass(eq=False)
class BoostedRegressor(Step):
    """Fits gradient-boosted trees to a numeric ``label`` with squared error loss.

    Training is deterministic as long as ``row_key`` uniquely identifies each row. When rows times
    features exceeds ``max_dense_bins``, the sparse implementation is used. It produces the same
    trees as MLlib, except for tie-breaking between equally good splits.
    """

    label: str
    row_key: Sequence[str]
    trees: int = 20
    max_depth: int = 5
    seed: int = 0
    max_dense_bins: int = MAX_DENSE_BINS

    def _fit(self, df: DataFrame) -> BoostedModel | SparseBoostedModel:
        train_df, label_stats = _prepare_tree_examples(df, self.label, self.row_key)
        unsorted_df = _prepare_examples(df, self.label)
        n_features = (
            len(unsorted_df.first()[FEATURES_COLUMN]) if label_stats.rows else 0
        )
        if label_stats.rows * n_features > self.max_dense_bins and self.max_depth > 0:
            thresholds = find_thresholds(
                train_df, label_stats.rows, n_features, self.seed
            )
            trees = fit_boosted_trees(
                unsorted_df,
                label_stats.rows,
                FeatureBins(thresholds),
                self.trees,
                self.max_depth,
            )
            return SparseBoostedModel(*label_stats, thresholds=thresholds, trees=trees)
        estimator = GBTRegressor(
            maxIter=self.trees, maxDepth=self.max_depth, seed=self.seed
        )
        return BoostedModel(
            *label_stats, estimator.fit(train_df) if label_stats.rows else None
        )


def _prepare_examples(
    df: DataFrame, label_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the label and features under MLlib's default names, dropping unlabelled rows."""
    examples_df = df.selectExpr(
        *map(quoted, extra_cols), f"{number_sql(label_col)} AS label", FEATURES_COLUMN
    )
    return examples_df.where("label IS NOT NULL")


def _describe_labels(train_df: DataFrame) -> Row:
    return train_df.selectExpr(
        "count(*) AS rows", "avg(label)", "min(label)", "max(label)"
    ).first()


def _prepare_tree_examples(
    df: DataFrame, label_col: str, row_key: Sequence[str]
) -> tuple[DataFrame, Row]:
    """Return the training examples, partitioned and sorted by key, and their label statistics."""
    train_df = _prepare_examples(df, label_col, row_key)
    key_cols = [column(name) for name in row_key]
    label_stats = _describe_labels(train_df)
    n_partitions = max(
        MIN_TREE_PARTITIONS, math.ceil(label_stats.rows / ROWS_PER_TREE_PARTITION)
    )
    return (
        train_df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols),
        label_stats,
    )


def _require_convergence(model: HasTrainingSummary, max_iterations: int) -> None:
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the fit has not converged after {max_iterations} iterations; allow more"
        )
