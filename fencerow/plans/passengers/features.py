"""Feature encoding and train/test splitting for the passenger survival model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode_outer

from fencerow.operators.explain import slot_names
from fencerow.operators.features import FEATURES_COLUMN, FeatureEncoder, FeatureEncoding
from fencerow.operators.split import key_split, random_split, train_rows
from fencerow.plans.passengers.cleaning import (
    PassengerPreparer,
    read_passengers,
    filter_usable_passengers,
)

SPLIT_SEED = 42

# The boat column is excluded: it is only known after the outcome and largely leaks the label.
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORIES = ["sex", "embarked"]


def build_passenger_encoder() -> FeatureEncoder:
    """Build an encoder for the numeric features followed by one-hot ``sex`` and ``embarked``."""
    return FeatureEncoder(NUMERIC_FEATURES, CATEGORIES, "one_hot")


def build_feature_pipeline() -> Pipeline:
    """Build a pipeline that preprocesses valid passengers and encodes them as scaled vectors."""
    return Pipeline(stages=[PassengerPreparer(), build_passenger_encoder()])


def split_passengers(passengers: DataFrame) -> DataFrame:
    """Assign an 80/20 train/test split keyed on ``passenger_id``."""
    return key_split(passengers, "passenger_id", SPLIT_SEED)


def split_and_encode(valid_df: DataFrame) -> tuple[DataFrame, FeatureEncoding]:
    """Split passengers and encode both sets with a pipeline fitted on the training set only.

    Returns no rows if the training set is empty, since there is nothing to fit the encoding on.
    """
    split_df = split_passengers(valid_df)
    pipeline_model = build_feature_pipeline().fit(train_rows(split_df))
    _, encoding = pipeline_model.stages
    return (
        pipeline_model.transform(split_df).where(lit(encoding.row_count > 0)),
        encoding,
    )


def passenger_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all passengers to a random 80/20 train/test split, deterministic for a given seed."""
    split_df = random_split(
        read_passengers(spark, data_dir), ["passenger_id"], SPLIT_SEED
    )
    return split_df.select("passenger_id", "side")


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and scaled feature values, one row per preprocessed passenger and vector slot."""
    valid_df = filter_usable_passengers(read_passengers(spark, data_dir))
    pipeline_model = build_feature_pipeline().fit(valid_df)
    _, encoding = pipeline_model.stages
    assembled_df = encoding.assemble(
        pipeline_model.transform(valid_df), "raw", scaled=False
    )
    exploded_df = _explode_features(
        assembled_df.withColumn("raw", vector_to_array("raw")), encoding
    )
    return exploded_df.selectExpr(
        "passenger_id",
        "slot",
        "feature",
        "nanvl(raw[slot], null) AS raw_value",
        "scaled_value",
    )


def passenger_features_train_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test features in long format, fitting on the training set only."""
    valid_df = filter_usable_passengers(read_passengers(spark, data_dir))
    exploded_df = _explode_features(*split_and_encode(valid_df))
    return exploded_df.select("passenger_id", "slot", "side", "feature", "scaled_value")


def _explode_features(features_df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    exploded_cols = posexplode_outer(vector_to_array(FEATURES_COLUMN)).alias(
        "slot", "scaled_value"
    )
    names_df = slot_names(encoding).select("slot", "feature")
    return encoding.index.join_per_category(
        features_df.select("*", exploded_cols), names_df, "slot"
    )
