"""Feature encoding and train/test splitting for the campaign response model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from fencerow.operators.categories import CategoryIndexer
from fencerow.operators.features import (
    FEATURES_COLUMN,
    CategoryEncoding,
    FeatureEncoder,
)
from fencerow.operators.split import key_split
from fencerow.plans.campaign.cleaning import (
    CATEGORIES,
    LABEL,
    NUMERIC_FEATURES,
    read_customers,
    filter_usable_customers,
)

SPLIT_SEED = 1234


def build_customer_encoder(
    category_encoding: CategoryEncoding = "index",
) -> FeatureEncoder:
    """Return the encoder for the numeric features followed by education and marital status."""
    return FeatureEncoder(NUMERIC_FEATURES, CATEGORIES, category_encoding)


def split_customers(customers: DataFrame) -> DataFrame:
    """Split 80/20 by id, so a customer's duplicate rows cannot leak between train and test."""
    return key_split(customers, "id", SPLIT_SEED)


def campaign_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's category index and one-hot array for education and marital status."""
    customers = read_customers(spark, data_dir)
    indexer_model = CategoryIndexer(CATEGORIES).fit(customers)
    encoded_cols = []
    for name in CATEGORIES:
        encoded_cols += [
            f"{name}_index",
            indexer_model.indicators(name).alias(f"{name}_vector"),
        ]
    return indexer_model.transform(customers).select("id", *encoded_cols)


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response model's scaled feature vectors, expanded to one column per feature."""
    customers = filter_usable_customers(read_customers(spark, data_dir))
    encoder_model = build_customer_encoder().fit(customers)
    encoded = encoder_model.transform(customers).withColumn(
        FEATURES_COLUMN, vector_to_array(FEATURES_COLUMN)
    )
    feature_exprs = [
        f"{FEATURES_COLUMN}[{indices.start}] AS {name}"
        for name, indices in encoder_model.slots().items()
    ]
    return encoded.selectExpr("id", LABEL, *feature_exprs)
