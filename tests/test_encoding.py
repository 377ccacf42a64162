"""Test that category indices and feature vectors match MLlib for every lookup strategy."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import spark_partition_id

from fencerow.frames import create_small_dataframe
from fencerow.operators import categories
from fencerow.operators.categories import CategoryIndexer
from fencerow.operators.features import FeatureEncoder, FeatureEncoding
from fencerow.operators.steps import load_step, save_step
from fencerow.plans.passengers.features import passenger_features
from fencerow.plans.passengers.sql import SCALED_FEATURES
from fencerow.streaming.runner import run_stream
from tests.compare import assert_matches_sql, assert_same_rows, get_query_plan

SCHEMA = "id int, size double, constant int, area string, kind string"


def make_home_rows():
    rng = Random(4)
    areas = ["hot"] * 15 + [str(number) for number in range(28)] + [" ", "=0"]
    return [
        (n, rng.gauss(50, 9), 7, rng.choice(areas), rng.choice("aab"))
        for n in range(300)
    ]


@pytest.fixture(params=["inline", "broadcast", "shuffle"])
def look_up(request, monkeypatch, many_partitions):
    """Lower the lookup thresholds so that small inputs exercise the high-cardinality code paths."""
    if request.param != "inline":
        monkeypatch.setattr(categories, "INLINE_CATEGORIES", 3)
    if request.param == "shuffle":
        monkeypatch.setattr(categories, "COLLECTED_CATEGORIES", 5)
        monkeypatch.setattr(categories, "BROADCAST_BYTES", 100)
    return request.param


@pytest.mark.parametrize("coding", ["index", "one_hot"])
def test_feature_vectors_match_mllib_pipeline(spark, tmp_path, look_up, coding):
    df = create_small_dataframe(spark, make_home_rows(), SCHEMA)
    encoded_cols = {
        "index": ["area_rank", "kind_rank"],
        "one_hot": ["area_hot", "kind_hot"],
    }
    stages = [
        StringIndexer(inputCols=["area", "kind"], outputCols=encoded_cols["index"]),
        OneHotEncoder(
            inputCols=encoded_cols["index"], outputCols=encoded_cols["one_hot"]
        ),
        VectorAssembler(
            inputCols=["size", "constant", *encoded_cols[coding]], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="features"),
    ]

    def collect_vectors(model):
        rows = model.transform(df).select("id", "features").collect()
        return np.array([row.features.toArray() for row in sorted(rows)])

    encoding = FeatureEncoder(["size", "constant"], ["area", "kind"], coding).fit(df)
    save_step(spark, encoding, str(tmp_path))
    loaded = load_step(spark, FeatureEncoding, str(tmp_path))
    assert collect_vectors(loaded) == pytest.approx(
        collect_vectors(Pipeline(stages=stages).fit(df))
    )


def test_streaming_encoding_matches_batch(spark, tmp_path, look_up):
    df = create_small_dataframe(spark, make_home_rows(), SCHEMA)
    df.write.parquet(f"{tmp_path}/homes")
    encoding = FeatureEncoder(["size"], ["area", "kind"]).fit(df.where("id < 40"))
    stream_df = encoding.transform(
        spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/homes")
    )
    streamed_rows = []
    run_stream(
        stream_df,
        lambda batch_df, _: streamed_rows.extend(batch_df.collect()),
        str(tmp_path),
    )
    assert sorted(streamed_rows) == sorted(encoding.transform(df).collect())


def test_broadcasts_lookup_table_only_within_size_limit(spark, look_up):
    df = create_small_dataframe(spark, make_home_rows(), SCHEMA)
    plan = get_query_plan(CategoryIndexer(["area"]).fit(df).transform(df))
    assert ("Join" in plan, "Broadcast" in plan) == (
        look_up != "inline",
        look_up == "broadcast",
    )


@pytest.mark.parametrize("look_up", ["shuffle"], indirect=True)
def test_feature_slot_shuffle_keys_are_salted(spark, look_up, odd_tables):
    slots_df = passenger_features(spark, odd_tables)
    shuffle_keys = re.findall(
        r"hashpartitioning\((slot.*?)\)", get_query_plan(slots_df)
    )
    assert shuffle_keys and all("_salt" in key for key in shuffle_keys)
    assert_matches_sql(slots_df, odd_tables, SCALED_FEATURES)


def test_distinguishes_long_strings_with_common_prefix(spark, look_up):
    prefix = "x" * 5000
    values = (
        [prefix + "b"] * 3
        + [prefix + "a"] * 3
        + ["x" * 63, "x" * 64, prefix, 'q"\\\n', "", None]
    )
    counts = Counter(value for value in values if value is not None)
    ranks = {
        v: rank for rank, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
    }
    model = CategoryIndexer(["a.b"]).fit(
        create_small_dataframe(spark, zip(values), "`a.b` string")
    )
    test_values = [*values, prefix + "c", "new"]
    indexed_df = model.transform(
        create_small_dataframe(spark, zip(test_values), "`a.b` string")
    )
    assert_same_rows(
        indexed_df.collect(), [(value, ranks.get(value)) for value in test_values]
    )


@pytest.mark.parametrize("look_up", ["shuffle"], indirect=True)
@pytest.mark.parametrize("hot_rows_in_training", [2000, 1, 0])
def test_hot_and_null_keys_do_not_cause_partition_skew(
    spark, look_up, hot_rows_in_training
):
    area_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS area"
    df = spark.range(0, 6000, 1, 32).selectExpr("id", area_expr)
    train_df = df.where(f"id % 3 != 0 OR id < {3 * hot_rows_in_training}")
    indexed_df = CategoryIndexer(["area"]).fit(train_df).transform(df)
    rows = indexed_df.select(spark_partition_id(), "area_index").collect()
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 6000 / 3
    assert {rank for _, rank in rows} == {
        None,
        *range(2000 + bool(hot_rows_in_training)),
    }


@pytest.mark.parametrize(
    ("coding", "expected"), [("index", [math.nan, 2]), ("one_hot", [math.nan, 0])]
)
def test_encodes_missing_and_unseen_values(spark, coding, expected):
    schema = "size double, area string"
    train_df = create_small_dataframe(spark, [(1.0, "a"), (2.0, "b")], schema)
    encoding = FeatureEncoder(["size"], ["area"], coding).fit(train_df)
    test_df = create_small_dataframe(spark, [(None, "new"), (math.nan, None)], schema)
    for row in encoding.assemble(test_df, "raw", scaled=False).collect():
        assert row.raw.toArray() == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize(("numeric", "categorical"), [(["size"], []), ([], ["area"])])
def test_encodes_numeric_only_or_categorical_only_features(spark, numeric, categorical):
    df = create_small_dataframe(
        spark, [(1.0, "a"), (0.0, "b")], "size double, area string"
    )
    encoded_rows = FeatureEncoder(numeric, categorical).fit(df).transform(df).collect()
    assert_same_rows(
        [row.features.toArray().tolist() for row in encoded_rows], [[2**0.5], [0.0]]
    )
