"""Test casting, imputation and train/test splits on small inputs with known results."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from fencerow.frames import create_small_dataframe
from fencerow.functions.columns import numeric_columns
from fencerow.operators.casting import coerce_types
from fencerow.operators.missing import (
    ImputerModel,
    MeanImputer,
    MedianImputer,
    ModeImputer,
    drop_missing,
)
from fencerow.operators.profile import describe
from fencerow.operators.split import key_split, random_split
from tests.compare import assert_same_rows

# Synthetic dirty numeric strings, as (input, expected int, expected float).
CONVERSIONS = [
    (" +95 ", 95, 95.0),
    ("0080", 80, 80.0),
    ("75.0", None, 75.0),
    (".5", None, 0.5),
    ("1e2", None, 100.0),
    ("2147483648", None, 2147483648.0),
    *[
        (text, None, None)
        for text in [None, "", "$120", "1,250", "NaN", "1e39", "1d", "\t7", "１２"]
    ],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_only_well_formed_numbers_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = [(text,) * 3 for text, *_ in CONVERSIONS]
    df = create_small_dataframe(
        session, rows, "text string, whole string, `a.b` string"
    )
    assert_same_rows(
        coerce_types(df, {"WHOLE": "int", "a.b": "float"}).collect(), CONVERSIONS
    )


def test_invalid_cast_raises_in_fail_mode(spark):
    df = create_small_dataframe(spark, zip(["1", None, "$120"]), "price string")
    assert coerce_types(df.limit(2), {"price": "int"}, "fail").collect() == [
        (1,),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match=r"price: \$120"):
        coerce_types(df, {"price": "int"}, "fail").collect()


def test_resolves_columns_case_insensitively_and_by_type(spark):
    rows = [(1, 0.0, ""), (2, math.nan, "x"), (3, None, None)]
    df = create_small_dataframe(
        spark, rows, "ID int, Income double, `home.dest` string"
    )
    assert numeric_columns(df, exclude=["id"]) == ["Income"]
    assert drop_missing(df, ["INCOME", "Home.Dest"]).collect() == rows[:1]
    with pytest.raises(ValueError, match="no column wage"):
        drop_missing(df, ["wage"])


@pytest.mark.parametrize(("step", "fill"), [(MeanImputer, 1.5), (MedianImputer, 1.0)])
def test_imputes_null_and_nan_with_unrounded_statistic(spark, step, fill):
    rows = [(1, 1.0, None), (2, 2.0, math.nan), (None, math.nan, None)]
    df = create_small_dataframe(spark, rows, "whole int, real double, blank double")
    imputed_rows = step(df.columns).fit(df).transform(df).collect()
    assert imputed_rows == [(1, 1, None), (2, 2, None), (fill, fill, None)]


def test_fractional_fill_value_is_not_truncated(spark):
    df = create_small_dataframe(
        spark, [(None, None, None)], "age int, kids int, cabin string"
    )
    imputed_df = ImputerModel(
        constants={"age": 28.7, "kids": 0, "cabin": "Unknown"}
    ).transform(df)
    assert (
        imputed_df.collect() == [(28.7, 0, "Unknown")]
        and ("kids", "int") in imputed_df.dtypes
    )


@pytest.mark.parametrize(
    ("strategy", "mode"), [("joint", ["b", "x"]), ("marginal", ["a", "x"])]
)
def test_mode_imputer_ignores_nulls_and_breaks_ties_by_sort_order(
    spark, strategy, mode
):
    rows = ["ax", "ay", "az", "cz", "cz", "bx", "bx", *[(None, None)] * 9]
    df = create_small_dataframe(spark, rows, "area string, kind string")
    assert list(ModeImputer(df.columns, strategy).fit(df).constants.values()) == mode


def test_describes_columns_of_any_type_per_group(spark):
    rows = [
        ("g", 1.0, "b", date(2025, 3, 1)),
        ("g", 3.0, "", None),
        (None, math.nan, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "area string, size double, name string, day date"
    )
    expected = [
        ("g", "size", 0, 2, 2.0, 2**0.5, 1.0, 3.0, None, None),
        ("g", "name", 0, 2, None, None, None, None, "", "b"),
        ("g", "day", 1, 1, *[None] * 6),
        *[(None, name, 1, 0, *[None] * 6) for name in ("size", "name", "day")],
    ]
    assert_same_rows(describe(df, by=["area"]).collect(), expected)


@pytest.mark.parametrize(("split", "key"), [(key_split, "id"), (random_split, ["id"])])
def test_split_assignment_depends_only_on_key_and_seed(spark, split, key):
    assignments = set(split(spark.range(0, 500, 1, 1), key, 1).collect())
    assert assignments < set(split(spark.range(900).repartition(7), key, 1).collect())
    assert assignments != set(split(spark.range(500), key, 2).collect())
