"""Test quantiles against a sorted-list reference across varied values and distributions."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fencerow.frames import create_small_dataframe
from fencerow.operators.quantiles import quantiles
from tests.brute_force import assert_rank_near, sorted_non_missing

PERCENTILES = [0, 7, 25, 50, 95, 100]
PROBABILITIES = [percent / 100 for percent in PERCENTILES]


def assert_exact_quantiles(spark, values):
    df = create_small_dataframe(spark, zip(values), "`a.b` double")
    sorted_values = sorted_non_missing(values)
    ranks = [max(1, -(-percent * len(sorted_values) // 100)) for percent in PERCENTILES]
    expected = [sorted_values[rank - 1] if sorted_values else None for rank in ranks]
    assert quantiles(df, ["a.b"], PROBABILITIES) == {
        "a.b": (len(sorted_values), expected)
    }


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), max_size=40))
def test_exact_quantiles_for_arbitrary_doubles(spark, values):
    assert_exact_quantiles(spark, values)


@pytest.mark.parametrize(
    "values",
    [
        [1 + step * 2**-52 for step in range(300)],
        [7.25] * 400 + [7.25 + step * 1e-9 for step in range(-400, 400)],
        [sign * 10.0**power for power in range(-20, 30) for sign in (1, -1)],
        [-math.inf, -1.7e308, -0.0, 0.0, 5e-324, 1.7e308, math.inf, math.nan],
        [float(number) for number in range(1, 101)],
    ],
    ids=[
        "neighbours",
        "a third tied",
        "all magnitudes",
        "extremes",
        "rank on a boundary",
    ],
)
def test_exact_quantiles_for_edge_case_distributions(spark, values):
    assert_exact_quantiles(spark, values)


def test_interpolated_quantiles_match_numpy(spark):
    rng = Random(1)
    rows = [(rng.gauss(0, 1e6), rng.randrange(5)) for _ in range(1000)]
    df = create_small_dataframe(spark, rows, "wide double, tied int")
    actual = quantiles(df, df.columns, PROBABILITIES, interpolate=True)
    for column, values in zip(df.columns, zip(*rows)):
        assert actual[column].values == pytest.approx(
            np.quantile(values, PROBABILITIES)
        )


@pytest.mark.parametrize("error", [0.001, 0.01, 0.25])
def test_approximate_quantiles_are_input_values_within_rank_error(spark, error):
    rng = Random(2)
    values = [rng.gauss(40, 0.05) for _ in range(5000)]
    df = create_small_dataframe(spark, zip(values), "x double")
    actual = quantiles(df, ["x"], PROBABILITIES, relative_error=error)["x"].values
    assert actual == sorted(actual)
    for value, probability in zip(actual, PROBABILITIES):
        assert_rank_near(value, values, probability, error)


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(3), ["id"], [95])
