"""Test IQR filters, caps, iterative trimming and box plot statistics against Python references."""

import math
import statistics
from random import Random

import numpy as np
import pytest

from fencerow.frames import create_small_dataframe
from fencerow.operators import distribution
from fencerow.operators.boxplot import box_fliers, box_stats, grouped_box_stats
from fencerow.operators.outliers import IqrFilter, QuantileCap
from fencerow.operators.trimming import trim_until_stable
from tests.brute_force import iqr_fences, sorted_non_missing
from tests.compare import assert_same_rows


@pytest.fixture
def small_tasks(monkeypatch, many_partitions):
    monkeypatch.setattr(distribution, "VALUES_PER_TASK", 20)


def generate_skewed_groups():
    """Return groups and rows with a hot key, a null key, a single-row group and a NaN-only group."""
    rng = Random(3)
    sizes = {"hot": 400, None: 200, "": 150, "few": 49, "one": 1}
    groups = {
        key: [round(rng.lognormvariate(3, 1), 1) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    return groups, [*rows, ("hot", None), ("blank", math.nan)]


@pytest.mark.parametrize("width", [3, 18])
def test_sequential_iqr_filter_matches_column_by_column_filtering(spark, width):
    rng = Random(width)

    def generate_row():
        base_value = rng.expovariate(1)
        values = [
            round(base_value + rng.random(), col_idx % 3) for col_idx in range(width)
        ]
        return [
            rng.choice([None, math.nan]) if rng.random() < 0.01 else v for v in values
        ]

    rows = [generate_row() for _ in range(400)]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"c{i} double" for i in range(width))
    )
    fitted = IqrFilter(df.columns).fit(df)
    for col_idx, fence in enumerate(fitted.fences):
        lower, upper = iqr_fences(sorted_non_missing(row[col_idx] for row in rows))
        assert (fence.lower, fence.upper) == (lower, upper)
        rows = [
            row
            for row in rows
            if row[col_idx] is not None and lower <= row[col_idx] <= upper
        ]
    assert_same_rows(fitted.transform(df).collect(), rows)
    assert fitted.outliers(df).count() == 400 - len(rows)


@pytest.mark.parametrize(
    ("options", "kept"),
    [({}, 8), ({"keep_missing": True}, 9), ({"skip_zero_iqr": True}, 10)],
)
def test_zero_iqr_keeps_only_quartile_value_unless_skipped(spark, options, kept):
    rows = [(1, None)] * 8 + [(2, None), (None, None)]
    df = create_small_dataframe(spark, rows, "flag int, blank double")
    assert IqrFilter(["blank", "FLAG"], **options).fit(df).transform(df).count() == kept


def test_iqr_filter_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="sequential, simultaneous"):
        IqrFilter(["id"], mode="both").fit(spark.range(3))


def test_quantile_cap_preserves_missing_values(spark):
    df = create_small_dataframe(
        spark, zip([1.0, 2.0, 3.0, 90.0, None, math.nan]), "Fare double"
    )
    capped_df = QuantileCap(["fare"], 0.75).fit(df).transform(df)
    assert capped_df.columns == ["Fare"]
    assert_same_rows(capped_df.collect(), zip([1.0, 2.0, 3.0, 3.0, None, None]))


@pytest.mark.parametrize("max_packed_values", [0, 100, 1000])
def test_trimming_matches_reference_for_small_and_large_groups(
    spark, small_tasks, max_packed_values
):
    def compute_trim_stats(values):
        inliers, rounds = sorted(values), 0
        while True:
            lower, upper = iqr_fences(inliers)
            if lower <= inliers[0] and inliers[-1] <= upper:
                return (
                    rounds,
                    len(values),
                    len(inliers),
                    lower,
                    upper,
                    statistics.mean(inliers),
                )
            inliers, rounds = [
                value for value in inliers if lower <= value <= upper
            ], rounds + 1

    groups, rows = generate_skewed_groups()
    df = create_small_dataframe(spark, rows, "area string, price double")
    result = trim_until_stable(df, "price", ["area"], max_packed_values).collect()
    assert_same_rows(
        result, [(key, *compute_trim_stats(values)) for key, values in groups.items()]
    )
    assert max(row.rounds for row in result) > 2


def test_box_stats_match_reference_for_skewed_groups(spark, small_tasks):
    def compute_box_stats(values):
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        num_low_outliers = sum(value < q1 - 1.5 * (q3 - q1) for value in values)
        num_high_outliers = sum(value > q3 + 1.5 * (q3 - q1) for value in values)
        whiskers = (
            sorted(values)[num_low_outliers],
            sorted(values)[-1 - num_high_outliers],
        )
        return (
            len(values),
            q1,
            median,
            q3,
            *whiskers,
            num_low_outliers,
            num_high_outliers,
        )

    groups, rows = generate_skewed_groups()
    stats_df = grouped_box_stats(
        create_small_dataframe(spark, rows, "area string, x double"), "x", ["area"]
    )
    assert_same_rows(
        stats_df.collect(),
        [(key, *compute_box_stats(values)) for key, values in groups.items()],
    )


def test_infinite_values_are_outliers(spark):
    values = [-math.inf, *map(float, range(1, 8)), math.inf]
    df = create_small_dataframe(spark, zip(values), "x double")
    assert box_stats(df, ["x"]).collect() == [("x", 9, 2, 4, 6, 1, 7, 1, 1)]
    outliers = sorted(box_fliers(df, ["x"]).collect())
    assert outliers == [("x", -math.inf, "low", 1), ("x", math.inf, "high", 1)]
