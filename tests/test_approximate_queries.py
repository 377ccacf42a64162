"""Test that approximate queries stay within their error bounds and are otherwise exact."""

import math
import statistics

import pytest

from fencerow.plans.campaign.cleaning import (
    OUTLIER_FEATURES,
    campaign_iqr_fences_approx,
)
from fencerow.plans.campaign.profiling import campaign_summary
from fencerow.plans.campaign.sql import CUSTOMERS_WITH_INCOME
from fencerow.plans.listings.cleaning import MEASURES
from fencerow.plans.listings.profiling import listing_quartiles_approx
from fencerow.plans.listings.sql import TYPED_FEED
from fencerow.plans.passengers.cleaning import passenger_median_fill
from fencerow.plans.passengers.features import passenger_random_split
from fencerow.streaming.monitors import stream_feed_price_quartiles
from tests.brute_force import assert_rank_near, sorted_non_missing
from tests.compare import assert_same_rows, run_sql


def assert_quartiles_near(row, values, relative_error):
    assert row.value_count == len(values)
    if not values:
        assert (row.q1, row.median, row.q3) == (None, None, None)
        return
    assert row.q1 <= row.median <= row.q3
    for value, quantile in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
        assert_rank_near(value, values, quantile, relative_error)


def assert_fences_follow_quartiles(row):
    margin = 1.5 * (row.q3 - row.q1)
    assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)


def test_summary_covers_every_column(spark, any_tables):
    columns = run_sql(any_tables, "FROM campaign_customers").to_pydict()
    summary = campaign_summary(spark, any_tables).collect()
    assert sorted(row.column_name for row in summary) == sorted(columns)
    for row in summary:
        if row.column_name in ("education", "marital_status"):
            strings = [text for text in columns[row.column_name] if text is not None]
            min_max = [min(strings, default=None), max(strings, default=None)]
            assert list(row[1:]) == [len(strings), *[None] * 7, *min_max]
            continue
        values = sorted_non_missing(columns[row.column_name])
        assert_quartiles_near(row, values, 0.0001)
        agg_funcs = [statistics.mean, statistics.stdev, min, max]
        expected = [agg_func(values) if values else None for agg_func in agg_funcs]
        assert [row.mean, row.stddev, row.min_value, row.max_value] == pytest.approx(
            expected
        )
        assert (row.min_text, row.max_text) == (None, None)


def test_listing_quartiles(spark, any_tables):
    columns = run_sql(any_tables, "FROM listings").to_pydict()
    quartiles = listing_quartiles_approx(spark, any_tables).collect()
    assert [row.column_name for row in quartiles] == MEASURES
    for row in quartiles:
        assert_quartiles_near(row, sorted_non_missing(columns[row.column_name]), 0.01)


def test_approximate_fences_reproduce_reported_row_counts(spark, any_tables):
    rows = run_sql(any_tables, CUSTOMERS_WITH_INCOME).to_pylist()
    steps = sorted(campaign_iqr_fences_approx(spark, any_tables).collect())
    assert [step[:2] for step in steps] == list(enumerate(OUTLIER_FEATURES, 1))
    for step in steps:
        assert step.rows_in == len(rows)
        if values := sorted_non_missing(row[step.column_name] for row in rows):
            assert_rank_near(step.q1, values, 0.25, 0.01)
            assert_rank_near(step.q3, values, 0.75, 0.01)
            assert_fences_follow_quartiles(step)
            inliers = {
                value
                for value in values
                if step.lower_fence <= value <= step.upper_fence
            }
            rows = [row for row in rows if row[step.column_name] in inliers]
        else:
            assert step[3:7] == (None, None, None, None)
        assert step.rows_out == len(rows)


def test_imputes_missing_ages_with_same_approximate_median(spark, any_tables):
    passengers = run_sql(any_tables, "FROM passengers").to_pylist()
    imputed_rows = passenger_median_fill(spark, any_tables).collect()
    median = next((row.age for row in imputed_rows if row.age_was_missing), None)
    if ages := sorted_non_missing(row["age"] for row in passengers):
        assert_rank_near(median, ages, 0.5, 0.001)
    else:
        assert median is None

    def build_expected_row(row):
        is_missing = not sorted_non_missing([row["age"]])
        strings = [
            "Unknown" if row[c] is None else row[c]
            for c in ("cabin", "boat", "home_dest")
        ]
        return (
            row["passenger_id"],
            median if is_missing else row["age"],
            is_missing,
            *strings,
        )

    assert_same_rows(imputed_rows, map(build_expected_row, passengers))


def test_streaming_price_quartiles(spark, any_tables):
    query = f"SELECT room_type, list(price) FROM ({TYPED_FEED}) WHERE price NOT NULL GROUP BY ALL"
    prices_by_room_type = dict(zip(*run_sql(any_tables, query).to_pydict().values()))
    quartiles = stream_feed_price_quartiles(spark, any_tables).collect()
    assert len(quartiles) == len(prices_by_room_type)
    for row in quartiles:
        assert_quartiles_near(row, prices_by_room_type.pop(row.room_type), 0.01)
        assert_fences_follow_quartiles(row)


def test_random_split_is_complete_and_unbiased(spark, any_tables):
    passengers = run_sql(
        any_tables, "FROM passengers ORDER BY passenger_id"
    ).to_pandas()
    assignments = passenger_random_split(spark, any_tables).toPandas()
    assert sorted(assignments.passenger_id) == list(passengers.passenger_id)
    merged = passengers.merge(assignments)
    groups = [
        group for name in ("pclass", "survived") for _, group in merged.groupby(name)
    ]
    for subset in [merged, merged[: len(merged) // 2], merged[::2], *groups]:
        assert abs((subset.side == "test").sum() - len(subset) / 5) <= 2 * math.sqrt(
            len(subset)
        )
