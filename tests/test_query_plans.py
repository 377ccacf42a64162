"""Test that plans for row-level queries avoid shuffles and read only the data they need."""

import re

import pytest

from fencerow.catalog import all_queries
from fencerow.sources.uploads import UPLOAD_LAYOUTS, read_upload_records
from tests.compare import get_query_plan

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "campaign_features",
        "campaign_one_hot",
        "listing_feed_cast",
        "listing_features",
        "listing_forest_predictions",
        "listing_iqr_simultaneous",
        "listing_joint_mode_fill",
        "passenger_fare_cap",
        "passenger_random_split",
        "passenger_test_predictions",
    ],
)
def test_fitted_transforms_need_no_shuffle_join_or_python_udf(spark, odd_tables, name):
    plan = get_query_plan(QUERIES[name](spark, odd_tables))
    assert not re.findall(r"Exchange|Join|Python|Arrow|Sort\b", plan)
    assert plan.count("ReadSchema") == 1


def test_iqr_filters_are_pushed_down_to_scan(spark, odd_tables):
    plan = get_query_plan(QUERIES["campaign_iqr_filter"](spark, odd_tables))
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(income," in pushed_filters
        and "LessThanOrEqual(income," in pushed_filters
    )


def test_unused_columns_are_pruned(spark, odd_tables):
    plan = get_query_plan(QUERIES["passenger_fare_cap"](spark, odd_tables))
    assert "ReadSchema: struct<passenger_id:bigint,fare:double>" in plan


@pytest.mark.parametrize("name", ["listing_features", "listing_forest_predictions"])
def test_high_cardinality_encoding_uses_broadcast_join_without_shuffle(
    spark, supplied_tables, name
):
    plan = get_query_plan(QUERIES[name](spark, supplied_tables))
    operators = re.findall(r"\) (\w*(?:Exchange|Join|Python|Arrow|Sort))", plan)
    assert sorted(operators) == ["BroadcastExchange", "BroadcastHashJoin"]


@pytest.mark.parametrize("table", UPLOAD_LAYOUTS)
def test_ingestion_scans_uploads_once_without_shuffle(spark, odd_tables, table):
    plan = get_query_plan(
        read_upload_records(spark, odd_tables, table).parse_small_files()
    )
    assert (
        len(re.findall(r"ReadSchema: .*csv_text", plan)) == 1 and "Exchange" not in plan
    )


@pytest.mark.parametrize("name", ["file_record_audit", "file_broken_records"])
def test_audit_queries_scan_each_upload_table_once(spark, odd_tables, name):
    assert get_query_plan(QUERIES[name](spark, odd_tables)).count("ReadSchema") == len(
        UPLOAD_LAYOUTS
    )
