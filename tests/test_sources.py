"""Test reading delimited text. All records, including the malformed ones, are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, spark_partition_id

from fencerow.frames import create_small_dataframe
from fencerow.sources import delimited, uploads
from fencerow.sources.delimited import (
    FileLayout,
    accepted_records,
    read_delimited,
    rejected_records,
)
from fencerow.sources.store import read_stored_table
from fencerow.sources.tables import INT, TEXT
from fencerow.sources.uploads import upload_records
from tests.compare import assert_matches_sql
from tests.made_up import delimited_text
from tests.test_exact_queries import SQL_BY_QUERY

LAYOUT = FileLayout(
    ";", {"id": INT, "home.dest": TEXT}, renames={"home.dest": "destination"}
)

SPECIAL_CHAR_TEXT = st.text('a ;,"\\\r\n\t#\0￿é\U0001f600', max_size=6)


def create_uploads_df(spark, *csv_texts):
    return create_small_dataframe(
        spark, enumerate(csv_texts), "file_id bigint, csv_text string"
    )


def parse_uploads(uploads_df, layout):
    return upload_records(uploads_df, layout).parse_small_files().drop("outcome")


@pytest.fixture
def small_limits(monkeypatch, many_partitions):
    monkeypatch.setattr(uploads, "LARGE_UPLOAD_BYTES", 4000)
    monkeypatch.setattr(delimited, "RECORDS_PER_RUN", 10)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=80)
)
def test_arbitrary_text_round_trips(spark, rows):
    layout = FileLayout(",", {"a": TEXT, "b": TEXT})
    uploads_df = create_uploads_df(
        spark, delimited_text([("a", "b"), *rows], ",", "\r\n")
    )
    expected = [(0, n, a or None, b or None, None) for n, (a, b) in enumerate(rows, 1)]
    assert sorted(parse_uploads(uploads_df, layout).collect()) == expected


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "^"])
def test_special_characters_do_not_corrupt_next_record(spark, delimiter):
    rows = [("a\uffffb", "c"), ("", "d"), (f"\0{delimiter}", "")]
    uploads_df = create_uploads_df(
        spark, delimited_text([("x", "y"), *rows], delimiter)
    )
    parsed_df = parse_uploads(
        uploads_df, FileLayout(delimiter, {"x": TEXT, "y": TEXT})
    ).fillna("")
    assert [(record.x, record.y) for record in sorted(parsed_df.collect())] == rows


def test_long_field_is_not_truncated(spark):
    long_field = 'line "one";\n' * 100_000
    uploads_df = create_uploads_df(
        spark, delimited_text([LAYOUT.types, (1, long_field)], ";")
    )
    assert parse_uploads(uploads_df, LAYOUT).collect() == [(0, 1, 1, long_field, None)]


def test_unescaped_quote_does_not_merge_records(spark):
    uploads_df = create_uploads_df(spark, 'id;home.dest\n1;5" nail\n2;7" nail\n')
    parsed_df = parse_uploads(uploads_df, LAYOUT).select("id", "destination")
    assert sorted(parsed_df.collect()) == [(1, '5" nail'), (2, '7" nail')]


def test_malformed_records_are_quarantined(spark, tmp_path):
    uploads_df = create_uploads_df(spark, "id;home.dest\n1;a\nshort\n\nx;\n2;b;\n")
    accepted_df = accepted_records(
        upload_records(uploads_df, LAYOUT).load(str(tmp_path))
    )
    assert sorted(accepted_df.collect()) == [(0, 1, 1, "a"), (0, 3, None, None)]
    rejected_df = rejected_records(read_stored_table(spark, str(tmp_path)))
    assert sorted(rejected_df.collect()) == [(0, 2, "short"), (0, 4, "2;b;")]


def test_large_upload_is_loaded_and_audited_across_tasks(spark, small_limits, tmp_path):
    rows = [(row_id, "two\nlines") for row_id in range(2000)]
    csv_texts = [
        delimited_text([LAYOUT.types, *part], ";") for part in (rows[:5], rows[5:])
    ]
    records = upload_records(create_uploads_df(spark, *csv_texts), LAYOUT)
    stored = (
        records.load(str(tmp_path))
        .select("id", "destination", input_file_name())
        .collect()
    )
    assert sorted(row[:2] for row in stored) == rows
    assert max(Counter(row[2] for row in stored).values()) < len(rows) / 4
    findings_df = records.count_findings(lambda _: spark_partition_id())
    rows_per_task = dict(findings_df.groupBy("finding").sum("records").collect())
    assert (
        sum(rows_per_task.values()) == len(rows)
        and max(rows_per_task.values()) < len(rows) / 4
    )


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if "file" in query.__name__]
)
def test_repartitioning_large_uploads_preserves_results(
    spark, small_limits, odd_tables, query
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, SQL_BY_QUERY[query])


def test_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;fare;name\n1;7.25;x\n")
    assert {dtype for _, dtype in read_delimited(spark, str(tmp_path), ";").dtypes} == {
        "string"
    }
    inferred_df = read_delimited(spark, str(tmp_path), ";", infer_types=True)
    assert inferred_df.dtypes == [("id", "int"), ("fare", "double"), ("name", "string")]


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n"])
def test_invalid_delimiter_raises(delimiter):
    with pytest.raises(ValueError, match="cannot be a delimiter"):
        FileLayout(delimiter, {"id": INT})
