"""Helpers for running DuckDB SQL over the input tables and comparing results in any row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fencerow.sources.tables import TABLE_TYPES


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL over the tables in ``data_dir``; keyword arguments add or override tables by name."""
    with duckdb.connect() as conn:
        for name in TABLE_TYPES.keys() - tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark configs temporarily. They are unset on exit, so use only keys left at default."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    reprs = [
        repr(value) if not hasattr(value, "tzinfo") else str(value) for value in row
    ]
    float_keys = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        text for text, value in zip(reprs, row) if not isinstance(value, float)
    ], float_keys


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
