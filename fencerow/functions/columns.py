"""Helpers for safely referencing columns whose names contain dots, spaces or mixed case."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType, NumericType

# For formulas that accept either a scalar or a Column.
Number = TypeVar("Number", float, Column)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that ``home.dest`` is not parsed as a nested field."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column called ``name``."""
    return col(quoted(name))


def double_literal(value: float | None) -> str:
    """Return a SQL expression for an exact double value, including infinities and null."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable[object], element_type: DataType | str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    is_ddl = isinstance(element_type, str)
    array_type = f"array<{element_type}>" if is_ddl else ArrayType(element_type)
    return from_json(lit(json.dumps(list(values))), array_type)


def resolve_names(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve ``names`` case-insensitively to the column names in ``frame``."""
    columns = frame.columns
    canonical_names = {name.lower(): name for name in columns}
    names = list(names)
    if unknown := [name for name in names if name.lower() not in canonical_names]:
        raise ValueError(f"no column {', '.join(unknown)} among {', '.join(columns)}")
    return [
        name if name in columns else canonical_names[name.lower()] for name in names
    ]


def numeric_columns(frame: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting those in ``exclude``."""
    excluded = {name.lower() for name in exclude}
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType)
        and field.name.lower() not in excluded
    ]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true for a row, or '' if none is."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
