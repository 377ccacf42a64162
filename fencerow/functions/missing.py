"""Missing-value helpers. Throughout the library, null and NaN are missing; '' is not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType

from fencerow.functions.columns import concat_matching_names, quoted, resolve_names


def is_floating_column(frame: DataFrame, name: str) -> bool:
    """Return whether the column is a float or a double."""
    [name] = resolve_names(frame, [name])
    return isinstance(frame.schema[name].dataType, (FloatType, DoubleType))


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), null)"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return expr(number_sql(name))


def nan_to_null(frame: DataFrame, name: str) -> Column:
    """Replace NaN with null, leaving non-floating-point columns unchanged."""
    return expr(_nan_to_null_sql(frame, name))


def any_missing(frame: DataFrame, names: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the given columns is null or NaN."""
    predicates = [f"{quoted(name)} IS NULL" for name in resolve_names(frame, names)]
    predicates += [
        f"isnan({quoted(name)})" for name in names if is_floating_column(frame, name)
    ]
    return expr(" OR ".join(predicates) or "false")


def missing_count(frame: DataFrame, names: Sequence[str]) -> Column:
    """Count the missing values in each row across the given columns."""
    return expr(
        " + ".join(f"int({_nan_to_null_sql(frame, name)} IS NULL)" for name in names)
        or "0"
    )


def missing_column_names(frame: DataFrame, names: Sequence[str]) -> Column:
    """Return the comma-separated names of each row's null or NaN columns, in the given order."""
    return concat_matching_names({name: any_missing(frame, [name]) for name in names})


def _nan_to_null_sql(frame: DataFrame, name: str) -> str:
    return (
        f"nanvl({quoted(name)}, null)"
        if is_floating_column(frame, name)
        else quoted(name)
    )
