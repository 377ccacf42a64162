"""Strict casts from strings to numbers and from timestamps to dates.

Spark's built-in cast is lenient: it accepts '1d' and 'Infinity' as floats and, outside ANSI mode,
truncates '89.5' to an integer. These casts behave the same under any session configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    octet_length,
    trim,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, IntegralType

# ASCII digits with optional sign and surrounding spaces; decimals also allow a point and exponent.
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

SECONDS_PER_DAY = 86_400


def parse_number(text: Column, data_type: DataType) -> Column:
    """Cast a string to a numeric type, returning null for NaN, overflow or malformed input."""
    parsed = trim(text).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), parsed)
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < float("inf")), parsed)


def narrowest_type(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``text``.

    Nulls propagate, so the maximum over a column gives the type of its non-null values.
    """
    type_index = INFERRED_TYPES.index
    as_bigint = trim(text).try_cast("bigint")
    integer_type = (
        when(octet_length(text) < len(str(2**31)), type_index("int"))
        .when(as_bigint.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(as_bigint.isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return (
        when(text.rlike(INTEGER_PATTERN), integer_type)
        .when(text.rlike(DECIMAL_PATTERN) | (trim(text) == "NaN"), type_index("double"))
        .when(text.isNotNull(), type_index("string"))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
