"""Expressions for parsing delimited text stored in a column, one whole file per value.

Quotes inside quoted fields are escaped by doubling; backslashes are literal. ``from_csv`` is not
used because it drops quoted NULs and leaks any text after a U+FFFF into the next row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "﻿"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_records(text: Column, delimiter: str) -> Column:
    """Split a file into an array of its header and records, dropping line endings and empty lines.

    Records end at an unquoted LF or CRLF. An opening quote is only recognised at the start of a
    field, so a stray quote, as in ``5" nail``, does not consume subsequent records.
    """
    return regexp_extract_all(_strip_bom(text), _record_pattern(delimiter), 0)


def header_fields(text: Column, delimiter: str) -> Column:
    """Return a file's lowercased header fields, or null if the file has no records."""
    header = regexp_substr(_strip_bom(text), _record_pattern(delimiter))
    return transform(split_fields(header, delimiter), lambda name: lower(name))


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into an array of untrimmed strings; empty fields, quoted or not, are null.

    A trailing delimiter adds an empty field.
    """
    sep = re.escape(delimiter)
    pattern = f'"?((?<="){_QUOTED_CONTENT_PATTERN}(?="{sep})|(?<!")[^{sep}]*+)"?{sep}'
    extracted_fields = regexp_extract_all(
        concat(record, lit(delimiter)), lit(pattern), 1
    )
    return transform(
        when(record.contains('"'), extracted_fields).otherwise(split(record, sep)),
        lambda field: when(field != "", replace(field, lit('""'), lit('"'))),
    )


def _record_pattern(delimiter: str) -> Column:
    field_start = f"(?<![^{re.escape(delimiter)}\\n])"
    return lit(
        f'(?:[^"\\r\\n]++|{field_start}"{_QUOTED_CONTENT_PATTERN}"|"|\\r(?!\\n))++'
    )


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
