"""DuckDB SQL for the intake queries."""

from __future__ import annotations

from fencerow.plans.intake.checks import MODELLING_TABLES
from fencerow.plans.sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    count_if,
    strict_cast,
    union,
)
from fencerow.sources.tables import TABLE_TYPES
from fencerow.sources.uploads import UPLOAD_LAYOUTS


def upload_lines(table: str) -> str:
    """Build SQL returning one row per upload line with its fields; the header is line_no 1."""
    delimiter = UPLOAD_LAYOUTS[table].delimiter
    return rf"""
        SELECT file_id, line_no, line, list_transform(
                   regexp_extract_all(line || '{delimiter}',
                                      '((?:"[^"]*")+|[^{delimiter}]*){delimiter}', 1),
                   lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               ) AS fields
        FROM (
            SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT file_id, list_filter(
                           regexp_extract_all(ltrim(csv_text, chr(65279)) || chr(10),
                                              '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                           lambda line: line != ''
                       ) AS lines
                FROM {table}
            )
        )
    """


def _typed_records(table: str) -> str:
    layout = UPLOAD_LAYOUTS[table]
    columns = [
        f"{strict_cast(f'fields[{position}]', data_type)} AS {layout.renames.get(name, name)}"
        for position, (name, data_type) in enumerate(layout.types.items(), 1)
    ]
    return f"""
        SELECT file_id, {", ".join(columns)} FROM ({upload_lines(table)})
        WHERE line_no > 1 AND len(fields) = {len(layout.types)}
    """


def _record_counts(table: str) -> str:
    num_fields = len(UPLOAD_LAYOUTS[table].types)
    return f"""(
        SELECT '{table}' AS table_name, file_id, file_name, count(line) AS record_count,
               {count_if(f"len(fields) = {num_fields}")} AS good_records,
               {count_if(f"len(fields) < {num_fields}")} AS short_records,
               {count_if(f"len(fields) > {num_fields}")} AS long_records,
               {count_if("contains(line, chr(10))")} AS multiline_records
        FROM {table} LEFT JOIN (FROM ({upload_lines(table)}) WHERE line_no > 1) USING (file_id)
        GROUP BY file_id, file_name
    )"""


def _malformed_records(table: str) -> str:
    return f"""(
        SELECT '{table}' AS table_name, file_id, (line_no - 1)::INT AS record_no,
               (len(fields) - {len(UPLOAD_LAYOUTS[table].types)})::INT AS surplus_fields,
               line AS record
        FROM ({upload_lines(table)}) WHERE record_no > 0 AND surplus_fields != 0
    )"""


def _inferred_schema(table: str) -> str:
    num_fields = len(UPLOAD_LAYOUTS[table].types)
    is_integer = f"regexp_full_match(text, '{INTEGER_PATTERN}')"
    return f"""(
        WITH lines AS ({upload_lines(table)}),
        positions AS (SELECT unnest(range(1, {num_fields + 1}))::INT AS field_no),
        texts AS (
            SELECT field_no, fields[field_no] AS text FROM lines, positions
            WHERE line_no > 1 AND len(fields) = {num_fields} AND fields[field_no] IS NOT NULL
        ),
        header AS (
            SELECT field_no, lower(fields[field_no]) AS column_name FROM lines, positions
            WHERE line_no = 1 AND file_id = (SELECT min(file_id) FROM {table})
        )
        SELECT '{table}' AS table_name, field_no, column_name,
               CASE WHEN bool_and({is_integer} AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
                    WHEN bool_and({is_integer} AND try_cast(text AS BIGINT) IS NOT NULL)
                        THEN 'bigint'
                    WHEN bool_and(regexp_full_match(text, '{DECIMAL_PATTERN}| *NaN *'))
                        THEN 'double'
                    ELSE 'string' END AS inferred_type,
               count(text) AS value_count
        FROM positions LEFT JOIN header USING (field_no) LEFT JOIN texts USING (field_no)
        GROUP BY field_no, column_name
    )"""


def _missing_counts(table: str) -> str:
    return union(
        f"""SELECT '{table}' AS table_name, '@' AS column_name, count(*) AS row_count,
                   {count_if("@ IS NULL")} AS null_count,
                   {count_if("typeof(@) != 'VARCHAR' AND @::VARCHAR LIKE '%nan'")} AS nan_count
            FROM {table}""",
        TABLE_TYPES[table],
    )


TYPED_CAMPAIGN_RECORDS = _typed_records("campaign_files")

TYPED_LISTING_RECORDS = _typed_records("listing_files")

TYPED_PASSENGER_RECORDS = _typed_records("passenger_files")

RECORD_COUNTS_PER_FILE = " UNION ALL ".join(map(_record_counts, UPLOAD_LAYOUTS))

MALFORMED_RECORDS = " UNION ALL ".join(map(_malformed_records, UPLOAD_LAYOUTS))

INFERRED_SCHEMAS = " UNION ALL ".join(map(_inferred_schema, UPLOAD_LAYOUTS))

MISSING_COUNTS = " UNION ALL ".join(map(_missing_counts, MODELLING_TABLES))
