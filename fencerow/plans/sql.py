"""Helpers for building DuckDB reference SQL for queries with exact results.

Each package defines its reference SQL in a ``sql`` module next to its queries. The SQL implements
the definitions directly and shares no logic with the Spark code; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import DataType, IntegralType, StringType

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Render the query ``template`` once per name and combine the queries with UNION ALL."""
    return expand_template(f"({template})", names, " UNION ALL ")


def known(column: str) -> str:
    """Return SQL that casts a numeric column to double and converts NaN to null."""
    return f"if(isnan({column}), NULL, {column}::DOUBLE)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def bucket(key: str, seed: int) -> str:
    """Return SQL for the hash bucket (0-99) used in a key-based split."""
    return f"(('0x' || left(md5('{seed}:' || {key}), 8))::BIGINT % 100)::INT"


def side(key: str, seed: int) -> str:
    """Return SQL that assigns 'train' or 'test' in an 80/20 key-based split."""
    return f"if({bucket(key, seed)} < 80, 'train', 'test')"


def strict_cast(text: str, data_type: DataType) -> str:
    """Return SQL that casts text to ``data_type``; malformed or non-finite numbers become null."""
    if isinstance(data_type, StringType):
        return text
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    value = f"try_cast(trim({text}) AS {data_type.simpleString()})"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def unpivot_values(table: str, columns: Iterable[str]) -> str:
    """Return SQL that unpivots numeric columns into (column_name, value) rows.

    Adds a null row per column so that every column appears even if the table is empty.
    """
    select_template = f"SELECT '@' AS column_name, {known('@')} AS value FROM {table}"
    return union(f"{select_template} UNION ALL SELECT '@', NULL", columns)


def category_ranks(table: str, columns: Iterable[str]) -> str:
    """Return SQL for the row count and frequency rank of each category in each column."""
    return union(
        f"""SELECT '@' AS column_name, @ AS category, count(*) AS row_count,
                   (row_number() OVER (ORDER BY count(*) DESC, @) - 1)::INT AS category_index
            FROM {table} WHERE @ IS NOT NULL GROUP BY @""",
        columns,
    )


def rank_of(column: str) -> str:
    """Return SQL that looks up a value's rank in a ``category_ranks`` table named ``ranks``."""
    return f"(SELECT category_index FROM ranks WHERE column_name = '{column}' AND category = {column})"


def fences(value: str, quantile_fn: str = "quantile_disc") -> str:
    """Return SQL aggregates for the 1.5 * IQR bounds ``lower_fence`` and ``upper_fence``."""
    q1 = f"{quantile_fn}({value}, 0.25)"
    q3 = f"{quantile_fn}({value}, 0.75)"
    margin = f"1.5 * ({q3} - {q1})"
    return f"{q1} - {margin} AS lower_fence, {q3} + {margin} AS upper_fence"


def sequential_fences(table: str, columns: Sequence[str]) -> str:
    """Return CTEs that filter IQR outliers one column at a time.

    ``fence_<column>`` holds each column's bounds and ``kept`` holds the remaining rows.
    """
    ctes = []
    for column in columns:
        ctes.append(f"""
            fence_{column} AS (SELECT {fences(known(column))} FROM {table}),
            after_{column} AS MATERIALIZED (
                SELECT t.* FROM {table} t, fence_{column}
                WHERE lower_fence IS NULL OR {known(column)} BETWEEN lower_fence AND upper_fence
            )""")
        table = f"after_{column}"
    return f"{', '.join(ctes)}, kept AS (FROM {table})"


def box_plot_statistics_sql(values_sql: str, key: str) -> str:
    """Return SQL for the box plot statistics of the ``value`` column, grouped by ``key``."""
    inlier_filter = "FILTER (WHERE value BETWEEN lower_fence AND upper_fence)"
    return f"""
        WITH v AS ({values_sql}),
        f AS (SELECT {key}, {fences("value", "quantile_cont")} FROM v GROUP BY {key})
        SELECT v.{key}, count(value) AS value_count, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               min(value) {inlier_filter} AS whisker_low, max(value) {inlier_filter} AS whisker_high,
               {count_if("value < lower_fence")} AS low_outliers,
               {count_if("value > upper_fence")} AS high_outliers
        FROM v JOIN f ON v.{key} IS NOT DISTINCT FROM f.{key} GROUP BY v.{key}
    """


def box_plot_outliers_sql(values_sql: str) -> str:
    """Return SQL for distinct outliers in ``unpivot_values`` output, with direction and count."""
    return f"""
        WITH v AS ({values_sql})
        SELECT column_name, value AS flier_value,
               if(value < lower_fence, 'low', 'high') AS direction, count(*) AS row_count
        FROM v JOIN (SELECT column_name, {fences("value", "quantile_cont")} FROM v GROUP BY ALL)
            USING (column_name)
        WHERE value NOT BETWEEN lower_fence AND upper_fence GROUP BY ALL
    """


def one_hot_slots(
    fit_table: str,
    transform_table: str,
    key: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> str:
    """Return CTEs that fit one-hot encoding and scaling, and apply them to ``transform_table``.

    ``layout`` has one row per vector slot, and ``cells`` has one row per input row and slot.
    """
    input_cols = [*numeric, *categorical]
    raw_value = f"""CASE column_name
        {expand_template("WHEN '@' THEN @::DOUBLE", numeric, " ")}
        {expand_template("WHEN '@' THEN (@ IS NOT DISTINCT FROM category)::DOUBLE", categorical, " ")} END"""
    return f"""
        ranks AS ({category_ranks(fit_table, categorical)}),
        slots AS (
            SELECT (row_number() OVER (
                       ORDER BY list_position({input_cols}, column_name), category_index
                   ) - 1)::INT AS slot, column_name, category
            FROM (
                (FROM ranks QUALIFY category_index < max(category_index) OVER (
                    PARTITION BY column_name))
                UNION ALL BY NAME SELECT unnest({list(numeric)}) AS column_name
            )
        ),
        learned AS (SELECT slot, {raw_value} AS raw_value FROM {fit_table}, slots),
        layout AS (
            SELECT slot, column_name, category, {count_if("raw_value != 0")} AS nonzero_rows,
                   if(min(raw_value) < max(raw_value), stddev_samp(raw_value), 0) AS stddev
            FROM slots LEFT JOIN learned USING (slot) GROUP BY ALL
        ),
        cells AS (
            SELECT {key}, slot, concat_ws('=', column_name, category) AS feature,
                   {raw_value} AS raw_value, if(stddev > 0, raw_value / stddev, 0) AS scaled_value
            FROM {transform_table}, layout
        )"""
