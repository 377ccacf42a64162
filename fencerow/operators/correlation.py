"""Pairwise Pearson and exact Spearman correlations of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, expr, lit

from fencerow.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    unpivot_numeric,
    create_small_dataframe,
)
from fencerow.functions.missing import number
from fencerow.operators.missing import drop_missing
from fencerow.operators.running import running_totals
from fencerow.sources.store import materialize_temp_table

_SCHEMA = "column_a string, column_b string, row_count bigint, pearson double, spearman double"
_SUMMARY_AGGREGATES = (
    "count(*) AS distinct_values",
    "sum(rows) AS row_count",
    "sum(_value * rows) / sum(rows) AS mean",
    "max(_value) - min(_value) AS span",
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``pearson`` and ``spearman`` correlation of each column pair, over complete rows.

    Tied values get their average rank. Both coefficients are null if either column is constant.
    One scan ranks the distinct values of all columns, and a second sums the cross products.
    """
    value_cols = [number(name).alias(f"value{idx}") for idx, name in enumerate(columns)]
    complete_df = drop_missing(df, columns).select(*value_cols)
    ranks_df = _centred_ranks(complete_df)
    stats = ranks_df.groupBy("_position").agg(*map(expr, _SUMMARY_AGGREGATES)).collect()
    row_count = stats[0].row_count if stats else 0
    products = (
        _sum_products(_centre_values(complete_df, ranks_df, stats), len(columns))
        if stats
        else {}
    )

    def compute_corr(kind: str, a: int, b: int) -> float | None:
        scale = (
            math.sqrt(products[a][kind][a] * products[b][kind][b]) if products else 0
        )
        return max(-1.0, min(1.0, products[a][kind][b] / scale)) if scale > 0 else None

    pairs = [
        (
            columns[a],
            columns[b],
            row_count,
            compute_corr("value", a, b),
            compute_corr("rank", a, b),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(df.sparkSession, pairs, _SCHEMA)


def _centred_ranks(df: DataFrame) -> DataFrame:
    """Return each column's distinct values with their ``rows`` count and zero-centred ``rank``."""
    unpivoted_df = unpivot_numeric(df, df.columns)
    counts_df = unpivoted_df.groupBy("_position", "_value").agg(
        count("*").alias("rows")
    )
    ranked_df = running_totals(
        counts_df, ["_value"], {"rows": "rows"}, by=["_position"]
    )
    rank_sql = "rows_through - (rows + rows_total) / 2 AS rank"
    return materialize_temp_table(ranked_df.selectExpr(*counts_df.columns, rank_sql))


def _centre_values(
    df: DataFrame, ranks_df: DataFrame, stats: Sequence[Row]
) -> DataFrame:
    """Join each value's rank, then centre and scale the values to limit cancellation error."""
    centred_cols = {}
    for idx, distinct_count, _, mean, span in stats:
        value_col = f"value{idx}"
        lookup_df = ranks_df.where(f"_position = {idx}")
        lookup_df = lookup_df.selectExpr(f"_value AS key{idx}", f"rank AS rank{idx}")
        # The ranks are materialized, so Spark can split skewed partitions if the join shuffles.
        can_broadcast = distinct_count * ROW_BYTES * len(stats) <= BROADCAST_BYTES
        df = df.join(
            broadcast(lookup_df) if can_broadcast else lookup_df,
            expr(f"{value_col} = key{idx}"),
            "left",
        )
        centred_cols[value_col] = (col(value_col) - mean) / span if span else lit(0.0)
    return df.withColumns(centred_cols)


def _sum_products(df: DataFrame, num_cols: int) -> dict[int, Row]:
    """Map each column index to its cross-product sums with all columns, by value and by rank."""
    structs = [
        f"struct({i} AS at, value{i} AS value, rank{i} AS rank)"
        for i in range(num_cols)
    ]
    sum_exprs = [
        expr(
            f"array({', '.join(f'sum({kind} * {kind}{i})' for i in range(num_cols))}) AS {kind}"
        )
        for kind in ("value", "rank")
    ]
    sums_df = (
        df.selectExpr("*", f"inline(array({', '.join(structs)}))")
        .groupBy("at")
        .agg(*sum_exprs)
    )
    return {row.at: row for row in sums_df.collect()}
