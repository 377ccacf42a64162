"""Selecting the top fraction of rows by score."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fencerow.functions.columns import column, quoted
from fencerow.functions.missing import number
from fencerow.operators.quantiles import quantiles
from fencerow.operators.running import running_totals


def select_top_fraction(
    df: DataFrame, score_col: str, key_col: str, fraction: float
) -> DataFrame:
    """Return the top ceil(fraction*n) of n scored rows, breaking ties by ascending ``key_col``.

    ``key_col`` must be unique. Adds a 1-based ``rank`` and a running ``cumulative_score``. Rows are
    pre-filtered on an approximate quantile that never exceeds the exact cutoff, so only slightly
    more than the requested fraction is sorted.
    """
    exact_fraction = Fraction(str(fraction))
    count, [min_score] = quantiles(
        df, [score_col], [float(1 - exact_fraction)], relative_error=0.01
    )[score_col]
    ranked = running_totals(
        df.where(number(score_col) >= min_score),
        [-number(score_col), column(key_col)],
        {"rows": lit(1), "score": column(score_col)},
    )
    return ranked.where(
        col("rows_through") <= math.ceil(exact_fraction * count)
    ).selectExpr(
        *map(quoted, df.columns),
        "rows_through AS rank",
        "score_through AS cumulative_score",
    )
