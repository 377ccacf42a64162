"""Exact column quantiles by iterative histogram refinement, without sorting or shuffling rows.

Each scan builds a fixed-size histogram per column to locate the bin containing each target rank.
If that bin has more than one distinct value, the next scan subdivides only that bin. Every scan is
a partial aggregation with bounded output size, regardless of the number of rows or ties. Columns of
small integers need one scan; most others need two or three.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fencerow.functions.columns import double_literal
from fencerow.functions.missing import number_sql

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")

_BINS = 16_384

# The value range is unknown on the first scan, so positive and negative values each map to _BINS
# bins, narrowest near zero. Every integer up to about 1,900 gets its own bin, as does each infinity.
_INITIAL_BIN_SQL = f"""
    floor(signum(value) * if(
        abs(value) = double('inf'), {_BINS + 1}, {_BINS} * (1 - 32 / (sqrt(abs(value)) + 32))
    ))
"""


class Quantiles(NamedTuple):
    """A column's non-missing count and one quantile per probability (None if the count is 0)."""

    value_count: int
    values: list[float | None]


class _Bin(NamedTuple):
    """A histogram bin of ``rows`` values in [``low``, ``high``]; ``below`` counts smaller values."""

    column: str
    below: int = 0
    low: float = -math.inf
    high: float = math.inf
    rows: int = 0


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    *,
    relative_error: float = 0.0,
    interpolate: bool = False,
) -> dict[str, Quantiles]:
    """Return the quantiles of each column, ignoring missing values.

    The p-quantile of n values is the ceil(p*n)-th smallest. With ``interpolate`` it is linearly
    interpolated at position 1+p*(n-1) instead, as in box plots. A nonzero ``relative_error`` saves
    scans by accepting any observed value within ``relative_error * n`` of the target rank.
    ``df`` is scanned several times, so it must be deterministic and should be cheap to read.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"probabilities must lie between 0 and 1, not {probabilities}")
    order_stats = _find_values_at_ranks(
        df, columns, probabilities, relative_error, interpolate
    )
    return {
        name: _quantiles_from_ranks(*stats, probabilities, interpolate)
        for name, stats in order_stats.items()
    }


def compute_discrete_and_interpolated_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> list[dict[str, Quantiles]]:
    """Return the exact discrete and interpolated quartiles, computed from the same scans.

    A discrete quartile is always one of the two values used for interpolation.
    """
    order_stats = _find_values_at_ranks(
        df, columns, QUARTILES, relative_error=0.0, interpolate=True
    )
    return [
        {
            name: _quantiles_from_ranks(*stats, QUARTILES, interpolate)
            for name, stats in order_stats.items()
        }
        for interpolate in (False, True)
    ]


def _find_values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float,
    interpolate: bool,
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return each column's non-missing count and its values at the required ranks."""
    if not columns:
        return {}

    counts: dict[str, int] = {}
    target_bins: dict[tuple[str, int], _Bin] = {}
    for name, bins in zip(columns, _build_initial_bins(df, columns)):
        counts[name] = count = sum(bin_.rows for bin_ in bins)
        for position in [
            _position(p, count, interpolate) for p in probabilities if count
        ]:
            for rank in (math.floor(position), math.ceil(position)):
                target_bins[name, rank] = _find_bin_for_rank(bins, rank)

    def needs_split(bin_: _Bin) -> bool:
        return bin_.low < bin_.high and bin_.rows > relative_error * counts[bin_.column]

    while bins_to_split := sorted(set(filter(needs_split, target_bins.values()))):
        child_bins = dict(zip(bins_to_split, _split_bins(df, bins_to_split)))
        for (name, rank), target_bin in target_bins.items():
            target_bins[name, rank] = _find_bin_for_rank(
                child_bins.get(target_bin, [target_bin]), rank
            )

    values: dict[str, dict[int, float]] = {name: {} for name in columns}
    for (name, rank), target_bin in target_bins.items():
        values[name][rank] = target_bin.low
    return {name: (counts[name], values[name]) for name in columns}


def _quantiles_from_ranks(
    count: int,
    values_by_rank: dict[int, float],
    probabilities: Sequence[float],
    interpolate: bool,
) -> Quantiles:
    def compute_quantile(probability: float) -> float:
        position = _position(probability, count, interpolate)
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return (
            lower if lower == upper else lower + float(position % 1) * (upper - lower)
        )

    return Quantiles(
        count, [compute_quantile(p) if count else None for p in probabilities]
    )


def _position(probability: float, count: int, interpolate: bool) -> Fraction:
    """Return a quantile's 1-based position among ``count`` sorted values, in exact arithmetic."""
    p = Fraction(str(probability))
    return (
        1 + p * (count - 1) if interpolate else Fraction(max(1, math.ceil(p * count)))
    )


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    for candidate in bins:
        if rank <= candidate.below + candidate.rows:
            return candidate
    raise RuntimeError(
        "the input changed between two scans; store or checkpoint it first"
    )


def _build_initial_bins(df: DataFrame, columns: Sequence[str]) -> list[list[_Bin]]:
    root_bins = [_Bin(name) for name in columns]
    return _compute_histograms(
        df, root_bins, [number_sql(name) for name in columns], _INITIAL_BIN_SQL
    )


def _split_bins(df: DataFrame, parent_bins: Sequence[_Bin]) -> list[list[_Bin]]:
    value_exprs = [number_sql(parent.column) for parent in parent_bins]
    lows = [double_literal(parent.low) for parent in parent_bins]
    highs = [double_literal(parent.high) for parent in parent_bins]
    predicates = [
        f"{v} >= {low} AND {v} <= {high}"
        for v, low, high in zip(value_exprs, lows, highs)
    ]
    low = f"array({', '.join(lows)})[whole]"
    high = f"array({', '.join(highs)})[whole]"
    return _compute_histograms(
        df.where(" OR ".join(predicates)),
        parent_bins,
        [
            f"if({predicate}, {value}, null)"
            for predicate, value in zip(predicates, value_exprs)
        ],
        f"floor((value - {low}) / ({high} - {low}) * {_BINS})",
    )


def _compute_histograms(
    df: DataFrame, parent_bins: Sequence[_Bin], value_exprs: Sequence[str], bin_sql: str
) -> list[list[_Bin]]:
    """Bucket each parent bin's values by ``bin_sql`` in one scan and return sorted child bins."""
    histogram_df = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (whole, value)")
        .where("value IS NOT NULL")
        .groupBy("whole", expr(f"{bin_sql} AS part"))
        .agg(F.min("value"), F.max("value"), F.count("value"))
    )
    child_bins: list[list[_Bin]] = [[] for _ in parent_bins]
    rank_offsets = [parent.below for parent in parent_bins]
    for index, _, low, high, count in sorted(histogram_df.collect()):
        child_bins[index].append(
            _Bin(parent_bins[index].column, rank_offsets[index], low, high, count)
        )
        rank_offsets[index] += count
    return child_bins
