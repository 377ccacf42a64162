"""Interquartile range (IQR) fences for outlier detection."""

from __future__ import annotations

from typing import NamedTuple

from fencerow.functions.columns import Number, double_literal, quoted

# Tukey's rule: the fences lie 1.5 * IQR below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def fence_bounds(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the lower and upper fences for Q1 and Q3, given as scalars or columns."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


class Fence(NamedTuple):
    """Outlier bounds for one column. If unset, as for a column with no values, all rows pass."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, column: str, q1: float | None, q3: float | None) -> Fence:
        """Build a ``Fence`` from a column's first and third quartiles."""
        return cls(column) if q1 is None else cls(column, q1, q3, *fence_bounds(q1, q3))

    def inside_sql(self) -> str:
        """Return a SQL predicate that matches values within the fences, inclusive.

        Missing values fail the bounds check. The column is not cast, to allow predicate pushdown.
        """
        if self.lower is None:
            return "true"
        lower = double_literal(self.lower)
        upper = double_literal(self.upper)
        return (
            f"({quoted(self.column)} >= {lower} AND {quoted(self.column)} <= {upper})"
        )
