"""Outlier filtering with interquartile range (IQR) fences, and quantile-based capping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from fencerow.frames import create_small_dataframe
from fencerow.functions.columns import (
    double_literal,
    concat_matching_names,
    quoted,
    resolve_names,
)
from fencerow.functions.fences import Fence
from fencerow.functions.missing import number, number_sql
from fencerow.operators.quantiles import quantiles
from fencerow.operators.steps import FittedStep, Step, require_choice

FenceMode = Literal["sequential", "simultaneous"]

# Limits on the number of columns processed per pass when computing sequential fences.
_MIN_LOOKAHEAD, _MAX_LOOKAHEAD = 2, 16


@dataclass(eq=False)
class IqrFilterModel(FittedStep):
    """Filters out rows that fall outside any of the fitted fences.

    Missing values are treated as outliers unless ``keep_missing`` is set. Because this step drops
    rows, apply it before training and not in a model that must score every row.
    """

    fences: list[Fence]
    keep_missing: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self.fences = [Fence(*fence) for fence in self.fences]

    def of(self, name: str) -> Fence:
        """Return the fence for the given column."""
        return {fence.column: fence for fence in self.fences}[name]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.where(" AND ".join(map(self._passes_sql, self.fences)) or "true")

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``transform`` removes, with their ``first_breach`` as ``breach``."""
        outliers_df = df.where(
            " OR ".join(map(self._breach_sql, self.fences)) or "false"
        )
        return outliers_df.withColumn("breach", self.first_breach())

    def breached_columns(self) -> Column:
        """Return the comma-separated names of columns that breach their fence, or '' if none do."""
        return concat_matching_names(
            {f.column: expr(self._breach_sql(f)) for f in self.fences}
        )

    def first_breach(self) -> Column:
        """Return a struct describing the first fence a row breaches, or null if there is none.

        The struct holds ``column_name``, ``outlier_value``, ``lower_fence`` and ``upper_fence``.
        """

        def build_breach_struct(fence: Fence) -> Column:
            details = struct(
                lit(fence.column).alias("column_name"),
                expr(f"{number_sql(fence.column)} AS outlier_value"),
                expr(f"{double_literal(fence.lower)} AS lower_fence"),
                expr(f"{double_literal(fence.upper)} AS upper_fence"),
            )
            return when(expr(self._breach_sql(fence)), details)

        return coalesce(*map(build_breach_struct, self.fences))

    def attrition(self, df: DataFrame) -> DataFrame:
        """Count the rows before and after applying each fence in order, using a single scan."""
        cases = [
            f"WHEN {self._breach_sql(f)} THEN {step}"
            for step, f in enumerate(self.fences, 1)
        ]
        counts_by_step = dict(
            df.groupBy(expr(f"CASE {' '.join(cases)} END")).count().collect()
        )
        rows_out, steps = sum(counts_by_step.values()), []
        for step, (name, *bounds) in enumerate(self.fences, 1):
            rows_in = rows_out
            rows_out = rows_out - counts_by_step.get(step, 0)
            steps.append((step, name, rows_in, *bounds, rows_out))
        return create_small_dataframe(
            df.sparkSession,
            steps,
            "step int, column_name string, rows_in bigint, q1 double, q3 double,"
            " lower_fence double, upper_fence double, rows_out bigint",
        )

    def _passes_sql(self, fence: Fence) -> str:
        return _passes_sql(fence, self.keep_missing)

    def _breach_sql(self, fence: Fence) -> str:
        return f"{self._passes_sql(fence)} IS NOT TRUE"


@dataclass(eq=False)
class IqrFilter(Step):
    """Fits IQR fences for the given columns.

    In 'sequential' mode each column's quartiles are computed after filtering on the preceding
    columns, so column order matters. In 'simultaneous' mode all quartiles use the unfiltered input.
    When q1 equals q3, only that value is kept, unless ``skip_zero_iqr`` disables the column's fence.
    """

    columns: Sequence[str]
    mode: FenceMode = "sequential"
    relative_error: float = 0.0
    keep_missing: bool = False
    skip_zero_iqr: bool = False

    def _fit(self, df: DataFrame) -> IqrFilterModel:
        require_choice("mode", self.mode, FenceMode)
        selected_df = df.select(*map(quoted, self.columns))
        if self.mode == "simultaneous":
            return IqrFilterModel(
                self._measure(selected_df, self.columns), self.keep_missing
            )
        return IqrFilterModel(self._measure_in_sequence(selected_df), self.keep_missing)

    def _measure(self, df: DataFrame, columns: Sequence[str]) -> list[Fence]:
        quartiles = quantiles(
            df, columns, [0.25, 0.75], relative_error=self.relative_error
        )
        fences = [Fence.around(name, *quartiles[name].values) for name in columns]
        if self.skip_zero_iqr:
            return [Fence(f.column, f.q1, f.q3) if f.q1 == f.q3 else f for f in fences]
        return fences

    def _measure_in_sequence(self, df: DataFrame) -> list[Fence]:
        """Compute the same fences as a column-by-column fit, using lookahead to reduce scans.

        Dropping a few rows barely changes the quartiles, so one pass's fences are good estimates
        for the next. Each pass computes every pending column's fence after applying the estimated
        fences of the pending columns before it. The first pending column depends on no estimate, so
        its fence is final; later fences are final only if all preceding estimates were correct. The
        lookahead halves after a pass whose first estimate was wrong, and doubles otherwise.
        """
        final_fences: list[Fence] = []
        estimates = {name: Fence(name) for name in self.columns}
        lookahead = _MAX_LOOKAHEAD
        while pending_cols := self.columns[
            len(final_fences) : len(final_fences) + lookahead
        ]:
            predicates, masked_exprs = ["true"], []
            for name in pending_cols:
                masked_exprs.append(
                    f"if({' AND '.join(predicates)}, {quoted(name)}, null) AS {quoted(name)}"
                )
                predicates.append(_passes_sql(estimates[name], self.keep_missing))
            filtered_df = IqrFilterModel(final_fences, self.keep_missing).transform(df)
            computed_fences = self._measure(
                filtered_df.selectExpr(*masked_exprs), pending_cols
            )
            is_mispredicted = (
                bool(final_fences) and computed_fences[0] != estimates[pending_cols[0]]
            )
            lookahead = lookahead // 2 if is_mispredicted else lookahead * 2
            lookahead = min(max(lookahead, _MIN_LOOKAHEAD), _MAX_LOOKAHEAD)
            for fence in computed_fences:
                final_fences.append(fence)
                if fence != estimates[fence.column]:
                    break
            estimates.update({fence.column: fence for fence in computed_fences})
        return final_fences


@dataclass(eq=False)
class OutlierCaps(FittedStep):
    """Clips values to their column's upper cap, as doubles. Missing values become null."""

    caps: dict[str, float | None]

    def exceeds(self, name: str) -> Column:
        """Return whether the column's value exceeds its cap; false for missing values."""
        return expr(f"({number_sql(name)} > {double_literal(self.caps[name])}) IS TRUE")

    def _transform(self, df: DataFrame) -> DataFrame:
        capped_cols = [
            when(self.exceeds(c), cap).otherwise(number(c))
            for c, cap in self.caps.items()
        ]
        return df.withColumns(dict(zip(resolve_names(df, self.caps), capped_cols)))


@dataclass(eq=False)
class QuantileCap(Step):
    """Fits an upper cap for each column, equal to its quantile at ``probability``."""

    columns: Sequence[str]
    probability: float = 0.95
    relative_error: float = 0.0

    def _fit(self, df: DataFrame) -> OutlierCaps:
        probabilities = [self.probability]
        column_quantiles = quantiles(
            df, self.columns, probabilities, relative_error=self.relative_error
        )
        return OutlierCaps(
            {name: cap.values[0] for name, cap in column_quantiles.items()}
        )


def _passes_sql(fence: Fence, keep_missing: bool) -> str:
    if keep_missing:
        return f"({number_sql(fence.column)} IS NULL OR {fence.inside_sql()})"
    return fence.inside_sql()
