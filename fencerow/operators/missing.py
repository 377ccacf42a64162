"""Finding, dropping and imputing missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from fencerow.functions.columns import resolve_names
from fencerow.functions.missing import any_missing, nan_to_null, number, number_sql
from fencerow.operators.categories import count_combinations, top_combination
from fencerow.operators.quantiles import quantiles
from fencerow.operators.steps import FittedStep, Step, require_choice
from fencerow.session import run_concurrently

ModeStrategy = Literal["joint", "marginal"]


def filter_missing(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a missing value in any of the given columns."""
    return frame.where(any_missing(frame, columns))


def drop_missing(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a missing value in any of the given columns."""
    return frame.where(~any_missing(frame, columns))


@dataclass(eq=False)
class ImputerModel(FittedStep):
    """Replaces missing values with fixed fill values; a fill value of None leaves them null.

    Columns in ``numbers`` are always cast to double. Those in ``constants`` keep their type unless
    the constant needs a wider one, so a fraction is never truncated to fit an integer column.
    """

    numbers: dict[str, float | None] = field(default_factory=dict)
    constants: dict[str, str | int | float | None] = field(default_factory=dict)

    def __or__(self, other: ImputerModel) -> ImputerModel:
        return ImputerModel(
            self.numbers | other.numbers, self.constants | other.constants
        )

    def without(self, name: str) -> ImputerModel:
        """Return a copy that does not impute the given column, such as the label."""
        return ImputerModel(
            {key: value for key, value in self.numbers.items() if key != name},
            {key: value for key, value in self.constants.items() if key != name},
        )

    def _transform(self, frame: DataFrame) -> DataFrame:
        imputed_cols = {}
        for name, value in zip(
            resolve_names(frame, self.numbers), self.numbers.values()
        ):
            imputed_cols[name] = coalesce(number(name), lit(value))
        for name, value in zip(
            resolve_names(frame, self.constants), self.constants.values()
        ):
            imputed_cols[name] = coalesce(nan_to_null(frame, name), lit(value))
        return frame.withColumns(imputed_cols)


@dataclass(eq=False)
class MeanImputer(Step):
    """Learns the unrounded mean of each column, in one scan."""

    columns: Sequence[str]

    def _fit(self, frame: DataFrame) -> ImputerModel:
        [means] = frame.selectExpr(
            *[f"avg({number_sql(name)})" for name in self.columns]
        ).collect()
        return ImputerModel(numbers=dict(zip(self.columns, means)))


@dataclass(eq=False)
class MedianImputer(Step):
    """Learns each column's median without interpolation, using the lower one for an even count."""

    columns: Sequence[str]
    relative_error: float = 0.0

    def _fit(self, frame: DataFrame) -> ImputerModel:
        medians = quantiles(
            frame, self.columns, [0.5], relative_error=self.relative_error
        )
        return ImputerModel(
            numbers={name: median.values[0] for name, median in medians.items()}
        )


@dataclass(eq=False)
class ModeImputer(Step):
    """Learns the most frequent values, breaking ties by the smallest value.

    The 'joint' strategy takes all values from the most frequent complete combination of the
    columns. The 'marginal' strategy computes each column's mode independently.
    """

    columns: Sequence[str]
    strategy: ModeStrategy = "joint"

    def _fit(self, frame: DataFrame) -> ImputerModel:
        require_choice("strategy", self.strategy, ModeStrategy)
        groups = (
            [self.columns]
            if self.strategy == "joint"
            else [[name] for name in self.columns]
        )
        modes = run_concurrently(
            frame.sparkSession, *[partial(_mode, frame, g) for g in groups]
        )
        return ImputerModel(
            constants={name: mode[name] for mode in modes for name in mode}
        )


def _mode(frame: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    counts_df = count_combinations(drop_missing(frame, columns), columns)
    return top_combination(counts_df, columns) or dict.fromkeys(columns)
