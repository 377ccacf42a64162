"""Encoding numeric and categorical columns as one scaled feature vector per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from fencerow.frames import unpivot_numeric, create_small_dataframe
from fencerow.functions.columns import Number, double_literal, quoted
from fencerow.functions.vectors import constant_vectors, single_entry_vector
from fencerow.operators.categories import CategoryIndex, CategoryIndexer
from fencerow.operators.steps import FittedStep, Step, require_choice

CategoryEncoding = Literal["index", "one_hot"]

FEATURES_COLUMN = "features"


class FeatureStats(NamedTuple):
    """Summary statistics of a feature before scaling. ``stddev`` is 0 for a constant feature."""

    mean: float | None = None
    stddev: float = 0.0
    nonzero_rows: int = 0


@dataclass(eq=False)
class FeatureEncoding(FittedStep):
    """Adds the vector column ``features``: the numeric columns, then the categorical ones.

    With 'index' encoding, a category is encoded as its frequency rank; missing and unseen values
    get the next unused rank. With 'one_hot' encoding, every rank except the last has a 0/1 slot;
    missing and unseen values encode as all zeros. Every slot is divided by its sample standard
    deviation but not centred, which keeps wide vectors sparse. Zero-variance slots become 0; in all
    other slots, a missing numeric value becomes NaN.
    """

    numeric: list[str]
    index: CategoryIndex
    coding: CategoryEncoding
    row_count: int
    spreads: dict[str, FeatureStats]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.spreads = {
            name: FeatureStats(*stats) for name, stats in self.spreads.items()
        }

    def slots(self) -> dict[str, range]:
        """Map each source column to its positions in the vector."""
        slots, start = {}, 0
        for name in [*self.numeric, *self.index.sizes]:
            width = (
                self.index.indicator_count(name)
                if name in self._one_hot_columns()
                else 1
            )
            slots[name] = range(start, start + width)
            start += width
        return slots

    def width(self) -> int:
        """Return the size of the vector."""
        return sum(map(len, self.slots().values()))

    def with_rounded_scales(self) -> FeatureEncoding:
        """Return a copy with the standard deviations rounded to ten significant digits.

        Further digits depend on summation order, and that noise is enough to flip a value that
        lies exactly on a tree's split threshold to the other branch.
        """
        rounded_stats = {
            name: stats._replace(stddev=float(f"{stats.stddev:.9e}"))
            for name, stats in self.spreads.items()
        }
        return replace(self, spreads=rounded_stats)

    def layout(self) -> DataFrame:
        """Return each ``slot``'s ``column_name``, ``category`` and ``FeatureStats`` fields."""
        slots = self.slots()
        layout_df = create_small_dataframe(
            self.index.ranks.sparkSession,
            [
                (slots[c].start, c, None, *self.spreads[c])
                for c in self._single_slot_columns()
            ],
            "slot int, column_name string, category string,"
            " mean double, stddev double, nonzero_rows bigint",
        )
        for name in self._one_hot_columns():
            slot = col("category_index") + slots[name].start
            nonzero_count = col("row_count")
            has_slot = (col("column_name") == name) & (slot < slots[name].stop)
            stats = [
                nonzero_count / self.row_count,
                self._indicator_stddev(nonzero_count),
                nonzero_count,
            ]
            layout_df = layout_df.union(
                self.index.ranks.where(has_slot).select(
                    slot, "column_name", "category", *stats
                )
            )
        return layout_df

    def assemble(self, df: DataFrame, output_col: str, scaled: bool) -> DataFrame:
        """Add the feature vector as ``output_col``, with or without scaling."""
        encoded_df, source_cols = _add_scalar_features(
            df, self.numeric, self.index, self.coding
        )
        scalar_exprs = [
            self._slot_sql(name, source_col, scaled)
            for name, source_col in source_cols.items()
        ]
        one_hot_cols = [
            name for name in self._one_hot_columns() if self.index.indicator_count(name)
        ]
        if one_hot_cols:
            input_cols = [
                f"_part{idx}" for idx in range(len(scalar_exprs) + len(one_hot_cols))
            ]
            encoded_df = encoded_df.withColumns(
                dict(zip(input_cols, map(expr, scalar_exprs)))
            )
            for name, vector_col in zip(one_hot_cols, input_cols[len(scalar_exprs) :]):
                encoded_df = self._with_indicators(encoded_df, name, vector_col, scaled)
            assembler = VectorAssembler(
                inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
            )
            # Drop the assembler's per-slot names, which would bloat every downstream plan and task.
            encoded_df = assembler.transform(encoded_df).withMetadata(
                output_col, _vector_size_metadata(self.width())
            )
        else:
            vector = array_to_vector(expr(f"array({', '.join(scalar_exprs)})"))
            encoded_df = encoded_df.withColumn(output_col, vector)
        return encoded_df.selectExpr(*map(quoted, [*df.columns, output_col]))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.assemble(df, FEATURES_COLUMN, scaled=True)

    def _one_hot_columns(self) -> list[str]:
        return list(self.index.sizes) if self.coding == "one_hot" else []

    def _single_slot_columns(self) -> list[str]:
        return [name for name in self.slots() if name not in self._one_hot_columns()]

    def _slot_sql(self, name: str, source_col: str, scaled: bool) -> str:
        divisor = self.spreads[name].stddev if scaled else 1.0
        if not divisor:
            return "0D"
        return f"coalesce(double({quoted(source_col)}) / {double_literal(divisor)}, double('nan'))"

    def _indicator_stddev(self, nonzero_count: Number) -> Number:
        """Derive a 0/1 slot's standard deviation from its nonzero count, avoiding an extra scan."""
        n = float(self.row_count)
        return (nonzero_count * (n - nonzero_count) / max(n * (n - 1), 1.0)) ** 0.5

    def _with_indicators(
        self, df: DataFrame, name: str, output_col: str, scaled: bool
    ) -> DataFrame:
        """Add a column's one-hot encoding as a sparse vector, built once per category."""

        def indicator_value(nonzero_count: Number) -> Number:
            return (
                1 / self._indicator_stddev(nonzero_count)
                if scaled
                else nonzero_count / nonzero_count
            )

        width = self.index.indicator_count(name)
        if name in self.index.inlined:
            counts = list(self.index.inlined[name].values())[:width]
            vectors = constant_vectors(
                width, [{i: indicator_value(n)} for i, n in enumerate(counts)]
            )
            df = self.index.with_rank(df, name, "_found")
            matched_vector = get(vectors, "_found")
        else:
            rank = col("category_index")
            nonzero_count = col("row_count")
            vector_expr = when(
                rank < width,
                single_entry_vector(width, rank, indicator_value(nonzero_count)),
            )
            df = self.index.look_up(df, name, vector_expr, "_found")
            matched_vector = col("_found")
        vector = coalesce(matched_vector, constant_vectors(width, [{}])[0])
        # VectorAssembler needs the size in metadata, as it cannot infer it from a streaming row.
        return df.select(
            "*", vector.alias(output_col, metadata=_vector_size_metadata(width))
        ).drop("_found")


@dataclass(eq=False)
class FeatureEncoder(Step):
    """Learns category ranks and standard deviations, in one scan each."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    coding: CategoryEncoding = "one_hot"

    def _fit(self, df: DataFrame) -> FeatureEncoding:
        require_choice("coding", self.coding, CategoryEncoding)
        index = CategoryIndexer(self.categorical).fit(df)
        encoded_df, source_cols = _add_scalar_features(
            df, self.numeric, index, self.coding
        )
        names = list(source_cols)
        stats_rows = (
            _compute_feature_stats(encoded_df, list(source_cols.values())).collect()
            if names
            else []
        )
        feature_stats = dict.fromkeys(names, FeatureStats())
        feature_stats |= {names[idx]: stats for idx, _, stats in stats_rows}
        row_count = stats_rows[0].row_count if stats_rows else df.count()
        return FeatureEncoding(
            list(self.numeric), index, self.coding, row_count, feature_stats
        )


def _vector_size_metadata(width: int) -> dict[str, dict[str, int]]:
    return {"ml_attr": {"num_attrs": width}}


def _add_scalar_features(
    df: DataFrame,
    numeric: Sequence[str],
    index: CategoryIndex,
    coding: CategoryEncoding,
) -> tuple[DataFrame, dict[str, str]]:
    """Add any index-encoded columns, and map each scalar feature to the column that holds it."""
    source_cols = {name: name for name in numeric}
    if coding == "index":
        for idx, (name, size) in enumerate(index.sizes.items()):
            source_cols[name] = rank_col = f"_rank{idx}"
            filled_rank = coalesce(rank_col, lit(size))
            df = index.with_rank(df, name, rank_col).withColumn(rank_col, filled_rank)
    return df, source_cols


def _compute_feature_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Rounding error can give a constant column a tiny stddev, which would blow up scaled values.
    stddev_sql = "if(min(_value) < max(_value), stddev_samp(_value), 0D)"
    return (
        unpivot_numeric(df, columns)
        .groupBy("_position")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"struct(avg(_value), {stddev_sql}, count_if(_value != 0)) AS spread"),
        )
    )
