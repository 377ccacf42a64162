"""Category counts, frequency ranking and rank lookup.

Strings are compared exactly. Rank 0 is the most frequent value, and ties are broken by code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    nullif,
    octet_length,
    spark_partition_id,
)

from fencerow.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    checkpoint_frame,
    create_small_dataframe,
)
from fencerow.functions.columns import array_literal, column, quoted
from fencerow.functions.missing import nan_to_null
from fencerow.functions.vectors import one_hot_array
from fencerow.operators.running import running_totals
from fencerow.operators.steps import FittedStep, Step
from fencerow.session import shuffle_partitions

# Maximum lookup key size. Shorter values are used as is; all others are hashed with SHA-256.
KEY_BYTES = 64

# Up to this cardinality, categories are inlined in the plan, as an array search beats a hash join.
INLINE_CATEGORIES = 32

# Maximum number of categories, across all columns, to collect and rank in a single job.
COLLECTED_CATEGORIES = 1000

# Bounds on the number of salts used to join a table that is too large to broadcast.
MIN_SALTS, MAX_SALTS = 8, 256

_RANKS_SCHEMA = (
    "column_name string, category string, row_count bigint, category_index int"
)


def count_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each value combination, treating null as a distinct value."""
    return df.groupBy(*map(column, columns)).agg(count("*").alias("row_count"))


def top_combination(
    counts: DataFrame, columns: Sequence[str]
) -> dict[str, object] | None:
    """Return the mode of ``count_combinations``, breaking ties in ascending order, nulls last."""
    order = [desc("row_count"), *[asc_nulls_last(column(name)) for name in columns]]
    top_row = counts.orderBy(*order).first()
    return top_row and dict(zip(columns, top_row))


def mark_top_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count all value combinations and flag the single most frequent one with ``is_top``."""
    counts = checkpoint_frame(count_combinations(df, columns))
    top_values = top_combination(counts, columns) or {}
    is_top = lit(True)
    for name, value in top_values.items():
        is_top &= column(name).eqNullSafe(value)
    return counts.withColumn("is_top", is_top)


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``keep``, ``column_name`` and ``category`` per non-missing value."""
    string_cols = [nan_to_null(df, name).cast("string").alias(name) for name in columns]
    unpivoted_df = df.unpivot(list(keep), string_cols, "column_name", "category")
    return unpivoted_df.where("category IS NOT NULL")


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each ``column_name`` and ``category``, in one scan."""
    return count_combinations(
        unpivot_categories(df, columns), ["column_name", "category"]
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add ``category_index`` to the output of ``count_categories``; scales to any cardinality."""
    ranked_df = running_totals(
        counts, _rank_order(), {"values": lit(1)}, by=["column_name"]
    )
    return ranked_df.selectExpr(
        *counts.columns, "int(values_through - 1) AS category_index"
    )


@dataclass(eq=False)
class CategoryIndex(FittedStep):
    """Fitted frequency ranks for a set of categorical columns.

    ``ranks`` has the schema returned by ``rank_categories``, and ``text_bytes`` is the total size
    of its category strings. ``sizes`` holds each column's cardinality. For low-cardinality columns,
    ``inlined`` maps lookup keys to row counts, in rank order. Transforming adds ``<column>_index``,
    which is null for missing or unseen values.
    """

    ranks: DataFrame
    text_bytes: int
    sizes: dict[str, int]
    inlined: dict[str, dict[str, int]]

    def _transform(self, df: DataFrame) -> DataFrame:
        for name in self.sizes:
            df = self.with_rank(df, name, f"{name}_index")
        return df

    def index_or_next(self, name: str) -> Column:
        """Return ``<name>_index``, mapping missing and unseen values to the next unused rank."""
        return coalesce(column(f"{name}_index"), lit(self.sizes[name]))

    def indicator_count(self, name: str) -> int:
        """Return a column's number of one-hot indicators, with the last category dropped."""
        return max(self.sizes[name] - 1, 0)

    def indicators(self, name: str) -> Column:
        """One-hot encode ``<name>_index`` as an array; the last rank encodes as all zeros."""
        return one_hot_array(column(f"{name}_index"), self.indicator_count(name))

    def with_rank(self, df: DataFrame, name: str, output: str) -> DataFrame:
        """Add a column's frequency rank as ``output``; null for missing or unseen values."""
        if name not in self.inlined:
            return self.look_up(df, name, col("category_index"), output)
        pos = array_position(
            array_literal(self.inlined[name], "string"), _category_key(name)
        )
        return df.withColumn(output, nullif(pos, lit(0)).cast("int") - 1)

    def look_up(
        self, df: DataFrame, name: str, value_expr: Column, output: str
    ) -> DataFrame:
        """Add ``value_expr``, evaluated once per category in ``ranks``; null for unseen values."""
        ranks_df = self.ranks.where(col("column_name") == name)
        lookup_df = ranks_df.select(
            _category_key("category").alias("_key"), value_expr.alias(output)
        )
        keyed_df = df.withColumn("_key", _category_key(name))
        return self.join_per_category(keyed_df, lookup_df, "_key").drop("_key")

    def join_per_category(
        self, df: DataFrame, lookup_df: DataFrame, key: str
    ) -> DataFrame:
        """Left-join a lookup table with one row per category, avoiding join key skew.

        The table is broadcast if it fits. Otherwise the join is salted: the table is replicated
        until each task holds roughly the broadcast limit, and each partition of ``df`` joins one
        replica. This also spreads hot keys that were rare or unseen in training, and it works on
        streaming DataFrames.
        """
        estimated_bytes = self.text_bytes + ROW_BYTES * sum(self.sizes.values())
        if estimated_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), key, "left")
        target_salts = (
            shuffle_partitions(df.sparkSession) * BROADCAST_BYTES // estimated_bytes
        )
        num_salts = min(max(target_salts, MIN_SALTS), MAX_SALTS)
        replicated_df = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
        return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


@dataclass(eq=False)
class CategoryIndexer(Step):
    """Learns the frequency ranks of each column's categories; scales to any cardinality."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> CategoryIndex:
        if not self.columns:
            return CategoryIndex(
                create_small_dataframe(df.sparkSession, [], _RANKS_SCHEMA), 0, {}, {}
            )
        counts = count_categories(df, self.columns)
        return self._fit_few(counts) or self._fit_many(counts)

    def _fit_few(self, counts: DataFrame) -> CategoryIndex | None:
        """Rank categories in one job, or return None if there are too many or any is too long."""
        keyed_df = counts.withColumn("category", _category_key("category"))
        top_rows = keyed_df.orderBy(*_rank_order()).take(COLLECTED_CATEGORIES + 1)
        if len(top_rows) > COLLECTED_CATEGORIES or any(
            len(r.category) == KEY_BYTES for r in top_rows
        ):
            return None
        column_counts = _category_counts_by_column(top_rows, self.columns)
        rows = [
            (name, category, row_count, rank)
            for name, category_counts in column_counts.items()
            for rank, (category, row_count) in enumerate(category_counts.items())
        ]
        sizes = {
            name: len(category_counts)
            for name, category_counts in column_counts.items()
        }
        inlined = {
            name: column_counts[name]
            for name in sizes
            if sizes[name] <= INLINE_CATEGORIES
        }
        ranks_df = create_small_dataframe(counts.sparkSession, rows, _RANKS_SCHEMA)
        return CategoryIndex(
            ranks_df, sum(len(r.category.encode()) for r in top_rows), sizes, inlined
        )

    def _fit_many(self, counts: DataFrame) -> CategoryIndex:
        ranks_df = checkpoint_frame(rank_categories(counts))
        totals_df = ranks_df.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("category"))
        )
        sizes = dict.fromkeys(self.columns, 0)
        text_bytes = 0
        for name, size, size_in_bytes in totals_df.collect():
            sizes[name] = size
            text_bytes += size_in_bytes
        inline_cols = [
            name for name, size in sizes.items() if size <= INLINE_CATEGORIES
        ]
        keys_df = (
            ranks_df.where(col("column_name").isin(inline_cols))
            .orderBy("category_index")
            .select("column_name", _category_key("category"), "row_count")
        )
        return CategoryIndex(
            ranks_df,
            text_bytes,
            sizes,
            _category_counts_by_column(keys_df.collect(), inline_cols),
        )


def _category_counts_by_column(
    ranked_rows: Sequence[Row], columns: Sequence[str]
) -> dict[str, dict[str, int]]:
    row_counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, key, row_count in ranked_rows:
        row_counts[name][key] = row_count
    return row_counts


def _rank_order() -> list[Column]:
    return [-col("row_count"), col("category")]


def _category_key(name: str) -> Column:
    value_sql = f"string({quoted(name)})"
    return expr(
        f"if(octet_length({value_sql}) < {KEY_BYTES}, {value_sql}, sha2({value_sql}, 256))"
    )
