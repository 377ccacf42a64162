"""Running totals over groups of any size.

A window function processes each group in a single task. This module range-partitions rows by sort
key instead, sums each range in its own task, and propagates only one subtotal per range and group.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
)

from fencerow.frames import BROADCAST_BYTES, ROW_BYTES, checkpoint_frame
from fencerow.functions.columns import array_literal, column, quoted
from fencerow.session import shuffle_partitions

# The relative variation in range size is roughly 1 / sqrt(SAMPLES_PER_RANGE).
SAMPLES_PER_RANGE = 100


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_through`` and ``<name>_total`` columns for each entry in ``amounts``.

    ``<name>_through`` is the group's cumulative sum in ascending ``order_by`` order, including the
    current row; ``<name>_total`` is the group total. ``order_by`` must be unique within each group,
    and amounts must not be null. Nulls in ``by`` are treated as regular grouping values.
    """
    group_key = struct(*map(column, by))
    sort_key = struct(group_key.alias("group"), struct(*order_by).alias("order"))
    ranged_df, n_ranges = _assign_range_ids(
        checkpoint_frame(df).withColumns({"_group": group_key, "_key": sort_key})
    )

    subtotals_df = ranged_df.groupBy("_group", "_range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy("_range")
    offsets_df = subtotals_df.select(
        "_group",
        "_range",
        *[
            (F.sum(c).over(cumulative_window) - col(c)).alias(f"_{c}_before")
            for c in amounts
        ],
        *[F.sum(c).over(group_window).alias(f"{c}_total") for c in amounts],
    )
    estimated_bytes = n_ranges * ROW_BYTES
    if by:
        offsets_df = checkpoint_frame(offsets_df)
        row_bytes = octet_length(to_json("_group")) + ROW_BYTES
        [estimated_bytes] = offsets_df.agg(F.sum(row_bytes)).first()
    if (estimated_bytes or 0) <= BROADCAST_BYTES:
        offsets_df = broadcast(offsets_df)

    local_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        f"_{name}_within": F.sum(amounts[name]).over(local_window) for name in amounts
    }
    local_sums_df = (
        ranged_df.drop("_key")
        .repartitionById(n_ranges, "_range")
        .withColumns(local_sums)
    )
    # Every row has a match, but an outer join is needed to stop Spark broadcasting the left side.
    return local_sums_df.join(offsets_df, ["_group", "_range"], "left").selectExpr(
        *map(quoted, df.columns),
        *[f"_{name}_before + _{name}_within AS {name}_through" for name in amounts],
        *[f"{name}_total" for name in amounts],
    )


def _assign_range_ids(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign a ``_range`` ID to each ``_key`` by binary search over sampled range boundaries."""
    n_partitions = shuffle_partitions(keyed_df.sparkSession)
    sample_fraction = min(
        1.0, SAMPLES_PER_RANGE * n_partitions / max(keyed_df.count(), 1)
    )
    # A range's exclusive upper bound is the first key of the next range; the last is unbounded.
    bounds_sql = (
        "transform(sequence(1, n), i -> get(keys, int(bigint(i) * size(keys) DIV n)))"
    )
    n_ranges, bounds = (
        keyed_df.sample(sample_fraction, seed=0)
        .agg(sort_array(collect_list("_key")).alias("keys"))
        .selectExpr(
            "keys",
            f"least(int(size(keys) / {SAMPLES_PER_RANGE}) + 1, {n_partitions}) AS n",
        )
        .selectExpr("n", f"to_json(array_compact({bounds_sql}))")
        .first()
    )
    bounds = json.loads(bounds)
    key_type = keyed_df.schema["_key"].dataType
    ranged_df = keyed_df.withColumn("_range", lit(0))
    node = col("_range")
    # Each iteration embeds one level of the search tree, so each bound appears once in the plan.
    for power in reversed(range(len(bounds).bit_length())):
        level_bounds = array_literal(bounds[2**power - 1 :: 2 ** (power + 1)], key_type)
        goes_right = when(get(level_bounds, node) <= col("_key"), 1).otherwise(0)
        ranged_df = ranged_df.withColumn("_range", 2 * node + goes_right)
    return ranged_df, n_ranges
