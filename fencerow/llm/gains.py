"""Look up each row's keys in an arbitrarily large gain table and sum the gains per row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from fencerow.frames import union_all
from fencerow.llm.batches import (
    Batches,
    get_text_buffers,
    pack_lists,
    sort_into_shards,
    unpack_values,
)
from fencerow.llm.tables import by_shard, min_shard_count
from fencerow.sources.store import materialize_temp_table

KEYS_PER_SHARD = 2_000_000
# Lookups run in at most this many slices, so only one slice's shuffle data needs to be on disk.
MAX_SLICES = 4
# Each slice costs a scan and two shuffles, so add only one per this many full shards.
SHARDS_PER_SLICE = 16


def sum_gains(
    rows: DataFrame, gains: DataFrame, per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Return ``row_no`` and the total ``gain`` of its ``keys``, which are packed 64-bit hashes.

    ``gains`` has one ``gain`` per distinct ``key``. Every occurrence of a key counts, and rows with
    no matching key are dropped. Keys and sums are shuffled as packed arrays per shard rather than
    as individual rows. Both inputs are scanned once per slice, so they should be materialized.
    """
    n_lookups = rows.selectExpr("nvl(sum(length(keys)), 0) div 8").first()[0]
    total_keys = n_lookups + gains.count()
    n_slices = min(MAX_SLICES, 1 + total_keys // (per_shard * SHARDS_PER_SLICE))
    n_shards = min_shard_count(rows.sparkSession, total_keys // n_slices, per_shard)
    slice_sums = [
        materialize_temp_table(_sum_slice_gains(rows, gains, i, n_slices, n_shards))
        for i in range(n_slices)
    ]
    return union_all(slice_sums).groupBy("row_no").agg(F.sum("gain").alias("gain"))


def _sum_slice_gains(
    rows: DataFrame, gains: DataFrame, slice_id: int, n_slices: int, n_shards: int
) -> DataFrame:
    """Sum gains per row for the keys where ``key % n_slices == slice_id``."""

    def pack_by_shard(hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        order, bounds, shard_ids = sort_into_shards((hashes >> 32) % n_shards)
        packed = {
            name: pack_lists(bounds, values[order]) for name, values in columns.items()
        }
        return pa.record_batch({"shard": shard_ids, **packed})

    def partition_keys(batches: Batches) -> Batches:
        for batch in batches:
            bounds, data = get_text_buffers(batch["keys"])
            keys = data.view(np.int64)
            slice_indices = np.flatnonzero(keys % n_slices == slice_id)
            keys_per_row = np.diff(
                np.searchsorted(slice_indices, bounds // keys.itemsize)
            )
            row_nos = np.repeat(batch["row_no"].to_numpy(), keys_per_row)
            yield pack_by_shard(
                keys[slice_indices], keys=keys[slice_indices], row_nos=row_nos
            )

    def partition_gains(batches: Batches) -> Batches:
        for batch in batches:
            keys = batch["key"].to_numpy()
            yield pack_by_shard(keys, keys=keys, gains=batch["gain"].to_numpy())

    def look_up_gains(key_shard: pa.Table, gain_shard: pa.Table) -> pa.Table:
        index = pd.Index(unpack_values(gain_shard["keys"], np.int64))
        positions = index.get_indexer(unpack_values(key_shard["keys"], np.int64))
        matched = np.flatnonzero(positions >= 0)
        row_nos, sums = _sum_gains_by_row(
            unpack_values(key_shard["row_nos"], np.int64)[matched],
            unpack_values(gain_shard["gains"], np.float64)[positions[matched]],
        )
        return pa.table(
            pack_by_shard(pd.util.hash_array(row_nos), row_nos=row_nos, gains=sums)
        )

    def merge_partial_sums(shard: pa.Table) -> pa.Table:
        unpacked = unpack_values(shard["row_nos"], np.int64), unpack_values(
            shard["gains"], np.float64
        )
        return pa.table(list(_sum_gains_by_row(*unpacked)), names=["row_no", "gain"])

    slice_keys = rows.mapInArrow(
        partition_keys, "shard int, keys binary, row_nos binary"
    )
    slice_gains = gains.where(pmod("key", n_slices) == slice_id)
    slice_gains = slice_gains.mapInArrow(
        partition_gains, "shard int, keys binary, gains binary"
    )
    cogrouped = by_shard(slice_keys).cogroup(by_shard(slice_gains))
    partial_sums = cogrouped.applyInArrow(
        look_up_gains, "shard int, row_nos binary, gains binary"
    )
    return by_shard(partial_sums).applyInArrow(
        merge_partial_sums, "row_no long, gain double"
    )


def _sum_gains_by_row(
    row_nos: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_row_nos = pd.factorize(row_nos)
    return unique_row_nos, np.bincount(codes, gains).astype(np.float64)
