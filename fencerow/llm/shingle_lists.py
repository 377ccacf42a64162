"""Compute posting list lengths for all shingles to find each document's shortest lists."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from fencerow.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    pack_lists,
    run_bounds,
    split_batches,
    sort_into_shards,
    unpack_values,
)
from fencerow.llm.divide_skip import shingle_sets
from fencerow.llm.tables import by_shard, shard_count
from fencerow.sources.store import materialize_temp_table

# A shingle in at least this many documents of a batch is a hot key candidate. Posting lists for the
# hottest are never built: their statistics are broadcast, at 24 bytes each. The rest are shuffled.
HOT_BATCH_THRESHOLD = 4
MAX_HOT_SHINGLES = 500_000
POSTINGS_PER_SHARD = 2_000_000

_SHINGLE_STATS_SCHEMA = (
    "sets array<struct<doc_id long, n_shingles long, digest binary>>, "
    "hot array<struct<shingle long, length long, first_id long>>"
)

# A count row has four values: document id, posting list length, first id, and the number of posting
# lists with that length and first id that contain the document.
_COUNT_ROW_WIDTH = 4
_PACKED_COUNTS_SCHEMA = "home int, rows binary"

_PRIME, _MULTIPLIER = 2**31 - 1, 1_103_515_245

Ids = TypeVar("Ids", np.ndarray, Column)


def compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_shingles`` and shingle set ``digest``, plus the hot shingles."""

    def compute_batch_stats(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingles, doc_ids = _postings(batch, sets)
            order, bounds, first_ids = _inverted_lists(shingles, doc_ids)
            list_stats = {
                "shingle": shingles[order[bounds[:-1]]],
                "length": np.diff(bounds),
                "first_id": first_ids,
            }
            doc_stats = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingle_set) for shingle_set in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in sets
                ],
            }
            hot = pa.record_batch(list_stats).filter(
                list_stats["length"] >= HOT_BATCH_THRESHOLD
            )
            yield pa.record_batch(
                {
                    "sets": _to_struct_list(pa.record_batch(doc_stats)),
                    "hot": _to_struct_list(hot),
                }
            )

    batch_stats = texts.mapInArrow(compute_batch_stats, _SHINGLE_STATS_SCHEMA)
    stats = materialize_temp_table(
        batch_stats.selectExpr("inline(arrays_zip(sets, hot))")
    )
    hot = (
        stats.where("hot IS NOT NULL")
        .groupBy("hot.shingle")
        .agg(
            F.sum("hot.length").alias("length"), F.min("hot.first_id").alias("first_id")
        )
    )
    return stats.where("sets IS NOT NULL").select("sets.*"), _limit_hot_shingles(
        materialize_temp_table(hot)
    )


def count_shared_prefix_shingles(
    texts: DataFrame, width: int, hot: DataFrame, n_postings: int, prefix: Fraction
) -> DataFrame:
    """Count each document's prefix shingles that also occur in another prefix, as ``n_shared``.

    A set's prefix is the fraction ``prefix`` of its shingles with the lowest hashes, rounded up.
    The caller must sum the partial counts by ``doc_id``. Sums may overcount but never undercount,
    since all hot shingles count as shared and the rest are truncated to 32 bits within their shard.
    """
    n_prefix_postings = math.ceil(n_postings * prefix)
    n_shards = shard_count(
        texts.sparkSession, n_prefix_postings, POSTINGS_PER_SHARD, spread=False
    )
    postings = by_shard(_shard_postings(texts, width, hot, n_shards, prefix))
    return postings.applyInArrow(_count_shared, "doc_id long, n_shared long")


def shortest_lists(
    texts: DataFrame, width: int, hot: DataFrame, n_postings: int, searchers: DataFrame
) -> DataFrame:
    """Expand each row of ``searchers`` to one row per ``first_id`` of its shortest posting lists.

    These exclude the document's ``overlap`` - 1 longest lists and all single-entry lists. Two
    documents that share enough shingles to meet both overlap thresholds therefore both get the
    first id of their rarest shared shingle. ``reach`` is an upper bound on the overlap with any
    document for which this is the rarest shared shingle.

    Length and first id are estimates, since hot shingles are counted only in batches where they are
    hot, and shuffled shingles are truncated to 32 bits within their shard. This causes no false
    negatives: all documents containing a shingle get the same statistics, and a shared shingle is
    never treated as unique.
    """
    # Building count rows uses three times the memory per shared posting of a plain count, so use
    # smaller shards.
    n_shards = shard_count(
        texts.sparkSession, n_postings, POSTINGS_PER_SHARD // 3, spread=False
    )
    postings = by_shard(_shard_postings(texts, width, hot, n_shards))
    counts = postings.applyInArrow(
        lambda rows: _aggregate_shard(rows, n_shards), _PACKED_COUNTS_SCHEMA
    )
    query_docs = searchers.withColumn(
        "home", _shard_for_ids(col("doc_id"), n_shards).cast("int")
    )
    schema = f"{searchers.schema.toDDL()}, first_id long, reach long"
    return (
        counts.groupBy("home")
        .cogroup(query_docs.groupBy("home"))
        .applyInArrow(_select_posting_lists, schema)
    )


def _shard_postings(
    texts: DataFrame,
    width: int,
    hot: DataFrame,
    n_shards: int,
    prefix: Fraction | int = 1,
) -> DataFrame:
    """Pack each batch's shingles and their document ids into one row per shard."""
    hot_stats = [column.to_numpy() for column in hot.toArrow().columns]
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_stats)

    def partition_postings(batches: Batches) -> Batches:
        hot_shingles, hot_lengths, hot_first_ids = hot_broadcast.value
        hot_index = pd.Index(hot_shingles)
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            prefixes = [
                shingle_set[: math.ceil(len(shingle_set) * prefix)]
                for shingle_set in sets
            ]
            shingles, doc_ids = _postings(batch, prefixes)
            order, bounds, shard_ids = sort_into_shards((shingles >> 32) % n_shards)
            shingles = shingles[order]
            doc_ids = doc_ids[order]
            positions = hot_index.get_indexer(shingles)
            cold_rows = np.flatnonzero(positions < 0)
            hot_positions = positions[positions >= 0]
            cold_bounds = np.searchsorted(cold_rows, bounds)
            # Hot shingle counts are already complete, so just split them evenly across output rows.
            hot_counts = _count_unique_rows(
                doc_ids[positions >= 0],
                hot_lengths[hot_positions],
                hot_first_ids[hot_positions],
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "shingles": pack_lists(
                        cold_bounds, shingles[cold_rows].astype(np.uint32)
                    ),
                    "holders": pack_lists(cold_bounds, doc_ids[cold_rows]),
                    "ready": pack_lists(
                        np.linspace(0, len(hot_counts), len(bounds), dtype=np.int64),
                        hot_counts,
                    ),
                }
            )

    return texts.mapInArrow(
        partition_postings, "shard int, shingles binary, holders binary, ready binary"
    )


def _count_shared(shard: pa.Table) -> pa.Table:
    """Count each document's shingles that are hot or occur more than once in the shard."""
    shingles = unpack_values(shard["shingles"], np.uint32)
    ordered = np.sort(shingles)
    is_shared = pd.Index(shingles).isin(ordered[1:][ordered[1:] == ordered[:-1]])
    ids, counts = np.unique(
        unpack_values(shard["holders"], np.int64)[is_shared], return_counts=True
    )
    hot_ids, _, _, hot_counts = (
        unpack_values(shard["ready"], np.int64).reshape(-1, _COUNT_ROW_WIDTH).T
    )
    partial_counts = pa.table(
        {"doc_id": np.append(ids, hot_ids), "n": np.append(counts, hot_counts)}
    )
    totals = partial_counts.group_by("doc_id", use_threads=False).aggregate(
        [("n", "sum")]
    )
    return totals.rename_columns({"n_sum": "n_shared"})


def _aggregate_shard(shard: pa.Table, n_shards: int) -> pa.Table:
    """Build a shard's posting lists and partition the resulting count rows by document id."""
    doc_ids = unpack_values(shard["holders"], np.int64)
    order, bounds, first_ids = _inverted_lists(
        unpack_values(shard["shingles"], np.uint32), doc_ids
    )
    lengths = np.diff(bounds)
    is_shared = lengths > 1
    list_ids = np.repeat(np.flatnonzero(is_shared), lengths[is_shared])
    cold_counts = _count_unique_rows(
        doc_ids[order[np.repeat(is_shared, lengths)]],
        lengths[list_ids],
        first_ids[list_ids],
    )
    counts = np.concatenate(
        [
            cold_counts,
            unpack_values(shard["ready"], np.int64).reshape(-1, _COUNT_ROW_WIDTH),
        ]
    )
    order, bounds, shard_ids = sort_into_shards(_shard_for_ids(counts[:, 0], n_shards))
    return pa.table({"home": shard_ids, "rows": pack_lists(bounds, counts[order])})


def _select_posting_lists(packed: pa.Table, searchers: pa.Table) -> pa.Table:
    """Rank each document's posting lists, longest first, and keep ranks of at least ``overlap``."""
    ids, lengths, first_ids, n_lists = (
        unpack_values(packed["rows"], np.int64).reshape(-1, _COUNT_ROW_WIDTH).T
    )
    rows = pd.Index(searchers["doc_id"].to_numpy()).get_indexer(ids)
    order = np.lexsort((first_ids, -lengths, rows))[np.count_nonzero(rows < 0) :]
    rows = rows[order]
    first_ids = first_ids[order]
    offsets = lengths_to_offsets(n_lists[order])
    rank = offsets[1:] - offsets[np.searchsorted(rows, rows)]
    ranked = pa.table({"row": rows, "first_id": first_ids, "rank": rank})
    shortest = ranked.filter(rank >= searchers["overlap"].to_numpy()[rows])
    selected = shortest.group_by(["row", "first_id"], use_threads=False).aggregate(
        [("rank", "max")]
    )
    expanded = searchers.drop_columns("home").take(selected["row"])
    with_first_id = expanded.append_column("first_id", selected["first_id"])
    return with_first_id.append_column("reach", selected["rank_max"])


def _shard_for_ids(ids: Ids, n_shards: int) -> Ids:
    """Hash ids to shards using arithmetic that gives identical results in NumPy and Spark."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % n_shards


def _limit_hot_shingles(hot: DataFrame) -> DataFrame:
    """Apply the lowest power-of-two length cutoff that leaves at most ``MAX_HOT_SHINGLES`` rows."""
    magnitude = floor(log2("length"))
    total = 0
    for power, count in sorted(hot.groupBy(magnitude).count().collect(), reverse=True):
        total += count
        if total > MAX_HOT_SHINGLES:
            return hot.where(magnitude > power)
    return hot


def _postings(
    batch: pa.RecordBatch, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.repeat(
        batch["doc_id"].to_numpy(), [len(shingle_set) for shingle_set in sets]
    )
    return np.concatenate(sets).view(np.int64), doc_ids


def _inverted_lists(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the shingle sort order, posting list bounds, and each list's minimum document id."""
    order = np.argsort(shingles)
    bounds = run_bounds(shingles[order])
    return order, bounds, np.minimum.reduceat(holders[order], bounds[:-1])


def _count_unique_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the distinct rows of ``columns``, with their counts appended as the last column."""
    order = np.lexsort(columns[::-1])
    bounds = run_bounds(*[column[order] for column in columns])
    return np.column_stack(
        [*[column[order[bounds[:-1]]] for column in columns], np.diff(bounds)]
    )


def _to_struct_list(rows: pa.RecordBatch) -> pa.Array:
    return to_list_array(np.array([0, len(rows)]), rows.to_struct_array())
