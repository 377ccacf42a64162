"""Multi-index Hamming tables, partitioned into tiles of bounded size regardless of bucket skew.

The ``codes`` DataFrame has each vector's id as ``leader`` and its ``code``, which holds one key per
hash table. A *bucket* is a (table, key) pair. A *clique* is a set of vectors known to match each
other without pairwise comparison, because they are all very close to the same *pivot*.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from fencerow.frames import create_small_dataframe
from fencerow.llm.batches import list_array_to_matrix
from fencerow.llm.binary_codes import BinaryCoder, normalize_rows
from fencerow.llm.tables import broadcast_if_small
from fencerow.sources.store import materialize_temp_table

TILE_COLUMNS = ("table", "key", "low", "high")

_BUCKET_COLUMNS = ["table", "key"]
_PIVOT_HAMMING_DISTANCE_SQL = "aggregate(zip_with(code, pivot_code, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
# Well above cosine rounding error, so that no clique contains a pair below the threshold.
_COSINE_MARGIN = 1e-9


def find_cliques(
    vectors: DataFrame,
    codes: DataFrame,
    coder: BinaryCoder,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find near duplicates in buckets larger than ``block_rows``, computing one cosine per vector.

    By the triangle inequality, vectors within half the threshold angle of the same pivot all match
    each other. Returns each such ``leader``, the minimum id in its clique as ``root``, and the sum
    of the other members' ``copies`` in ``vectors`` as ``n_links``.
    """
    # Identify pivots by hash and take the minimum, so a group's buckets select the same pivot.
    leader_hash = xxhash64("leader")
    skewed_buckets = materialize_temp_table(
        _entries(codes)
        .groupBy(_BUCKET_COLUMNS)
        .agg(count("*").alias("size"), F.min(leader_hash).alias("pivot"))
        .where(col("size") > block_rows)
    )
    if skewed_buckets.isEmpty():
        return create_small_dataframe(
            codes.sparkSession, [], "leader long, root long, n_links long"
        )

    pivot_codes = codes.select(
        leader_hash.alias("pivot"), col("code").alias("pivot_code")
    )
    pivots = broadcast_if_small(
        materialize_temp_table(skewed_buckets.join(pivot_codes, "pivot")),
        coder.code_bytes,
    )
    pivot_assignments = (
        _entries(codes)
        .join(pivots, _BUCKET_COLUMNS)
        .where(2 * expr(_PIVOT_HAMMING_DISTANCE_SQL) <= coder.radius)
        .groupBy("leader")
        .agg(F.min("pivot").alias("pivot"))
    )
    width = len(coder.mean)
    pivot_vectors = vectors.select(
        leader_hash.alias("pivot"), col("embedding").alias("centre")
    )
    pivot_vectors = materialize_temp_table(
        pivot_vectors.join(skewed_buckets, "pivot", "left_semi")
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    members = materialize_temp_table(
        vectors.join(
            broadcast_if_small(materialize_temp_table(pivot_assignments)), "leader"
        )
        .join(broadcast_if_small(pivot_vectors, 8 * width + 16), "pivot")
        .where(
            _cosine("embedding", "centre", width) >= half_angle_cosine + _COSINE_MARGIN
        )
        .select("leader", "copies", "pivot")
    )
    clique_stats = members.groupBy("pivot").agg(
        F.min("leader").alias("root"), F.sum("copies").alias("size")
    )
    members_with_stats = members.join(materialize_temp_table(clique_stats), "pivot")
    return materialize_temp_table(
        members_with_stats.selectExpr("leader", "root", "size - copies AS n_links")
    )


def cut_into_tiles(codes: DataFrame, cliques: DataFrame, block_rows: int) -> DataFrame:
    """Assign codes to tiles in every hash table, adding ``TILE_COLUMNS``, ``block`` and ``clique``.

    A tile is a whole bucket, or the block pair (``low``, ``high``) of a skewed one. The largest
    clique in a skewed bucket gets dedicated blocks, which are paired with the remaining blocks but
    never with each other. A vector that is in no clique is treated as a singleton clique.
    """
    roots = broadcast_if_small(cliques.select("leader", "root"))
    entries = _entries(codes.join(roots, "leader", "left"))
    largest_clique = expr(
        "max(struct(count, root)) FILTER (WHERE root IS NOT NULL) AS largest"
    )
    largest_clique_size = coalesce("largest.count", lit(0))
    skewed_buckets = materialize_temp_table(
        entries.groupBy(*_BUCKET_COLUMNS, "root")
        .count()
        .groupBy(_BUCKET_COLUMNS)
        .agg(F.sum("count").alias("size"), largest_clique)
        .where(col("size") > block_rows)
        .select(
            *_BUCKET_COLUMNS,
            col("largest.root").alias("largest"),
            ceil((col("size") - largest_clique_size) / block_rows).alias(
                "loose_blocks"
            ),
            ceil(largest_clique_size / block_rows).alias("own_blocks"),
        )
    )
    in_largest_clique = col("root") == col("largest")
    leader_hash = xxhash64("leader")
    clique_block = col("loose_blocks") + pmod(leader_hash, "own_blocks")
    return (
        entries.join(broadcast_if_small(skewed_buckets), _BUCKET_COLUMNS, "left")
        .fillna({"loose_blocks": 1, "own_blocks": 0})
        .withColumn(
            "block",
            when(in_largest_clique, clique_block).otherwise(
                pmod(leader_hash, "loose_blocks")
            ),
        )
        .withColumn("to_meet", expr("loose_blocks + if(root = largest, 0, own_blocks)"))
        .withColumn(
            "other", expr("explode(if(to_meet > 0, sequence(0, to_meet - 1), null))")
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            *TILE_COLUMNS,
            "block",
            "leader",
            "code",
            coalesce("root", "leader").alias("clique"),
        )
    )


def _entries(codes: DataFrame) -> DataFrame:
    return codes.select("*", posexplode("code").alias(*_BUCKET_COLUMNS))


def _cosine(left_col: str, right_col: str, width: int) -> Column:
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        products = normalize_rows(list_array_to_matrix(left, width)) * normalize_rows(
            list_array_to_matrix(right, width)
        )
        return pa.array(products.sum(axis=1))

    return arrow_udf(cosine, "double")(left_col, right_col)
