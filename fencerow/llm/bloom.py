"""Looking keys up in a list of any size, behind a blocked Bloom filter.

See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", WEA 2007.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fencerow.llm.batches import lengths_to_offsets, to_list_array, list_array_to_matrix
from fencerow.llm.tables import broadcast_if_small
from fencerow.sources.store import materialize_temp_table

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 2**20

# A block is one cache line. A key sets one bit in each of its words, picked by six bits of hash.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A filter of the ``key`` column of a table, built by an aggregation.

    It never outgrows ``max_bytes``. A longer list only makes it pass more keys that are not listed.
    """

    def __init__(self, listed: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> None:
        size = min(math.ceil(listed.count() * BITS_PER_KEY / 8), max_bytes)
        n_blocks = max(1, size // _BLOCK_BYTES)
        words = [
            expr(f"bit_or(shiftleft(1L, int(shiftright(hash.bits, {6 * word}) & 63)))")
            for word in range(_WORDS_PER_BLOCK)
        ]
        filled = (
            listed.select(_bloom_hashes(col("key")).alias("hash"))
            .groupBy(pmod("hash.block", n_blocks).alias("block"))
            .agg(array(*words).alias("words"))
            .toArrow()
        )
        blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks[filled["block"].to_numpy()] = list_array_to_matrix(
            filled["words"], _WORDS_PER_BLOCK
        )
        self._blocks = listed.sparkSession.sparkContext.broadcast(blocks)

    def possible(self, keys: Column) -> Column:
        """Keep those of an array of keys that may be listed; only their hashes leave the JVM."""
        shared = self._blocks

        def probe(hashes: pa.Array) -> pa.Array:
            blocks = shared.value
            block, bits = (field.to_numpy() for field in hashes.flatten().flatten())
            positions = bits[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63
            is_set = blocks[block % len(blocks)] >> positions & 1
            return to_list_array(
                lengths_to_offsets(hashes.value_lengths().to_numpy()),
                is_set.all(axis=1),
            )

        passes = arrow_udf(probe, "array<boolean>")(transform(keys, _bloom_hashes))
        return array_compact(
            zip_with(keys, passes, lambda key, passed: when(passed, key))
        )


def lookup_max_entry(
    rows: DataFrame, keys: Column, listed: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add the greatest ``entry`` that ``listed`` has for any of a row's ``keys``, or else null.

    Rows that the filter clears are not shuffled. The rest go through an exact hash join on the key,
    which removes the filter's false positives.
    """
    listed = materialize_temp_table(
        listed.groupBy("key").agg(F.max("entry").alias("entry"))
    )
    bloom = BlockedBloomFilter(listed, max_bytes)
    keyed = rows.select(struct("*").alias("row"), coalesce(keys, array()).alias("keys"))
    probed = materialize_temp_table(
        keyed.select("row", bloom.possible(col("keys")).alias("keys")).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    entry_bytes = octet_length(to_json(struct("key", "entry")))
    matched = (
        probed.select("row_no", "row", explode("keys").alias("key"))
        .join(
            broadcast_if_small(listed.hint("shuffle_hash"), entry_bytes), "key", "left"
        )
        .groupBy("row_no", "row")
        .agg(F.max("entry").alias("entry"))
    )
    cleared = probed.where("size(keys) = 0").select("row_no", "row")
    return matched.unionByName(cleared, allowMissingColumns=True).select(
        "row.*", "entry"
    )


def _bloom_hashes(key: Column) -> Column:
    return struct(xxhash64(key).alias("block"), xxhash64(lit(1), key).alias("bits"))
