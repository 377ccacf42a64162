"""Embedding deduplication: retrieve candidates by binary code, then verify by exact cosine."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from fencerow.frames import create_small_dataframe, union_all
from fencerow.llm.batches import Batches, list_array_to_matrix, matrix_to_list_array
from fencerow.llm.binary_codes import BinaryCoder, fit_coder, rescale_rows
from fencerow.llm.components import assign_components
from fencerow.llm.hamming_tables import TILE_COLUMNS, cut_into_tiles, find_cliques
from fencerow.llm.tables import bounded_sample, broadcast_if_small, deduplicate_by_id
from fencerow.sources.store import materialize_temp_table

MIN_KEY_BITS, MAX_KEY_BITS = 8, 30

_CODES_SCHEMA = "leader long, code array<int>"
_LINK_SUMMARY_SCHEMA = "leader long, root long, n_links long"
_DIGEST_SQL = "struct(xxhash64(embedding), xxhash64(1, embedding))"
_IS_VALID_EMBEDDING_SQL = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    Binary codes are fit on at most ``sample_rows`` vectors, and every vector is indexed. Key length
    scales with the input so that a bucket holds about ``bucket_rows`` rows. Enough hash tables are
    used to reach ``recall`` for pairs at the threshold; recall is higher for more similar pairs.
    Buckets larger than ``block_rows`` are split into blocks and searched exhaustively, with block
    pairs spread across tasks. Near duplicates in these skewed buckets are linked through a single
    pivot in linear time.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_rows: int = 8192
    bucket_rows: int = 128
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")

    def classes(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every ``embedding``.

        ``component_id`` is the minimum id in the connected component, and that row is kept. Null,
        empty and zero vectors, and those with a null or non-finite element, never match. Neither
        do vectors of different dimensions. Rows are deduplicated by id, rows with a null id are
        dropped, and other columns are ignored. Empty input returns an empty result.
        """
        rows = deduplicate_by_id(
            vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id"
        )
        rows = rows.withColumn(
            "digest", expr(f"if({_IS_VALID_EMBEDDING_SQL}, {_DIGEST_SQL}, null)")
        )
        leaders = materialize_temp_table(
            rows.where("digest IS NOT NULL")
            .groupBy("digest", "embedding")
            .agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
        )
        link_summaries = [
            create_small_dataframe(vectors.sparkSession, [], _LINK_SUMMARY_SCHEMA)
        ]
        counts_by_width = leaders.groupBy(size("embedding")).count()
        for width, count in counts_by_width.where("count > 1").collect():
            link_summaries.append(
                self._search(leaders.where(size("embedding") == width), width, count)
            )
        members = rows.join(leaders.drop("embedding"), "digest", "left").selectExpr(
            "vec_id", "nvl(leader, vec_id) AS leader", "nvl(copies, 1) AS copies"
        )
        components = assign_components(members, union_all(link_summaries))
        return components.withColumn("kept", col("vec_id") == col("component_id"))

    def _search(self, leaders: DataFrame, width: int, count: int) -> DataFrame:
        """Match distinct vectors of equal dimension, fetching embeddings only for candidates."""
        sample = bounded_sample(
            leaders.select("embedding"), self.sample_rows, self.seed
        )
        key_bits = min(
            max(math.ceil(math.log2(count / self.bucket_rows)), MIN_KEY_BITS),
            MAX_KEY_BITS,
        )
        threshold = self.threshold
        coder = fit_coder(
            list_array_to_matrix(sample[0], width),
            key_bits,
            threshold,
            self.recall,
            self.seed,
        )

        def encode(batches: Batches) -> Batches:
            for batch in batches:
                keys = coder.keys(list_array_to_matrix(batch["embedding"], width))
                yield pa.record_batch(
                    {"leader": batch["leader"], "code": matrix_to_list_array(keys)}
                )

        def retrieve_candidates(tile: pa.Table) -> pa.Table:
            left, right, _ = _find_candidate_pairs(tile, coder)
            return tile.take(np.union1d(left, right))

        def verify_candidates(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, coder, threshold)

        vectors = leaders.drop("digest")
        codes = materialize_temp_table(vectors.mapInArrow(encode, _CODES_SCHEMA))
        cliques = find_cliques(vectors, codes, coder, threshold, self.block_rows)
        tiles = cut_into_tiles(codes, cliques, self.block_rows)
        candidates = materialize_temp_table(
            tiles.groupBy(*TILE_COLUMNS).applyInArrow(retrieve_candidates, tiles.schema)
        )
        candidate_vectors = vectors.join(
            broadcast_if_small(candidates, coder.code_bytes), "leader"
        )
        return materialize_temp_table(
            candidate_vectors.groupBy(*TILE_COLUMNS)
            .applyInArrow(verify_candidates, _LINK_SUMMARY_SCHEMA)
            .union(cliques)
        )


def _find_candidate_pairs(
    tile: pa.Table, coder: BinaryCoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left and right row indices and a mask of the tile's pairs within the Hamming radius.

    Pairs within a clique are excluded because their links have already been counted.
    """
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    block = tile["block"].to_numpy()
    clique = tile["clique"].to_numpy()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    distance = np.zeros((len(left), len(right)), np.uint16)
    is_candidate = (left[:, None] < right) | (low != high)
    is_candidate &= clique[left, None] != clique[right]
    for table_index, keys in enumerate(
        list_array_to_matrix(tile["code"], coder.n_tables).T
    ):
        key_distance = np.bitwise_count(keys[left, None] ^ keys[right])
        distance += key_distance
        if table_index < table:
            # Count each pair only in the first hash table where its keys collide.
            is_candidate &= key_distance > 0
    is_candidate &= distance <= coder.radius
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    return left[left_mask], right[right_mask], is_candidate[left_mask][:, right_mask]


def _link_tile(tile: pa.Table, coder: BinaryCoder, threshold: float) -> pa.Table:
    """Link candidate pairs that meet the cosine threshold and aggregate the links per vector."""
    tile = tile.sort_by("leader")
    ids = tile["leader"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right, is_candidate = _find_candidate_pairs(tile, coder)
    vectors = rescale_rows(list_array_to_matrix(tile["embedding"], len(coder.mean)))
    norms = np.linalg.norm(vectors, axis=1)
    cosine = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    src, dst = np.nonzero(is_candidate & (cosine >= threshold))
    src, dst = np.append(left[src], right[dst]), np.append(right[dst], left[src])

    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    link_summary = {
        "leader": ids,
        "root": ids[_label_components(src, dst, len(ids))],
        "n_links": n_links,
    }
    return pa.table(link_summary).filter(n_links > 0)


def _label_components(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Label each row with its component's minimum index. Edges must be given in both directions."""
    roots = np.arange(count)
    while (roots[one] != roots[other]).any():
        np.minimum.at(roots, one, roots[other])
        roots = roots[roots]
    return roots
