"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Most documents have enough unique shingles for a prefix filter to rule out any match. Only the
remaining candidates are fully indexed.

Similar documents must share one of their rarest shingles. Each document is therefore assigned to a
*cell* for each of its shortest posting lists, keyed by the list's first document. Near duplicates'
lists mostly start with the same document, so they map to few cells. Cells are split into *blocks*
of bounded size, and each task runs DivideSkip T-occurrence queries on one block's posting lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from fencerow.llm.components import assign_components
from fencerow.llm.divide_skip import InvertedIndex, shingle_sets
from fencerow.llm.shingle_lists import (
    count_shared_prefix_shingles,
    shortest_lists,
    compute_shingle_stats,
)
from fencerow.llm.tables import broadcast_if_small, deduplicate_by_id, select_clean_text
from fencerow.sources.store import materialize_temp_table

# Prefixes are sized to contain this fraction of the overlap required for a match. A larger value
# shuffles more shingles to prune more documents, and never changes the result.
PREFIX_OVERLAP = Fraction(1, 6)

_ASSIGNMENT_COLUMNS = [
    "doc_id",
    "cell",
    "block",
    "shift",
    "is_guest",
    "pivot",
    "copies",
    "earlier_cells",
]
_LINK_SUMMARY_SCHEMA = (
    "cell long, leader long, root long, n_links long, meets_pivot boolean"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``count_links`` also counts each document's matches. This compares every pair of distinct texts
    in a near-duplicate group, whereas clustering alone takes about one comparison per text.
    ``block_docs`` and ``block_shingles`` control the size of each search and never change the result.
    """

    width: int = 5
    threshold: float = 0.8
    count_links: bool = False
    block_docs: int = 256
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and, optionally, ``n_links``.

        ``component_id`` is the minimum id in the connected component. A text shorter than ``width``
        words has one shingle; a null or blank text has none and never matches. Texts are not
        truncated, and shingles are compared by 64-bit hash. Rows are deduplicated by id, rows with
        a null id are dropped, and other columns are ignored. Empty input returns an empty result.
        """
        texts = deduplicate_by_id(select_clean_text(docs))
        sets, hot = compute_shingle_stats(texts, self.width)
        leaders = materialize_temp_table(
            sets.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("leader"), count("*").alias("copies"))
        )
        # A match must share at least ceil(threshold * n_shingles) of a document's shingles.
        numerator, denominator = self._ratio.as_integer_ratio()
        min_overlap_sql = f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator} AS overlap"
        candidates = leaders.selectExpr(
            "leader AS doc_id", "n_shingles", "copies", min_overlap_sql
        )
        candidates = self._screen(texts, hot, _count_postings(sets), candidates)
        candidate_ids = broadcast_if_small(candidates.select("doc_id"))
        texts = materialize_temp_table(texts.join(candidate_ids, "doc_id", "left_semi"))
        postings = shortest_lists(
            texts, self.width, hot, _count_postings(candidates), candidates
        )
        link_summaries = self._search_cells(texts, self._place(postings))
        members = sets.join(leaders.drop("n_shingles"), "digest", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(leader, doc_id) AS leader",
            "nvl(copies, 1) AS copies",
        )
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            *["n_links"] * self.count_links,
        ]
        return assign_components(members, link_summaries).select(*columns)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _screen(
        self, texts: DataFrame, hot: DataFrame, n_postings: int, candidates: DataFrame
    ) -> DataFrame:
        """Drop candidates whose prefix (their lowest shingle hashes) rules out any match.

        A matching pair shares at least a ``threshold`` fraction of the larger set. Truncating the
        highest hashes from both sets loses no more shared shingles than are removed from the larger
        one, so the remaining overlap must be in both prefixes.
        """
        min_shared_ratio = self._ratio * PREFIX_OVERLAP
        shared_counts = count_shared_prefix_shingles(
            texts, self.width, hot, n_postings, 1 - self._ratio + min_shared_ratio
        )
        # Counts are already aggregated per shard, so a map-side combine would not help.
        rows = candidates.unionByName(
            shared_counts, allowMissingColumns=True
        ).repartition("doc_id")
        sums = [F.sum(name).alias(name) for name in rows.columns if name != "doc_id"]
        has_min_overlap = f"n_shared * {min_shared_ratio.denominator} >= n_shingles * {min_shared_ratio.numerator}"
        return materialize_temp_table(
            rows.groupBy("doc_id").agg(*sums).where(has_min_overlap).drop("n_shared")
        )

    def _place(self, postings: DataFrame) -> DataFrame:
        """Assign each distinct set to one ``block`` in every ``cell`` where it could have a match.

        The other document's rarer shingles only enlarge the union. Sets that miss the threshold
        even with the cell's minimum count of these are pruned, reducing skew from common passages.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        postings = materialize_temp_table(
            postings.withColumnRenamed("first_id", "cell")
        )
        min_rarer_counts = postings.groupBy("cell").agg(
            expr("min(n_shingles - reach) AS rarer")
        )
        members = postings.join(materialize_temp_table(min_rarer_counts), "cell")
        members = members.where(
            f"reach * {denominator} >= (n_shingles + rarer) * {numerator}"
        )
        members = self._merge_cells(materialize_temp_table(members))
        earlier_cells = array().cast("array<long>")
        if self.count_links:
            doc_window = Window.partitionBy("doc_id").orderBy("cell")
            earlier_cells = array_remove(
                collect_list("cell").over(doc_window), col("cell")
            )
        members = materialize_temp_table(
            members.withColumn("earlier_cells", earlier_cells)
        )
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"),
            expr(
                "max_by(doc_id, struct(reach - (n_shingles - reach), doc_id)) AS pivot"
            ),
            self._parts().alias("blocks"),
        )
        assignments = members.join(
            materialize_temp_table(cell_stats.where("size > 1")), "cell"
        )
        return materialize_temp_table(
            assignments.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
        )

    def _merge_cells(self, members: DataFrame) -> DataFrame:
        """Merge a cell into another when the target is the largest cell for most of its documents.

        Larger near-duplicate groups are repeated across more cells. Documents that shared a cell
        still share one after a merge. Multi-block cells are not merged, because an unrelated
        document would have to probe all of their blocks.
        """
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"), self._parts().alias("blocks")
        )
        mergeable_members = members.join(
            materialize_temp_table(cell_stats.where("size > 1 AND blocks = 1")), "cell"
        )
        largest_cell = first("cell").over(
            Window.partitionBy("doc_id").orderBy(desc("size"), "cell")
        )
        votes = mergeable_members.withColumn("target", largest_cell).where(
            "target != cell"
        )
        merge_targets = (
            votes.groupBy("cell", "size", "target").count().where("2 * count > size")
        )
        return (
            members.join(
                materialize_temp_table(merge_targets.select("cell", "target")),
                "cell",
                "left",
            )
            .groupBy(
                coalesce("target", "cell").alias("cell"),
                "doc_id",
                "n_shingles",
                "copies",
            )
            .agg(F.max("reach").alias("reach"))
        )

    def _search_cells(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Search within each block, then across the blocks of a cell where necessary.

        A cell's pivot, the document with the most shared and fewest rarer shingles, is replicated
        to all its blocks as a probe. Documents connected to it are already in one component. Only
        the rest need to probe the other blocks, in batches (``shift``) of bounded size.
        """
        indexed_docs = assignments.withColumn("is_guest", lit(False))
        pivots = _replicate_as_probes(assignments.where("doc_id = pivot"))
        intra_block_links = self._search(
            texts, indexed_docs.unionByName(pivots).withColumn("shift", lit(0))
        )

        remaining_docs = assignments.where("blocks > 1 AND doc_id != pivot")
        if not self.count_links:
            connected_docs = intra_block_links.where("meets_pivot").selectExpr(
                "cell", "leader AS doc_id"
            )
            remaining_docs = materialize_temp_table(
                remaining_docs.join(connected_docs, connected_docs.columns, "left_anti")
            )
        if remaining_docs.isEmpty():
            return intra_block_links
        batch_counts = materialize_temp_table(
            remaining_docs.groupBy("cell").agg(self._parts().alias("shifts"))
        )
        probe_batch_id = pmod(xxhash64("doc_id", "cell"), "shifts") + 1
        all_batch_ids = expr("explode(sequence(1, shifts))")
        probes = _replicate_as_probes(
            remaining_docs.join(batch_counts, "cell")
        ).withColumn("shift", probe_batch_id)
        batch_assignments = (
            indexed_docs.join(batch_counts, "cell")
            .withColumn("shift", all_batch_ids)
            .unionByName(probes)
        )
        return intra_block_links.union(self._search(texts, batch_assignments))

    def _parts(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of documents needs."""
        fractional_blocks = greatest(
            count("*") / self.block_docs, F.sum("n_shingles") / self.block_shingles
        )
        return least(ceil(fractional_blocks), count("*"))

    def _search(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Join texts to their block assignments and run one search per block and probe batch."""
        search_args = self.width, self._ratio, self.count_links
        assignments = broadcast_if_small(
            assignments.select(*_ASSIGNMENT_COLUMNS), 8 * size("earlier_cells") + 8
        )
        blocks = texts.join(assignments, "doc_id").groupBy("cell", "block", "shift")
        link_summaries = blocks.applyInArrow(
            lambda rows: _search_block(rows, *search_args), _LINK_SUMMARY_SCHEMA
        )
        return materialize_temp_table(link_summaries)


def _count_postings(sets: DataFrame) -> int:
    return sets.agg(F.sum("n_shingles")).first()[0] or 0


def _replicate_as_probes(assignments: DataFrame) -> DataFrame:
    other_blocks = expr("explode(array_remove(sequence(0, blocks - 1), block))")
    return assignments.withColumn("block", other_blocks).withColumn(
        "is_guest", lit(True)
    )


def _search_block(
    rows: pa.Table, width: int, threshold: Fraction, count_links: bool
) -> pa.Table:
    """Index a block's documents and query them with its probes. Batch 0 also self-joins them."""
    rows = rows.sort_by([("is_guest", "ascending"), ("doc_id", "ascending")])
    ids = rows["doc_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_indexed = rows["is_guest"].to_pylist().count(False)
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    if n_indexed:
        sets = shingle_sets(rows["text"].combine_chunks(), width)
        earlier_cells = [set(cells) for cells in rows["earlier_cells"].to_pylist()]
        index = InvertedIndex(sets[:n_indexed])
        for row in range(n_indexed if rows["shift"][0].as_py() else 0, len(sets)):
            candidate_mask = np.arange(n_indexed) < row
            if count_links:
                # Count a pair that shares several cells only in the first one.
                candidate_mask &= [
                    earlier_cells[row].isdisjoint(cells)
                    for cells in earlier_cells[:n_indexed]
                ]
            for matched_row in index.search(sets[row], threshold, candidate_mask):
                low, high = sorted([roots[row], roots[matched_row]])
                roots[roots == high] = low
                if count_links:
                    n_links[row] += copies[matched_row]
                    n_links[matched_row] += copies[row] * (row < n_indexed)
                else:
                    candidate_mask &= roots[:n_indexed] != low
    is_connected_to_pivot = np.isin(roots, roots[ids == rows["pivot"][0].as_py()])
    link_summary = {
        "cell": rows["cell"],
        "leader": ids,
        "root": roots,
        "n_links": n_links,
    }
    return pa.table(link_summary | {"meets_pivot": is_connected_to_pivot})
