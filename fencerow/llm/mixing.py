"""Mix possibly overlapping sources to target weights by upsampling and downsampling documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    regexp_count,
    sort_array,
    xxhash64,
)

from fencerow.frames import create_small_dataframe
from fencerow.llm.quotas import Source, allocate_quotas, allocate_words
from fencerow.llm.tables import assign_hash_partitions
from fencerow.operators.running import running_totals
from fencerow.sources.store import materialize_temp_table

Weights = Mapping[Source, float]

# The flow network has one node per membership pattern and is solved on the driver.
MAX_PATTERNS = 200_000
MAX_PATTERN_BYTES = 32 * 2**20
DOCS_PER_BUCKET = 256

_PLAN_SCHEMA = (
    "sources array<string>, pattern int, passes int, remainder long, lots long"
)
_SAMPLE_SCHEMA = "doc_id long, sources array<string>, size long, copies int"


class Mix(NamedTuple):
    """Per-document and per-source results of mixing.

    ``documents`` has ``doc_id``, ``sources``, ``size``, ``copies`` and ``taken`` (words sampled).
    ``sources`` has ``source``, ``source_size``, ``target`` and ``routed`` (words allocated).
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    sources: Column | None = None,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` of all words as whole documents, each at most ``max_repeats`` times.

    ``sources`` is an array column of each document's sources and defaults to its ``source``; null
    is treated as a regular source. ``weights`` may be a function of the distinct sources, sorted
    with nulls last. Each sampled word counts toward one of its sources, and repeats are distributed
    as evenly as the overlaps allow. The sample for a given ``seed`` is independent of partitioning.

    Every input row produces a result, including duplicates and rows with null ids. Null or blank
    texts have size 0 and are never sampled, nor are documents without a positively weighted source.
    Other columns are ignored, and empty input returns an empty mix. Raises ``ValueError`` if there
    are more than ``MAX_PATTERNS`` distinct source sets, or their names exceed ``MAX_PATTERN_BYTES``.
    """
    sources = (array("source") if sources is None else sources).cast("array<string>")
    doc_sizes = materialize_temp_table(
        docs.select(
            col("doc_id").cast("long"),
            sort_array(array_distinct(coalesce(sources, array()))).alias("sources"),
            word_count(col("text")).alias("size"),
        )
    )
    pattern_stats = _collect_pattern_stats(doc_sizes)
    pattern_sizes = {tuple(row.sources): row.words for row in pattern_stats}
    source_sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    names = sorted(source_sizes, key=lambda source: (source is None, source))
    budget = budget_share * sum(pattern_sizes.values())
    resolved_weights = weights(names) if callable(weights) else weights
    targets = allocate_quotas(source_sizes, resolved_weights, budget, max_repeats)
    flow = allocate_words(
        pattern_sizes, {name: round(targets[name]) for name in names}, max_repeats
    )

    plan, allocated = [], Counter()
    for pattern_id, (row, allocation) in enumerate(zip(pattern_stats, flow.values())):
        allocated.update(allocation)
        passes, remainder = divmod(sum(allocation.values()), max(row.words, 1))
        plan.append(
            (
                row.sources,
                pattern_id,
                passes,
                remainder,
                math.ceil(row.docs / DOCS_PER_BUCKET),
            )
        )
    spark = docs.sparkSession
    report = [
        (name, source_sizes[name], float(targets[name]), allocated[name])
        for name in names
    ]
    return Mix(
        _sample_documents(
            doc_sizes.join(
                broadcast(create_small_dataframe(spark, plan, _PLAN_SCHEMA)), "sources"
            ),
            seed,
        ),
        create_small_dataframe(
            spark, report, "source string, source_size long, target double, routed long"
        ),
    )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _collect_pattern_stats(doc_sizes: DataFrame) -> list[Row]:
    """Check the size limits, then collect ``words`` and ``docs`` counts per set of ``sources``.

    The limits also bound the pattern and source data that is broadcast later.
    """
    totals = doc_sizes.groupBy("sources").agg(
        F.sum("size").alias("words"), count("*").alias("docs")
    )
    name_bytes = octet_length(concat_ws("", "sources")) + 8 * F.size("sources")
    n_patterns, n_bytes = totals.agg(count("*"), F.sum(name_bytes)).first()
    if n_patterns > MAX_PATTERNS or (n_bytes or 0) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"{n_patterns} sets of sources take {n_bytes} bytes; group the sources first"
        )
    return totals.orderBy("sources").collect()


def _sample_documents(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Assign each document ``passes`` copies, plus one for a sample that covers ``remainder``.

    Documents are hashed into small buckets so that a large pattern never lands in a single task.
    Whole buckets are selected in order, and only the one that would exceed the remainder is
    partially sampled.
    """
    hashed = docs_with_plan.withColumn("draw", xxhash64(lit(seed), "doc_id", "size"))
    bucketed = assign_hash_partitions(
        hashed, "lot", col("draw"), col("lots"), within=["pattern"]
    )
    bucket_sizes = bucketed.groupBy("pattern", "remainder", "lot").agg(
        F.sum("size").alias("words")
    )
    bucket_quotas = running_totals(
        bucket_sizes, ["lot"], {"words": "words"}, ["pattern"]
    ).selectExpr(
        "pattern",
        "lot",
        "greatest(0, least(words, remainder - words_through + words)) AS need",
    )
    grouped = bucketed.join(bucket_quotas, ["pattern", "lot"]).groupBy("pattern", "lot")
    return grouped.applyInArrow(_sample_bucket, _SAMPLE_SCHEMA).withColumn(
        "taken", expr("size * copies")
    )


def _sample_bucket(lot: pa.Table) -> pa.Table:
    """Select the documents in a bucket that get an extra copy.

    Uses whichever is closer to the word quota: adding documents from the front, or starting with
    all of them and dropping the surplus from the back.
    """
    lot = lot.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    sizes = lot["size"].to_numpy()
    quota = lot["need"][0].as_py()
    candidates = (
        _first_fit(sizes, quota),
        ~_first_fit(sizes[::-1], sizes.sum() - quota)[::-1],
    )
    has_extra_copy = min(candidates, key=lambda mask: abs(sizes[mask].sum() - quota))
    copies = np.where(sizes > 0, lot["passes"].to_numpy() + has_extra_copy, 0).astype(
        np.int32
    )
    return lot.select(["doc_id", "sources", "size"]).append_column(
        "copies", pa.array(copies)
    )


def _first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    is_selected = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes):
        if size <= capacity:
            is_selected[index] = True
            capacity -= size
    return is_selected
