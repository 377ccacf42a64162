"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return documents with the input schema preserved. These stages are keyed on
``doc_id``, so they deduplicate by ID and drop rows with a null ID. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from fencerow.llm.jaccard import JaccardJoin
from fencerow.llm.packing import assemble_sequences
from fencerow.llm.queries import (
    index_documents,
    classify_documents,
    mix_documents,
    pack_documents,
    read_corpus_table,
)
from fencerow.llm.tables import broadcast_if_small, deduplicate_by_id, small_transfers
from fencerow.session import get_session
from fencerow.sources.store import (
    new_run_folder,
    read_stored_table,
    replace_table,
    materialize_temp_table,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, treating null text as empty."""
    docs = deduplicate_by_id(docs)
    with small_transfers(spark):
        predictions = classify_documents(
            docs, read_corpus_table(spark, sf_dir, "labels")
        )
    return _exclude_documents(docs, predictions.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, treating null text as empty.

    Keeps the longest text in each group, or the first in case of a tie.
    """
    docs = deduplicate_by_id(docs)
    indexed = index_documents(docs, new_run_folder(spark, sf_dir, "digest_index"))
    return _exclude_documents(docs, indexed.where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per cluster and all documents with no words."""
    docs = deduplicate_by_id(docs)
    with small_transfers(spark):
        components = JaccardJoin(width=5, threshold=0.8).classes(docs)
    return _exclude_documents(docs, components.where("doc_id != component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, preserving IDs; drop those with no words."""
    docs = deduplicate_by_id(docs)
    copy_counts = (
        mix_documents(docs).documents.where("copies > 0").select("doc_id", "copies")
    )
    # Wrap each row in a struct so that its column names cannot collide with "copies".
    wrapped = docs.select("doc_id", struct("*").alias("doc"))
    with_counts = wrapped.join(
        broadcast_if_small(materialize_temp_table(copy_counts)), "doc_id"
    )
    return with_counts.select("doc", expr("explode(sequence(1, copies))")).select(
        "doc.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into sequences, keeping duplicates; null text counts as empty."""
    with small_transfers(spark):
        return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``<work_dir>/<stage name>``."""
    work_dir = work_dir or new_run_folder(spark, sf_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def store_training_sequences(spark: SparkSession, work_dir: str) -> DataFrame:
    """Assemble the packed chunks that ``run`` wrote to ``work_dir`` into token ID sequences.

    The result is written to ``<work_dir>/training_sequences``, with one row per sequence.
    """
    packed = read_stored_table(spark, f"{work_dir}/best_fit_packing")
    return replace_table(assemble_sequences(packed), f"{work_dir}/training_sequences")


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "work_dir", help="the folder in which each stage stores its table"
    )
    parser.add_argument(
        "--token-ids", action="store_true", help="also store a row per sequence"
    )
    options = parser.parse_args()
    spark = get_session("fencerow-corpus")
    run(spark, options.data_dir, options.work_dir)
    if options.token_ids:
        store_training_sequences(spark, options.work_dir)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``; text is shuffled only if the ID table is too large to broadcast."""
    excluded_ids = broadcast_if_small(
        materialize_temp_table(excluded_docs.select("doc_id"))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
