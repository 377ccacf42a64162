"""Run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from contextlib import closing
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, get, lit

from fencerow.frames import create_small_dataframe
from fencerow.llm.digest_index import DigestIndex
from fencerow.llm.embeddings import EmbeddingDedup
from fencerow.llm.jaccard import JaccardJoin
from fencerow.llm.language_model import SuffixTreeLearner
from fencerow.llm.licenses import scan_licenses
from fencerow.llm.mixing import Mix, mix_sources
from fencerow.llm.packing import pack_pieces, tokenize_into_pieces
from fencerow.llm.quality import classify_quality
from fencerow.llm.token_counts import count_tokens
from fencerow.llm.urls import ALLOW, BLOCK, apply_blocklist, apply_rules
from fencerow.llm.vocabularies import resolve_tokenizer_path
from fencerow.sources.store import new_run_folder

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Maps each license phrase to its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences, minimizing padding."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the canonical document for each text; an index in ``work_dir`` persists across runs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return index_documents(
        docs, work_dir or new_run_folder(spark, data_dir, "digest_index")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for testing."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_documents(docs, labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow/block rules to every page, then block variants of the blocked URLs."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return apply_blocklist(verdicts, verdicts.where(col("verdict") == BLOCK)).drop(
        "url"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity of at least 0.9, and keep one per cluster."""
    return EmbeddingDedup(threshold=0.9).classes(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER), limit=512)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions or quotes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, LICENSE_PHRASES).drop("spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = SuffixTreeLearner().fit(docs.where(~is_held_out))
    held_out = is_held_out.alias("held_out")
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document when mixing sources to target weights."""
    mix = mix_documents(read_corpus_table(spark, data_dir, "documents"))
    join_condition = get("sources", 0).eqNullSafe(col("source"))
    return mix.documents.join(broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity of at least 0.8 on five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(width=5, threshold=0.8).classes(docs)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, *, keep_ids: bool = False
) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS``, including token ids if ``keep_ids``."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True, keep_ids=keep_ids
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def index_documents(docs: DataFrame, index_dir: str) -> DataFrame:
    """Add documents to the digest index in ``index_dir``; a new index is sized by their count."""
    with closing(
        DigestIndex(docs.sparkSession, index_dir, expected_texts=docs.count())
    ) as index:
        return index.add(docs)


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify documents by quality, excluding the ``held_out`` third from training."""
    held_out = _in_fold(1, of=3)
    scored = classify_quality(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_documents(docs: DataFrame) -> Mix:
    """Mix with the total word count as the budget, assigning ``SOURCE_WEIGHTS`` round-robin."""
    return mix_sources(docs, lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
