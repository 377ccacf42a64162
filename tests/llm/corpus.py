"""Small test corpora. All texts, URLs and vectors are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from fencerow.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Padded  and\r\n\r\nbroken \n text ",
    "It's 12,345.67 isn't it?! we'll   see",
    "no\u00a0break\u2003em\x1cfile\x85next \0 nul",
    "ÉCOLE École e\u0301cole \u0301 İstanbul ΟΔΟΣ \u212a",
    "漢字かな \U0001f600\U0001f600 \uffff",
    "before  <|endoftext|> after<|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "x" * 30_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *[
        "count",
        "row",
        "row_no",
        "key",
        "keys",
        "entry",
        "digest",
        "length",
        "size",
        "copies",
    ],
    *[
        "leader",
        "cell",
        "block",
        "score",
        "kept",
        "host",
        "path",
        "verdict",
        "sources",
        "doc",
    ],
]


def make_random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame, with extra columns to test name clashes."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_documents() -> list[tuple]:
    """Return rows for the edge-case texts and a long text, plus a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, make_random_text(Random(1), 20_000)]
    return [*enumerate(texts), (3, texts[3]), (None, "no id here")]


def supplied(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_sample_texts(data_dir: str) -> list[tuple]:
    table = supplied(data_dir, "documents")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
