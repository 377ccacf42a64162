"""Load tokenizer definitions and broadcast them to the executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

Built = TypeVar("Built")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory, name))


def read_tokenizer(path: str) -> str:
    """Return the content of a tokenizer's JSON file."""
    return Path(path).read_text(encoding="utf-8")


def broadcast_tokenizer(
    spark: SparkSession, definition: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer ``definition`` and return a getter that lazily applies ``factory``.

    A Python worker deserializes a broadcast once, so its tasks share one instance and its caches.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(worker_cache["definition"])
        return worker_cache["built"]

    return get_or_create
