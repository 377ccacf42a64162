"""Spark session setup, checkpoint directory resolution and concurrent job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Limit concurrency because each job may cache its input.
MAX_PARALLEL_JOBS = 8

SESSION_DEFAULTS = {
    # Jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An end-to-end job exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Write the accepted and rejected partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def get_session(
    app_name: str = "fencerow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` overrides the defaults. If omitted, values passed to ``spark-submit`` do instead.
    """
    if settings is None:
        submit_conf = {
            key: SparkContext.getSystemProperty(key) for key in SESSION_DEFAULTS
        }
        settings = {
            key: value for key, value in submit_conf.items() if value is not None
        }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SESSION_DEFAULTS | settings).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A session on a single machine gets a temporary folder if the setting is absent. On a cluster
    that is an error, since files on one machine's disk would be lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fencerow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
