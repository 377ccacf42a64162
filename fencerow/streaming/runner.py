"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_PARTITIONS_SETTING = "spark.fencerow.statePartitions"
MIN_CLUSTER_STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    work_dir: str,
    output_mode: str = "append",
) -> None:
    """Pass all input since the checkpoint in ``work_dir`` to ``write_batch``, then return.

    After a failure, the last micro-batch is replayed with the same ID and rows, so ``write_batch``
    must be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    with _state_defaults(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def state_partitions(spark: SparkSession) -> int:
    """Return the state partition count for a new query, which is fixed once checkpointed.

    Uses ``spark.fencerow.statePartitions``, then the shuffle partition count if explicitly set.
    Otherwise defaults to one per core, with at least ``MIN_CLUSTER_STATE_PARTITIONS`` on a cluster,
    since executors may still be registering when the job starts.
    """
    for key in (STATE_PARTITIONS_SETTING, _SHUFFLE_PARTITIONS):
        if configured := spark.conf.get(key, None):
            return int(configured)
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else MIN_CLUSTER_STATE_PARTITIONS
    )
    return max(min_partitions, sc.defaultParallelism)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them at startup.

    Deduplication state grows without bound, so it is kept on disk in RocksDB, not on the heap.
    """
    defaults = {
        f"{_STATE_STORE}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    settings[_SHUFFLE_PARTITIONS] = str(state_partitions(spark))
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
