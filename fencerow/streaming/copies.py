"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` across batches and restarts; rows sharing a key must be identical.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its key's state,
    so a repeatedly redelivered message would overload that task. To limit this skew, each Arrow
    batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
