"""Size-aware partitioning, caching and join helpers. None of them affects query results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_PARTIAL = 1 << 30

MAX_BROADCAST_KEYS = 250_000


def repartition_small_input(table: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split.

    Compressed images grow tenfold or more when decoded, so even a few megabytes can be expensive.
    Larger tables are returned unchanged, without a shuffle.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    too_few_splits = input_bytes(table) < cores * _MIN_SPLIT_BYTES / 2
    return table.repartition(cores) if too_few_splits else table


def coalesce_for_partials(table: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, before a step with large per-task partial results."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(cores, math.ceil(input_bytes(table) / _BYTES_PER_PARTIAL))
    # Spark reports the maximum possible size for a source whose size is unknown.
    return table.coalesce(n_partitions) if n_partitions < 2**31 else table


def deduplicate_within_batches(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, to limit shuffle skew from hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "", [np.arange(len(batch))]
            )
            first_indices = (
                keys.group_by(key, use_threads=False)
                .aggregate([("", "min")])
                .columns[-1]
            )
            yield batch.take(first_indices.to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count the join keys and broadcast them if within ``max_rows``. Larger tables are shuffled."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block, keeping lineage so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def input_bytes(table: DataFrame) -> int:
    """Return the total input file size from query plan statistics, without running a job."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
