"""Training rows cached as byte blocks, for iterative algorithms that aggregate them repeatedly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

Block = tuple[np.ndarray, np.ndarray]
"""A ``uint8`` matrix with one row per example, and the corresponding class labels."""

_PARTIALS_PER_SUM = 32
# Training partitions are sized for doubles, and a uint8 value takes one eighth of the space.
_PARTITIONS_PER_TASK = 8


@contextmanager
def cached_blocks(
    rows: DataFrame, to_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]]
) -> Iterator[RDD]:
    """Convert each partition to column-major blocks and cache them until the context exits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, labels in to_blocks(batches):
            if len(labels):
                packed = [[matrix.tobytes("F")], [labels.astype(np.uint8).tobytes()]]
                yield pa.record_batch(packed, ["matrix", "labels"])

    def unpack(row: Row) -> Block:
        labels = np.frombuffer(row.labels, np.uint8)
        return np.frombuffer(row.matrix, np.uint8).reshape(-1, len(labels)).T, labels

    packed = rows.mapInArrow(pack, "matrix binary, labels binary").rdd
    blocks = packed.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def coalesce_blocks(blocks: RDD) -> RDD:
    """Reduce the partition count to a multiple of the core count, without a shuffle."""
    n_cores = blocks.context.defaultParallelism
    n_partitions = blocks.getNumPartitions()
    n_tasks = n_cores * math.ceil(n_partitions / (_PARTITIONS_PER_TASK * n_cores))
    return blocks.coalesce(n_tasks) if n_tasks < n_partitions else blocks


def sum_in_order(arrays: RDD) -> np.ndarray:
    """Sum arrays in a fixed order so that floating-point rounding is reproducible.

    Uses tree aggregation to limit the number of partial sums combined in each step.
    """

    def sum_partials(indexed_sums: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        return sum(array for _, array in sorted(indexed_sums, key=itemgetter(0)))

    partials = arrays.mapPartitionsWithIndex(
        lambda idx, partition: [(idx, sum(partition))]
    )
    while (n_groups := math.ceil(partials.getNumPartitions() / _PARTIALS_PER_SUM)) > 1:
        groups = partials.groupBy(
            lambda partial: partial[0] // _PARTIALS_PER_SUM, n_groups
        )
        partials = groups.mapValues(sum_partials)
    return sum_partials(partials.collect())
