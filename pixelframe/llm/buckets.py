"""Cluster similar items from candidate buckets without materialising all pairs in a bucket.

Members are compared in tiles of bounded size, and each task emits only a spanning forest of the
links it finds. A bucket that fits in one tile takes a single pass. An oversized bucket is first
split into blocks that are compared internally, which connects most of a large near-duplicate
cluster. Blocks are then compared pairwise, skipping pairs where both are in the bucket's largest
component and any link would be redundant. The result is identical to an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.components import (
    LINK_SCHEMA,
    Links,
    connected_components,
    to_star_links,
)
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.staging import Stage

# Takes a table of members and its tile offsets. Yields the row indices of linked pairs.
TileKernel = Callable[[pa.Table, np.ndarray], Iterator[Links]]

BLOCK_SIZE = 1024

# The first pass replicates no rows, so its blocks can be smaller for better load balancing.
_FIRST_BLOCK_FRACTION = 0.25


def find_bucket_components(
    members: DataFrame,
    kernel: TileKernel,
    stage: Stage,
    block_size: int = BLOCK_SIZE,
    hopeless: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, component)`` labels for the links that ``kernel`` finds within buckets.

    ``members`` must have bigint ``bucket`` and ``node`` columns, plus any the kernel reads.
    ``hopeless`` optionally selects members to prune from oversized buckets; they must provably
    have no link in that bucket.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    oversized = sizes.filter(F.col("n_rows") > block_size)
    n_blocks = F.ceil(F.col("n_rows") / (block_size * _FIRST_BLOCK_FRACTION))
    oversized = stage(oversized.withColumn("n_blocks", n_blocks))
    joined = join_lookup(members, oversized, ["bucket"], salt_by=["node"], how="left")
    tile = F.xxhash64("bucket", _block_id(F.col("n_blocks"))).alias("tile")
    kernel_cols = members.drop("bucket").columns
    components = connected_components(
        _link_tiles(joined.select(tile, *kernel_cols), kernel), stage
    )
    if oversized.isEmpty():
        return components

    candidates = joined.filter(F.col("n_blocks").isNotNull()).join(
        components, "node", "left"
    )
    candidates = stage(
        candidates.withColumn("component", F.coalesce("component", "node"))
    )
    if hopeless:
        candidates = candidates.join(
            stage(hopeless(candidates)), ["bucket", "node"], "anti"
        )
    cross_block_links = _link_tiles(
        _replicate_to_block_pairs(candidates, stage, block_size).select(
            "tile", *kernel_cols
        ),
        kernel,
    )
    return connected_components(components.unionByName(cross_block_links), stage)


def with_component_min(
    items: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Add ``group_first``, the minimum ``first`` per component, to ``items(node, first)``."""
    labelled = items.join(components, "node", "left")
    labelled = stage(labelled.withColumn("component", F.coalesce("component", "node")))
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("group_first"), F.count("*").alias("n_rows")
    )
    non_singletons = stage(groups.filter(F.col("n_rows") > 1))
    joined = join_lookup(
        labelled, non_singletons, ["component"], salt_by=["node"], how="left"
    )
    return joined.withColumn("group_first", F.coalesce("group_first", "first")).drop(
        "component"
    )


def _block_id(n_blocks: Column) -> Column:
    """Hash a node to a block that varies by bucket, so a cluster's blocks overlap across buckets."""
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)


def _replicate_to_block_pairs(
    members: DataFrame, stage: Stage, block_size: int
) -> DataFrame:
    """Replicate members to one tile per block pair, skipping pairs within the largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("main"),
        F.sum("count").alias("n_rows"),
    )
    layout = buckets.filter(F.col("main.count") < F.col("n_rows")).select(
        "bucket",
        "n_rows",
        F.col("main.component").alias("main_component"),
        F.ceil(F.col("main.count") / block_size).alias("n_main"),
        F.ceil((F.col("n_rows") - F.col("main.count")) / block_size).alias("n_loose"),
    )
    n_main = F.col("n_main")
    n_other = F.col("n_loose")
    in_main = F.col("component") == F.col("main_component")
    block = F.when(in_main, n_other + _block_id(n_main)).otherwise(_block_id(n_other))
    n_partners = F.when(in_main, n_other).otherwise(n_other + n_main)
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        join_lookup(members, stage(layout), ["bucket"], salt_by=["node"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("tile", tile)
    )


def _link_tiles(tiled: DataFrame, kernel: TileKernel) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Links]:
        for members in _rebatch_by_tile(batches):
            tiles = members["tile"].to_numpy()
            nodes = members["node"].to_numpy()
            offsets = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1], True])
            for left, right in kernel(members, offsets):
                yield nodes[left], nodes[right]

    by_tile = tiled.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(
        lambda batches: to_star_links(find_links(batches)), LINK_SCHEMA
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile spans two output tables."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_start:
            yield pa.Table.from_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
