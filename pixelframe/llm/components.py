"""Distributed connected components for graphs too large for a single machine.

Based on the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step is generalised to a union-find over a bounded
batch of links, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.joins import join_lookup
from pixelframe.llm.staging import Stage

Links = tuple[np.ndarray, np.ndarray]

LINK_SCHEMA = "node bigint, component bigint"
LINKS_PER_UNION = 500_000


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Label each linked node with its component's minimum node id, omitting that root node.

    ``links`` uses the ``to_star_links`` format: a ``node`` and a smaller node id, ``component``.
    """
    while True:
        by_node = links.distinct().repartition("node").sortWithinPartitions("node")
        links = stage(by_node.mapInArrow(_merge_links, LINK_SCHEMA))
        inner_nodes = stage(_inner_nodes(links))
        if inner_nodes.isEmpty():
            return links
        joined = join_lookup(
            links, inner_nodes, ["component"], salt_by=["node"], how="left"
        )
        links = joined.select(
            "node", F.coalesce("lowest", "component").alias("component")
        )


def to_star_links(links: Iterable[Links]) -> Iterator[pa.RecordBatch]:
    """Link each node to its component's minimum node id within each bounded batch of links."""
    buffered, n_buffered = [], 0
    for endpoints in links:
        buffered.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= LINKS_PER_UNION:
            yield _union_find(np.hstack(buffered))
            buffered, n_buffered = [], 0
    if n_buffered:
        yield _union_find(np.hstack(buffered))


def _inner_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that link to a smaller node and have at least one other link.

    If there are none, every component is a star.
    """
    upper = F.struct(
        F.col("node").alias("component"), F.col("component").alias("lower")
    )
    lower = F.struct(F.col("component"), F.lit(None).cast("long").alias("lower"))
    endpoints = links.select(F.inline(F.array(upper, lower))).groupBy("component")
    nodes = endpoints.agg(F.min("lower").alias("lowest"), F.count("*").alias("n_rows"))
    return nodes.filter(F.col("lowest").isNotNull() & (F.col("n_rows") > 1))


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_star_links(
        (batch["node"].to_numpy(), batch["component"].to_numpy()) for batch in batches
    )


def _union_find(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root], "component": nodes[parent[non_root]]}
    )
