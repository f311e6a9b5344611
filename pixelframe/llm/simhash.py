"""Near-duplicate document detection using SimHash with pigeonring filtering.

A fingerprint is split into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``n`` consecutive segments differs
in at most ``n * d / m`` bits (Qin and Xiao, "Pigeonring", 2018). The chain's prefix provides the
bucket keys, the remainder prunes candidate pairs within a bucket, and the remaining pairs are
verified by full Hamming distance. There are no false negatives. With the defaults, a fingerprint
has 24 keys of 32 bits each, so buckets stay small up to tens of billions of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.buckets import (
    BLOCK_SIZE,
    find_bucket_components,
    with_component_min,
)
from pixelframe.llm.buffers import as_bytes
from pixelframe.llm.columns import unique_column_name
from pixelframe.llm.components import Links
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.staging import persist_result, staging
from pixelframe.partitioning import broadcast_if_small, repartition_small_input

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASHES_PER_COUNT = 2**16 - 1


@dataclass(frozen=True)
class Pigeonring:
    """Similarity search for fingerprints within a Hamming distance of ``max_distance``.

    A longer ``key_chain`` produces more keys per fingerprint and smaller buckets. Neither
    ``key_chain`` nor ``n_segments`` affects the result.
    """

    max_distance: int = MAX_DISTANCE
    n_segments: int = 8
    key_chain: int = 5

    def __post_init__(self) -> None:
        if BITS % self.n_segments or not 0 < self.key_chain <= self.n_segments:
            raise ValueError(
                f"segments must divide {BITS} bits, and the key chain must fit them"
            )
        if not 0 <= self.max_distance < self.n_segments:
            raise ValueError("the ring needs more segments than bits may differ")

    def budget(self, chain_length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``chain_length`` segments."""
        return chain_length * self.max_distance // self.n_segments

    def key_masks(self) -> Iterator[tuple[int, int]]:
        """Yield each start segment and its exact-match bitmask, per allowed mismatch pattern."""
        prefix = range(self.key_chain)
        for mismatches in combinations(prefix, self.budget(self.key_chain)):
            if all(n <= self.budget(step + 1) for n, step in enumerate(mismatches, 1)):
                for start in range(self.n_segments):
                    yield start, self._mask(
                        start, [step for step in prefix if step not in mismatches]
                    )

    def links(self, members: pa.Table, offsets: np.ndarray) -> Iterator[Links]:
        """Yield the matching row pairs within each tile, in batches of equal row distance."""
        fingerprints = members["node"].to_numpy().view(np.uint64)
        starts = members["start"].to_numpy()
        chains = self._longest_chains()
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        rows = np.arange(len(fingerprints))
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < tile_ends[rows]]
            left = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + gap]
            for budget, masks in chains.items():
                is_candidate = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[np.bitwise_count(diff_bits) <= self.max_distance]
            yield left, left + gap

    def _longest_chains(self) -> dict[int, np.ndarray]:
        """Map each budget to its longest chain's mask per start. Bucket keys cover budget 0."""
        segments = range(self.n_segments)
        return {
            self.budget(length): np.array(
                [self._mask(s, range(length)) for s in segments], np.uint64
            )
            for length in segments
            if self.budget(length)
        }

    def _mask(self, start: int, steps: list[int] | range) -> int:
        width = BITS // self.n_segments
        return sum(
            (2**width - 1) << ((start + step) % self.n_segments * width)
            for step in steps
        )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    A bit is set if it is set in the XXH64 of over half the word shingles, with A-Z lowercased. A
    text shorter than a shingle is treated as one shingle. Null texts and texts without words
    hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(value.as_py(), shingle_words) for value in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: Pigeonring = Pigeonring(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``is_first`` per document.

    ``component_id`` is the lowest id in the connected component, where edges join fingerprints
    within ``ring.max_distance`` bits. ``is_first`` marks the minimum ``key`` in each group; keys
    sort by id (nulls last), then by text hash. Null texts and texts without words share fingerprint
    0 and therefore one group. Duplicate rows are preserved, other columns are ignored, and empty
    input yields no rows.
    """
    texts = repartition_small_input(documents.select("doc_id", "text"))
    node = simhash("text", shingle_words)
    fingerprints = persist_result(
        texts.select(_row_key().alias("key"), node.alias("node")), "simhashes"
    )
    with staging(documents.sparkSession, "simhash-search") as stage:
        by_node = fingerprints.groupBy("node")
        nodes = stage(
            by_node.agg(F.min("key").alias("first"), F.count("*").alias("n_rows"))
        )
        components = find_bucket_components(
            _assign_buckets(nodes, ring), ring.links, stage, block_size
        )
        groups = with_component_min(nodes, components, stage)
        is_unique_first = (F.col("n_rows") == 1) & (
            F.col("first") == F.col("group_first")
        )
        groups = persist_result(
            groups.filter(~is_unique_first).drop("first"), "simhash-groups"
        )
    first_key = F.coalesce("group_first", "key")
    return join_lookup(
        fingerprints, groups, ["node"], salt_by=["key"], how="left"
    ).select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        first_key.doc_id.alias("component_id"),
        "key",
        (F.col("key") == first_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: Pigeonring = Pigeonring(),
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Exactly one row is kept per group, even with duplicate rows or tied ids. Null ids sort last, and
    texts without words form one group.
    """
    key_counts = (
        find_near_duplicate_groups(documents, shingle_words, ring)
        .groupBy("key", "is_first")
        .count()
    )
    duplicate_keys = persist_result(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus-documents",
    )

    key_col = unique_column_name(documents, "key")
    keyed_df = documents.withColumn(key_col, _row_key())
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys),
        keyed_df[key_col] == duplicate_keys["key"],
        "anti",
    )
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_df = keyed_df.join(
            broadcast_if_small(tied_keys), keyed_df[key_col] == tied_keys["key"], "semi"
        )
        deduped_df = deduped_df.union(tied_df.dropDuplicates([key_col]))
    return deduped_df.drop(key_col)


def _row_key() -> Column:
    is_null_id = F.col("doc_id").isNull().alias("without_id")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash"))


def _assign_buckets(nodes: DataFrame, ring: Pigeonring) -> DataFrame:
    keys = []
    for mask_index, (start, mask) in enumerate(ring.key_masks()):
        masked_bits = F.col("node").bitwiseAND(int(np.uint64(mask).view(np.int64)))
        bucket = F.xxhash64(F.lit(mask_index), masked_bits).alias("bucket")
        keys.append(F.struct(bucket, F.lit(start).cast("tinyint").alias("start")))
    return repartition_small_input(nodes.select("node")).select(
        "node", F.inline(F.array(*keys))
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
