"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Chunks are processed longest first, and each is assigned to the open sequence, of any length, with
the least free space that fits it. If none fits, a new sequence is opened at the length with the
lowest cost per token. Finally, each sequence is downsized to the cheapest length that holds its
contents (Crainic et al., 2011).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.columns import indexes
from pixelframe.llm.staging import persist_result

CHUNKS_PER_SHARD = 8192

_SHARD_ID_BITS = 32
_CHUNK_COLUMNS = ["doc_id", "token_start", "n_tokens"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, token_start bigint, n_tokens bigint, "
    "sequence_id bigint, position bigint, capacity bigint, sequence_tokens bigint"
)


def sequence_cost(length: int) -> float:
    """Return a sequence's training cost in tokens: fixed overhead, length and attention."""
    return 128 + length + length**2 / 32768


DEFAULT_COSTS = {
    length: sequence_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}


def pack(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every token of ``lengths(doc_id, n_tokens)`` to a training sequence.

    ``costs`` maps each allowed sequence length to its cost. Returns one row per chunk:
    ``n_tokens`` tokens from ``token_start`` in ``doc_id`` are placed at ``position`` in
    ``sequence_id``, which uses ``sequence_tokens`` of its ``capacity``. Only documents over the
    maximum length are split. Chunks are hash-partitioned into shards of about ``pieces_per_shard``
    that are packed independently, so the result depends only on the input rows.

    A document with a null or non-positive length gets one row with zero tokens and a null sequence.
    Duplicate rows and null ids are all packed, ties are broken by lowest id, and other columns are
    ignored. Empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError("name at least one sequence length, and only positive ones")
    costs, max_length = dict(costs), max(costs)
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.transform(
        indexes(F.ceil(total / max_length)), lambda index: index * max_length
    )
    chunks = lengths.select(
        F.col("doc_id").cast("long"),
        total.alias("total"),
        F.explode_outer(starts).alias("start"),
    )
    start = F.coalesce("start", F.lit(0))
    size = F.least(F.col("total") - start, F.lit(max_length))
    chunks = chunks.select("doc_id", start.alias("token_start"), size.alias("n_tokens"))
    chunks = persist_result(chunks.groupBy(chunks.columns).count(), "pieces")
    n_shards = math.ceil(
        (chunks.agg(F.sum("count")).first()[0] or 1) / pieces_per_shard
    )
    shards = _distribute_to_shards(chunks, n_shards).groupBy("shard")
    return shards.applyInArrow(
        lambda table: _pack_shard(table, costs), _PLACEMENT_SCHEMA
    )


def build_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int
) -> DataFrame:
    """Build the sequences that ``pack`` planned from ``encoded(doc_id, token_ids)``.

    Returns one row per ``sequence_id`` with its padded ``token_ids``, plus the ``doc_ids`` and
    ``positions`` of its chunks for attention masks. Each ``doc_id`` must be non-null and identify
    a single text.
    """
    doc_tokens = encoded.select("doc_id", "token_ids").dropDuplicates(["doc_id"])
    start, size = (F.col(name).cast("int") for name in ("token_start", "n_tokens"))
    chunk = F.struct(
        "position", "doc_id", F.slice("token_ids", start + 1, size).alias("ids")
    )
    sequences = (
        placements.filter("n_tokens > 0")
        .join(doc_tokens, "doc_id")
        .groupBy(
            "sequence_id",
            (F.col("capacity") - F.col("sequence_tokens")).alias("n_padding"),
        )
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
    )
    padding = F.array_repeat(F.lit(pad_id), F.col("n_padding").cast("int"))
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.position").alias("positions"),
    )


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each chunk's sequence index and position. ``sizes`` must be sorted descending."""
    sequences, positions, loads = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit = bisect_left(open_sequences, (size, 0))
        if best_fit < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit)
        else:
            # Cost per token only counts capacity that the remaining chunks could fill.
            _, free_space = min(
                (c / min(n, remaining_tokens), n) for n, c in costs.items() if n >= size
            )
            sequence = len(loads)
            loads.append(0)
        sequences.append(sequence)
        positions.append(loads[sequence])
        loads[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    return sequences, positions


def _distribute_to_shards(chunks: DataFrame, n_shards: int) -> DataFrame:
    """Spread each chunk's ``count`` round-robin over shards, as one row of ``copies`` per shard."""
    n_target_shards = F.least("count", F.lit(n_shards))
    first_shard = F.pmod(
        F.xxhash64("doc_id", "token_start", "n_tokens"), F.lit(n_shards)
    )
    return chunks.withColumn("turn", F.explode(indexes(n_target_shards))).select(
        *_CHUNK_COLUMNS,
        ((first_shard + F.col("turn")) % n_shards).alias("shard"),
        F.ceil((F.col("count") - F.col("turn")) / n_shards).alias("copies"),
    )


def _pack_shard(chunks: pa.Table, costs: dict[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    first_sequence_id = chunks["shard"][0].as_py() << _SHARD_ID_BITS
    row_indices = np.repeat(np.arange(len(chunks)), chunks["copies"])
    chunks = chunks.select(_CHUNK_COLUMNS).take(row_indices).sort_by(sort_keys)
    sizes = [size for size in chunks["n_tokens"].to_pylist() if size]
    sequences, positions = np.array(best_fit_decreasing(sizes, costs), np.int64)
    loads = np.bincount(sequences, sizes).astype(np.int64)
    capacities = [
        min((c, n) for n, c in costs.items() if n >= load)[1] for load in loads
    ]
    placements = {
        "sequence_id": sequences + first_sequence_id,
        "position": positions,
        "capacity": np.array(capacities, np.int64)[sequences],
        "sequence_tokens": loads[sequences],
    }
    null_padding = pa.nulls(len(chunks) - len(sizes), pa.int64())
    for name, values in placements.items():
        chunks = chunks.append_column(name, pa.chunked_array([values, null_padding]))
    return chunks
