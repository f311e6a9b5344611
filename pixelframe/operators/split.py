"""Reproducible splits. A row's split depends only on the seed and its key, and needs no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.draws import uniform_draw
from pixelframe.schema import SEED, TEST, TRAIN

DEFAULT_SPLIT_WEIGHTS = {TRAIN: 0.8, TEST: 0.2}

_DUPLICATES_PER_TASK = 50_000


def assign_splits(
    df: DataFrame,
    key: Sequence[str],
    weights: Mapping[str | int, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = SEED,
    output_col: str = "side",
) -> DataFrame:
    """Add a column assigning each key to a split, with probabilities proportional to ``weights``.

    Different ``output_col`` names produce independent assignments.
    """
    if not key:
        raise ValueError("name a key column, or use assign_sides_without_key")
    if not weights or min(weights.values()) < 0 or not sum(weights.values()) > 0:
        raise ValueError("shares must not be negative, and must not all be zero")
    bounds = list(accumulate(weights.values()))
    draw = uniform_draw(key, seed, output_col)
    split_idx = sum(
        ((draw >= bound / bounds[-1]).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    return df.withColumn(output_col, F.lit(list(weights))[split_idx])


def assign_splits_without_key(
    df: DataFrame,
    weights: Mapping[str | int, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = SEED,
    output_col: str = "side",
) -> DataFrame:
    """Assign each row to a split independently, so duplicates may end up in different splits.

    Each row is keyed by its content hash and its index among its duplicates. Counting duplicates
    takes one shuffle, and makes the result independent of row order, partitioning and task retries.
    """
    counts_df = df.select(F.struct("*").alias("row")).groupBy("row").count()
    start = F.col("first")
    last_idx = F.col("count") - 1
    chunk_starts = F.explode(
        F.sequence(F.lit(0), last_idx, F.lit(_DUPLICATES_PER_TASK))
    )
    chunks = counts_df.withColumn("first", chunk_starts)
    is_skewed = last_idx >= _DUPLICATES_PER_TASK
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.filter(~is_skewed).union(
        chunks.filter(is_skewed).repartition(parallelism, start)
    )
    copy_no = F.explode(
        F.sequence(start, F.least(start + _DUPLICATES_PER_TASK - 1, last_idx))
    )
    keyed_df = chunks.select(
        "row", F.xxhash64("row").alias("content"), copy_no.alias("copy_no")
    )
    split_df = assign_splits(keyed_df, ["content", "copy_no"], weights, seed)
    return split_df.select("row.*", F.col("side").alias(output_col))


def assign_folds(
    df: DataFrame, key: Sequence[str], n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, with equal probability for each fold."""
    return assign_splits(df, key, dict.fromkeys(range(n_folds), 1), seed, "fold")


def id_ranges(
    id_col: str, min_id: int | None, max_id: int | None, n_ranges: int
) -> list[Column]:
    """Return predicates for ascending, disjoint ranges that cover ``min_id`` through ``max_id``."""
    if min_id is None:
        return []
    bounds = sorted(
        {min_id + (max_id - min_id + 1) * i // n_ranges for i in range(n_ranges + 1)}
    )
    return [
        F.col(id_col).between(low, high - 1) for low, high in zip(bounds, bounds[1:])
    ]


def split_by_id_range(df: DataFrame, id_col: str, n_batches: int) -> list[DataFrame]:
    """Split the rows into batches by ascending id. Each range filter is pushed down to the scan."""
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    return [
        df.filter(predicate)
        for predicate in id_ranges(id_col, min_id, max_id, n_batches)
    ]
