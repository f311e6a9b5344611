"""Stratified sampling with an exact size per class."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.draws import uniform_draw
from pixelframe.functions.scores import is_valid_class
from pixelframe.schema import SEED
from pixelframe.sources.workspace import materialize

_N_BUCKETS = 1 << 16


def stratified_sample(
    df: DataFrame, key: Sequence[str], fraction: Fraction, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``ceil(n * fraction)`` of each class's n rows, adding n as ``class_size``.

    Selects the rows with the lowest pseudo-random values, derived from their unique key. Sorting a
    whole class would run in a single task, so a histogram first locates the bucket containing the
    class's cutoff, and only that bucket is sorted. The full rows are filtered without a shuffle.
    Both broadcast tables have one row per class.
    """
    if not isinstance(fraction, Fraction) or not 0 < fraction <= 1:
        raise ValueError("the share must be a Fraction above 0 and at most 1")
    draw = uniform_draw(key, seed, "sample")
    keyed_df = df.filter(is_valid_class("label")).withColumn(
        "ticket", F.struct(draw.alias("draw"), *key)
    )
    bucket = F.floor(F.col("ticket.draw") * _N_BUCKETS).alias("band")
    sort_keys_df = materialize(keyed_df.select("label", bucket, "ticket"), "tickets")

    by_class = Window.partitionBy("label")
    numerator, denominator = fraction.as_integer_ratio()
    sample_size = F.expr(
        f"(class_size * {numerator} + {denominator - 1}) div {denominator}"
    )
    preceding_count = F.sum("count").over(by_class.orderBy("band")) - F.col("count")
    cutoff_buckets_df = (
        sort_keys_df.groupBy("label", "band")
        .count()
        .withColumn("class_size", F.sum("count").over(by_class))
        .withColumn("still_wanted", sample_size - preceding_count)
        .filter(F.col("still_wanted").between(1, F.col("count")))
    )
    cutoffs_df = (
        sort_keys_df.join(F.broadcast(cutoff_buckets_df), ["label", "band"])
        .withColumn("place", F.row_number().over(by_class.orderBy("ticket")))
        .filter(F.col("place") == F.col("still_wanted"))
        .select("label", "class_size", F.col("ticket").alias("last_ticket"))
    )
    return (
        keyed_df.join(F.broadcast(cutoffs_df), "label")
        .filter(F.col("ticket") <= F.col("last_ticket"))
        .select(*df.columns, "class_size")
    )
