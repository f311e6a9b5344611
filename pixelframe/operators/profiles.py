"""Data profiling for image tables: label distributions and pixel statistics.

Tasks pre-aggregate their images into counts and integer sums, so no pixel data is shuffled and the
statistics are exact regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pixelframe.functions.images import pixel_position
from pixelframe.functions.scores import is_valid_class
from pixelframe.functions.stacks import channel_planes, luma, iter_feature_batches
from pixelframe.functions.udfs import stack_udf
from pixelframe.partitioning import coalesce_for_partials
from pixelframe.schema import GRAY, MAX_SAMPLE, NUM_CLASSES, NUM_FEATURES
from pixelframe.sources.tables import class_lookup

_COLOUR_CHANNELS = ("red", "green", "blue")
_CHANNEL_SUMS_SCHEMA = StructType(
    [StructField("channel", StringType())]
    + [
        StructField(name, LongType())
        for name in ("n_values", "total", "squares", "low", "high")
    ]
)
_PIXEL_SUMS_SCHEMA = (
    "label bigint, feature_no int, n_images bigint, total bigint, squares bigint"
)
_WIDE_INTEGER = "decimal(38, 0)"


def label_distribution(images: DataFrame, class_names: DataFrame) -> DataFrame:
    """Return each class's count and proportion per ``collection``, including empty classes."""
    counts = [F.count_if(F.col("label") == label) for label in range(NUM_CLASSES)]
    return (
        images.groupBy("collection")
        .agg(
            F.array(*counts).alias("counts"),
            F.count_if(is_valid_class("label")).alias("n_labelled"),
            F.count("*").alias("n_all"),
        )
        .select("*", F.posexplode("counts").alias("label", "n_images"))
        .join(class_lookup(class_names), "label", "left")
        .select(
            "collection",
            F.col("label").cast("long"),
            "class_name",
            "n_images",
            F.try_divide("n_images", "n_labelled").alias("share"),
            (F.col("n_all") - F.col("n_labelled")).alias("n_unlabelled"),
        )
    )


def channel_profile(images: DataFrame) -> DataFrame:
    """Compute the mean, stddev and range of normalised pixel values per ``collection`` and channel.

    A colour image contributes to red, green and blue, and its luma contributes to gray.
    """
    return (
        images.select("collection", _channel_sums("image").alias("sums"))
        .select("collection", F.inline_outer("sums"))
        .filter(F.col("channel").isNotNull())
        .groupBy("collection", "channel")
        .agg(
            F.count("*").alias("n_images"),
            F.sum("n_values").alias("n_values"),
            F.sum("total").alias("total"),
            F.sum(F.col("squares").cast(_WIDE_INTEGER)).alias("squares"),
            (F.min("low") / MAX_SAMPLE).alias("min_value"),
            (F.max("high") / MAX_SAMPLE).alias("max_value"),
        )
        .select(
            "collection",
            "channel",
            "n_images",
            "n_values",
            *_mean_and_std("n_values"),
            "min_value",
            "max_value",
        )
    )


def class_pixel_sums(images: DataFrame) -> DataFrame:
    """Compute the image count, pixel sum and sum of squares per ``label`` and gray ``feature_no``.

    Images that are not 32 x 32 or have no valid label are skipped. Supports streaming input.
    """
    labelled_df = images.filter(is_valid_class("label")).select("label", "image")
    return (
        labelled_df.mapInArrow(_partial_pixel_sums, _PIXEL_SUMS_SCHEMA)
        .groupBy("label", "feature_no")
        .agg(*(F.sum(name).alias(name) for name in ("n_images", "total", "squares")))
    )


def mean_images(images: DataFrame) -> DataFrame:
    """Compute each class's mean grayscale image and standard deviation, one row per pixel."""
    return class_pixel_sums(images).select(
        "label",
        *pixel_position(F.col("feature_no")),
        "n_images",
        *_mean_and_std("n_images"),
    )


def pixel_quantiles(images: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute the named quantiles of each grayscale feature over the 32 x 32 images.

    A feature has only 256 possible values, so an exact histogram is smaller than a quantile sketch.
    """
    by_feature = Window.partitionBy("feature_no")
    candidates = {
        name: F.when(
            F.col("n_up_to") >= quantile * F.col("n_images"),
            F.col("level") / MAX_SAMPLE,
        )
        for name, quantile in quantiles.items()
    }
    return (
        coalesce_for_partials(images.select("image"))
        .mapInArrow(_partial_histograms, "feature_no int, level int, n bigint")
        .groupBy("feature_no", "level")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_up_to", F.sum("n").over(by_feature.orderBy("level")))
        .withColumn("n_images", F.sum("n").over(by_feature))
        .groupBy("feature_no", "n_images")
        .agg(*(F.min(value).alias(name) for name, value in candidates.items()))
    )


def _mean_and_std(count_col: str) -> list[Column]:
    # Integer arithmetic is exact, so constant values give 0 rather than a rounding error.
    n, total, squares = (
        F.col(name).cast(_WIDE_INTEGER) for name in (count_col, "total", "squares")
    )
    scaled_std = F.sqrt((n * squares - total * total).cast("double"))
    return [
        (F.col("total") / F.col(count_col) / MAX_SAMPLE).alias("mean_value"),
        (scaled_std / F.col(count_col) / MAX_SAMPLE).alias("std_value"),
    ]


@stack_udf(ArrayType(_CHANNEL_SUMS_SCHEMA))
def _channel_sums(stack: np.ndarray) -> pa.Array:
    planes = channel_planes(luma(stack))
    names = (GRAY,)
    if stack.shape[3] > 1:
        planes = np.hstack([channel_planes(stack), planes])
        names = (*_COLOUR_CHANNELS, GRAY)
    columns = [
        np.tile(names, len(stack)),
        np.full(planes.shape[:2], planes.shape[2]),
        planes.sum(axis=2, dtype=np.int64),
        np.square(planes, dtype=np.uint16).sum(axis=2, dtype=np.int64),
        planes.min(axis=2),
        planes.max(axis=2),
    ]
    sums = pa.StructArray.from_arrays(
        [column.ravel() for column in columns], _CHANNEL_SUMS_SCHEMA.names
    )
    return pa.ListArray.from_arrays(
        np.arange(len(stack) + 1, dtype=np.int32) * len(names), sums
    )


def _partial_pixel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_features = NUM_FEATURES[GRAY]
    counts, totals, squares = np.zeros((3, NUM_CLASSES, n_features), np.int64)
    for samples, labels in iter_feature_batches(batches, GRAY, "label"):
        for label in np.unique(labels):
            class_samples = samples[labels == label]
            counts[label] += len(class_samples)
            totals[label] += class_samples.sum(axis=0, dtype=np.int64)
            squares[label] += np.square(class_samples, dtype=np.uint16).sum(
                axis=0, dtype=np.int64
            )
    nonzero_idx = np.nonzero(counts)
    yield pa.record_batch(
        {
            "label": nonzero_idx[0],
            "feature_no": nonzero_idx[1].astype(np.int32),
            "n_images": counts[nonzero_idx],
            "total": totals[nonzero_idx],
            "squares": squares[nonzero_idx],
        }
    )


def _partial_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_levels = MAX_SAMPLE + 1
    bin_offsets = np.arange(NUM_FEATURES[GRAY]) * n_levels
    counts = np.zeros(len(bin_offsets) * n_levels, np.int64)
    for (samples,) in iter_feature_batches(batches, GRAY):
        counts += np.bincount((samples + bin_offsets).ravel(), minlength=len(counts))
    nonzero_bins = np.flatnonzero(counts).astype(np.int32)
    feature_no, level = np.divmod(nonzero_bins, n_levels)
    yield pa.record_batch(
        {"feature_no": feature_no, "level": level, "n": counts[nonzero_bins]}
    )
