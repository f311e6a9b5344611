"""Projections and unions of image tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions import png
from pixelframe.functions.features import gray_vector, with_digest
from pixelframe.functions.images import (
    with_pushdown_barrier,
    gray_png,
    has_model_size,
    inspect_png,
    is_well_formed,
    planar_to_image,
    to_image,
)
from pixelframe.functions.scores import is_valid_class
from pixelframe.functions.udfs import ImageFunction, fuse_image_functions
from pixelframe.schema import IMAGES, QUARANTINE


def as_labelled_images(
    df: DataFrame, image_col: str | int = 0, label_col: str | int = 1
) -> DataFrame:
    """Select two columns, by name or position, as ``image_data`` and ``label``."""
    return df.select(
        df[image_col].cast("binary").alias("image_data"),
        df[label_col].cast("long").alias("label"),
    )


def union_all(dfs: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Union one or more DataFrames without deduplicating or shuffling."""
    if not dfs:
        raise ValueError("there are no tables to pool")
    return reduce(DataFrame.unionByName if by_name else DataFrame.union, dfs)


def append_gray_features(
    df: DataFrame, image_col: Column | str = "image_data"
) -> DataFrame:
    """Append ``grayscale_data`` (a PNG) and ``features``, keeping all rows and existing columns."""
    derived = fuse_image_functions(
        image_col, grayscale_data=gray_png, features=gray_vector
    )
    return df.withColumn("derived", derived).select(*df.columns, "derived.*")


def build_feature_table(
    df: DataFrame, image_col: Column | str, feature_fn: ImageFunction
) -> DataFrame:
    """Return ``image_id``, ``label``, the ``features`` from ``feature_fn`` and their ``digest``."""
    features_df = df.withColumn("described", with_digest(feature_fn)(image_col))
    return features_df.select("image_id", "label", "described.*")


def decode_and_drop_invalid(df: DataFrame, source_col: Column | str) -> DataFrame:
    """Decode ``source_col`` to ``image`` and drop rows that fail to decode."""
    decoded_df = df.withColumn("image", with_pushdown_barrier(to_image(source_col)))
    return decoded_df.filter(F.col("image").isNotNull())


def decode_and_route_uploads(uploads: DataFrame) -> DataFrame:
    """Decode ``image_data`` to ``image``, adding its ``status`` and destination ``part``.

    Only quarantined rows keep their raw bytes, so that they can be inspected or retried.
    """
    is_readable = F.col("status") == png.OK
    return (
        uploads.withColumn("inspected", inspect_png("image_data"))
        .select(*uploads.columns, "inspected.*")
        .withColumn("image_data", F.when(~is_readable, F.col("image_data")))
        .withColumn("part", F.when(is_readable, IMAGES).otherwise(QUARANTINE))
    )


def select_labelled_images(raw_images: DataFrame) -> DataFrame:
    """Return ``image_id``, ``label`` and ``image`` for the raw rows that are valid for training.

    A valid row has a well-formed 32 x 32 colour image and a valid class label.
    """
    is_valid = (
        has_model_size()
        & (F.col("channels") == 3)
        & is_well_formed()
        & is_valid_class("label")
    )
    return raw_images.filter(is_valid).select(
        "image_id", "label", planar_to_image().alias("image")
    )
