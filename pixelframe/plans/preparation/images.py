"""Batch jobs that convert image layout, encoding and colour."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.images import (
    decoded_md5,
    encode_png,
    gray_png,
    image_digest,
    map_image,
    pixel_md5,
    planar_to_image,
    sample_sum,
    to_image,
)
from pixelframe.functions.sql import register_sql_functions
from pixelframe.functions.udfs import fuse_image_functions
from pixelframe.operators.image_tables import decode_and_route_uploads
from pixelframe.partitioning import repartition_small_input
from pixelframe.sources.png_folders import read_png_folders, write_png_folders
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder, store

BRIGHTNESS_BY_LABEL_SQL = """
    SELECT label,
           count(*) AS n_rows,
           count(brightness) AS n_readable,
           avg(brightness) AS mean_brightness,
           min(brightness) AS min_brightness,
           max(brightness) AS max_brightness
    FROM (
        SELECT label, channel_means(to_gray(to_image(image_data)))[0] AS brightness
        FROM {uploads}
    )
    GROUP BY label
"""


def planar_to_interleaved(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the planar images in interleaved layout. Malformed rows get null pixels."""
    metadata_cols = ["image_id", "label", "height", "width", "channels"]
    derived = fuse_image_functions(
        planar_to_image(), image=to_image, sample_sum=sample_sum
    )
    interleaved_df = (
        read_table(spark, data_dir, "planar_images")
        .withColumn("derived", derived)
        .select(*metadata_cols, "derived.image.pixels", "derived.sample_sum")
    )
    stored_df = store(interleaved_df, run_folder(spark, "interleaved", output))
    return stored_df.select(
        *metadata_cols, F.md5("pixels").alias("pixel_md5"), "sample_sum"
    )


def encode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw images as PNG, and add a round-trip checksum of the decoded pixels.

    Supports any image size. Malformed rows are kept with null values.
    """
    return (
        repartition_small_input(read_table(spark, data_dir, "planar_images"))
        .select("image_id", "label", encode_png(planar_to_image()).alias("image_data"))
        .select("*", decoded_md5())
    )


def decode_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and store the uploads. Unreadable ones go to ``part=quarantine`` with their status.

    Returns one row per upload, including duplicates. Size and digest are null unless the status
    is ok.
    """
    routed_df = decode_and_route_uploads(
        repartition_small_input(read_table(spark, data_dir, "png_images"))
    )
    stored_df = store(
        routed_df, run_folder(spark, "decoded", output), partition_by=["part"]
    )
    return stored_df.select(
        "image_id", "label", "status", *image_digest(F.col("image"))
    )


def grayscale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a grayscale PNG to each upload, with the digest and sum of its decoded pixels.

    No rows are dropped and no input columns are modified. Unreadable uploads get nulls.
    """
    decoded = fuse_image_functions("grayscale_data", image=to_image, total=sample_sum)
    return (
        repartition_small_input(read_table(spark, data_dir, "png_images"))
        .select(
            "image_id",
            "label",
            "image_data",
            gray_png("image_data").alias("grayscale_data"),
        )
        .withColumns(
            {"gray_md5": pixel_md5(decoded["image"]), "gray_sum": decoded["total"]}
        )
    )


def invert(picture: np.ndarray) -> np.ndarray:
    """Return the negative of an 8-bit image."""
    return 255 - picture


def map_images(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[np.ndarray], np.ndarray] = invert,
) -> DataFrame:
    """Apply an image-to-image function to each upload and encode the results as PNG.

    Inverts the images by default. Returns one row per upload; unreadable uploads get nulls.
    """
    return (
        repartition_small_input(read_table(spark, data_dir, "png_images"))
        .withColumn("mapped_data", encode_png(map_image("image_data", function)))
        .select(
            "image_id", "label", "mapped_data", *image_digest(to_image("mapped_data"))
        )
        .select(
            "image_id",
            "label",
            "height",
            "width",
            "channels",
            "mapped_data",
            "pixel_md5",
        )
    )


def sql_image_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL image functions and use them to aggregate brightness by label.

    Brightness is an image's mean grayscale value, from 0 to 1. Returns one row per distinct label,
    including null and labels with no matching class.
    """
    register_sql_functions(spark)
    return spark.sql(
        BRIGHTNESS_BY_LABEL_SQL,
        uploads=repartition_small_input(read_table(spark, data_dir, "png_images")),
    )


def export_and_read_png_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the uploads to one folder per class, and read them back as a DataFrame.

    Most image tools use this layout. Returns one row per file. IDs and labels are derived only
    from the paths, and uploads without a class are written to ``no_class``.
    """
    class_names_df = read_table(spark, data_dir, "class_names")
    output_dir = run_folder(spark, "png_folders", output)
    write_png_folders(
        read_table(spark, data_dir, "png_images"), class_names_df, output_dir
    )
    return read_png_folders(spark, output_dir, class_names_df).select(
        "image_id", "folder", "label", "n_bytes", *image_digest(F.col("image"))
    )
