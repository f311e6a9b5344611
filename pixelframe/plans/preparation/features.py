"""Jobs that extract feature arrays and vectors from images and create train/test splits.

The arrays are too long to display, so jobs report checksums that verify their values and order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.features import (
    DIGEST_SUMS,
    dense_values,
    dense_vector,
    extract_vector,
    feature_digest,
    feature_vector,
    flat_samples,
    gray_vector,
    normalized_samples,
    weighted_sum,
)
from pixelframe.functions.images import planar_to_image
from pixelframe.operators.image_tables import (
    append_gray_features,
    as_labelled_images,
    build_feature_table,
)
from pixelframe.operators.split import (
    DEFAULT_SPLIT_WEIGHTS,
    assign_splits,
    assign_splits_without_key,
)
from pixelframe.partitioning import repartition_small_input
from pixelframe.schema import MAX_SAMPLE, SEED
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder, store


def flatten_pixels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw images as unscaled integer ``samples``, row-major with interleaved channels.

    One row per raw image, read back from the output table. Checksums are null for malformed images.
    """
    raw = repartition_small_input(read_table(spark, data_dir, "planar_images"))
    flattened = build_feature_table(
        raw, planar_to_image(), flat_samples
    ).withColumnRenamed("features", "samples")
    return store(flattened, run_folder(spark, "flat_samples", output)).select(
        "image_id",
        "label",
        F.col("digest.n_features").alias("n_samples"),
        F.col("digest.feature_sum").cast("long").alias("sample_sum"),
        "digest.weighted_sum",
    )


def normalize_pixels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw images of any size as flat arrays scaled to [0, 1].

    Values are always divided by 255, regardless of the image's own range. Malformed rows get null.
    """
    raw = read_table(spark, data_dir, "planar_images")
    normalized = build_feature_table(
        repartition_small_input(raw), planar_to_image(), normalized_samples
    )
    stored = store(normalized, run_folder(spark, "normalized", output))
    return stored.select("image_id", "label", "digest.*")


def assemble_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the embeddings as dense vectors. Arrays that are invalid classifier input get null."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        F.col("label").cast("long"),
        dense_vector(F.col("embedding")).alias("features"),
    )
    values = dense_values(F.col("features"))
    return store(vectors, run_folder(spark, "vectors", output)).select(
        "vec_id",
        "label",
        F.array_size(values).alias("n_features"),
        F.element_at(values, 1).alias("first_feature"),
        F.element_at(values, -1).alias("last_feature"),
        weighted_sum(F.transform(values, F.abs)).alias("weighted_abs_sum"),
    )


def rgb_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each upload's pixel values as a normalised vector: 3,072 features for 32 x 32 RGB.

    Images are not resized or converted, so vector length depends on image shape. Unreadable uploads
    get null.
    """
    folder = run_folder(spark, "rgb_features", output)
    return _store_vectors(spark, data_dir, feature_vector, folder)


def gray_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each upload's grayscale values as a normalised vector: 1,024 features at 32 x 32.

    Images are not resized, so vector length depends on image size. Unreadable uploads get null.
    """
    folder = run_folder(spark, "gray_features", output)
    return _store_vectors(spark, data_dir, gray_vector, folder)


def append_derived_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a grayscale PNG and grayscale ``features`` to the uploads, then write and return them.

    All input rows and columns are preserved. Features are returned as an array, then its checksums.
    """
    enriched = append_gray_features(
        repartition_small_input(read_table(spark, data_dir, "png_images"))
    )
    stored = store(enriched, run_folder(spark, "derived_columns", output))
    features_df = stored.withColumn("features", dense_values(F.col("features")))
    return features_df.select("*", *feature_digest(F.col("features")))


def mean_per_channel(picture: np.ndarray) -> np.ndarray:
    """Return the mean normalised pixel value for each channel of an image."""
    return picture.mean(axis=(0, 1)) / MAX_SAMPLE


def extract_features(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[np.ndarray], Sequence[float]] = mean_per_channel,
) -> DataFrame:
    """Apply a custom feature extractor to each readable upload and return one row per feature."""
    return (
        repartition_small_input(read_table(spark, data_dir, "png_images"))
        .withColumn("values", dense_values(extract_vector("image_data", function)))
        .select(
            "image_id",
            "label",
            F.posexplode_outer("values").alias("feature_no", "feature_value"),
        )
        .filter(F.col("feature_no").isNotNull())
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shares: Mapping[str, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Write the uploads, with all columns, to ``side=train`` and ``side=test`` partitions.

    The split is not stratified. Assignment depends only on the seed and ``image_id``, so a retried
    upload cannot leak across splits.
    """
    split_df = assign_splits(
        read_table(spark, data_dir, "png_images"), ["image_id"], shares, seed
    )
    stored = store(split_df, run_folder(spark, "split", output), partition_by=["side"])
    return stored.select("image_id", "label", "side")


def split_keyless_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shares: Mapping[str, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Write only the uploads' ``image_data`` and ``label`` to ``side=train`` and ``side=test``.

    No key is needed. Rows are assigned independently, so duplicates are kept and may span splits.
    """
    images = as_labelled_images(
        read_table(spark, data_dir, "png_images"), "image_data", "label"
    )
    split_df = assign_splits_without_key(images, shares, seed)
    stored = store(
        split_df, run_folder(spark, "keyless_split", output), partition_by=["side"]
    )
    return stored.select(F.md5("image_data").alias("data_md5"), "label", "side")


def _store_vectors(
    spark: SparkSession, data_dir: str, vector: Callable, folder: str
) -> DataFrame:
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    stored = store(build_feature_table(uploads, "image_data", vector), folder)
    return stored.select("image_id", "label", *DIGEST_SUMS)
