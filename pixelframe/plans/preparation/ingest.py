"""Jobs that ingest pickled batch files into image tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.features import DIGEST_SUMS, gray_vector, with_digest
from pixelframe.functions.images import (
    decoded_md5,
    encode_png,
    gray_png,
    image_digest,
    planar_to_image,
    sample_sum,
)
from pixelframe.functions.udfs import fuse_image_functions
from pixelframe.operators.batch_store import BatchStore
from pixelframe.operators.current_images import CurrentImages
from pixelframe.operators.image_tables import (
    as_labelled_images,
    decode_and_drop_invalid,
    union_all,
)
from pixelframe.operators.split import split_by_id_range
from pixelframe.partitioning import repartition_small_input
from pixelframe.sources import batch_files, pickles
from pixelframe.sources.batch_files import (
    file_id_from_name,
    select_images,
    store_records,
)
from pixelframe.sources.filesystem import escape_glob
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder, store


def ingest_batch_folders(
    spark: SparkSession,
    paths: Sequence[str],
    output: str | None = None,
    file_id: Column | None = None,
    delivered_as: DataFrame | None = None,
) -> DataFrame:
    """Ingest the batch files under the given paths into a single table of PNGs and labels.

    Images are written to the ``part=images`` partition of the output folder. Invalid files are
    recorded in ``part=quarantine`` with their path and error message.
    """
    files_df = batch_files.read_batch_files(spark, paths, file_id, delivered_as)
    output_dir = run_folder(spark, "image_table", output)
    return select_images(store_records(batch_files.png_records(files_df), output_dir))


def stage_deliveries(spark: SparkSession, data_dir: str) -> dict:
    """Unpack the ``batch_files`` table into a new shared staging folder for file-based jobs.

    Returns the ``paths``, ``file_id`` and ``delivered_as`` keyword arguments for those jobs.
    """
    deliveries_df = read_table(spark, data_dir, "batch_files")
    staging_dir = run_folder(spark, "deliveries")
    batch_files.unpack_deliveries(deliveries_df, staging_dir)
    paths = [escape_glob(staging_dir)]
    return {
        "paths": paths,
        "file_id": file_id_from_name(),
        "delivered_as": deliveries_df,
    }


def scan_image_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the validation status and summary statistics of each delivered file.

    Returns one row per delivery, including redeliveries. Counts are null for rejected files, which
    are also recorded in ``part=quarantine`` with their error message.
    """
    files_df = batch_files.read_batch_files(spark, **stage_deliveries(spark, data_dir))
    stored_df = store_records(
        batch_files.scan_batches(files_df), run_folder(spark, "scan", output)
    )
    return batch_files.select_outcomes(stored_df).select(
        "file_id", "file_path", "status", "n_images", "n_labelled", "sample_sum"
    )


def explode_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row of raw planar pixels per image, so downstream jobs need not parse the files.

    ``pos`` is the zero-based index within a file. Labels are unchanged. Invalid files produce no
    image rows.
    """
    files_df = read_table(spark, data_dir, "batch_files").select(
        "file_id", "file_path", "file_data"
    )
    stored_df = store_records(
        batch_files.batch_records(files_df), run_folder(spark, "planar", output)
    )
    return select_images(stored_df).select(
        "file_id",
        "pos",
        "file_path",
        "label",
        F.md5("image.planes").alias("planar_md5"),
    )


def ingest_image_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each delivered image as a labelled PNG, and return it with its decoded pixel checksum.

    Redelivered files and identical images are not deduplicated. Invalid files produce no image
    rows.
    """
    images_df = ingest_batch_folders(
        spark, output=output, **stage_deliveries(spark, data_dir)
    )
    return images_df.select("file_id", "pos", "label", "image_data", decoded_md5())


def project_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily project the delivered images to ``image_data`` and ``label`` without storing them."""
    files_df = read_table(spark, data_dir, "batch_files").select("file_id", "file_data")
    images_df = select_images(
        batch_files.png_records(repartition_small_input(files_df))
    )
    return as_labelled_images(images_df, "image_data", "label")


def union_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, n_waves: int = 3
) -> DataFrame:
    """Write each ``file_id`` range of deliveries to its own table, and return their union.

    This combines separate ingests for training without copying data. Duplicates are kept.
    """
    deliveries_df = read_table(spark, data_dir, "batch_files").drop("collection")
    output_dir = run_folder(spark, "batch_tables", output)
    image_dfs = [
        select_images(
            store_records(
                batch_files.png_records(split_df), f"{output_dir}/wave_{index}"
            )
        )
        for index, split_df in enumerate(
            split_by_id_range(deliveries_df, "file_id", n_waves) or [deliveries_df]
        )
    ]
    return union_all(image_dfs).select("file_id", "pos", "label", decoded_md5())


def build_gray_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table: ``image_data``, ``label``, ``grayscale_data`` and ``features``.

    All three derived columns are computed from the raw samples to avoid intermediate PNG decoding.
    """
    files_df = read_table(spark, data_dir, "batch_files").select(
        "file_id", "file_path", "file_data"
    )
    derived = fuse_image_functions(
        "image",
        image_data=encode_png,
        grayscale_data=gray_png,
        gray=with_digest(gray_vector),
    )
    records_df = (
        batch_files.balanced_records(repartition_small_input(files_df))
        .withColumn("derived", derived)
        .select("*", "derived.image_data", "derived.grayscale_data", "derived.gray.*")
        .drop("image", "derived")
    )
    stored_df = select_images(
        store_records(records_df, run_folder(spark, "gray_feature_table", output))
    )
    gray_md5 = decoded_md5("grayscale_data").alias("gray_md5")
    return stored_df.select("file_id", "pos", "label", gray_md5, *DIGEST_SUMS)


def union_image_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union batch files, planar images and uploads into one decoded table, keeping duplicates.

    ``origin``, ``source_id`` and ``pos`` record each image's lineage. Invalid files, malformed
    rows and unreadable uploads are dropped.
    """

    def decode_source(
        df: DataFrame, origin: str, id_col: str, pos: Column, image: Column
    ) -> DataFrame:
        lineage_cols = [
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("source_id"),
            pos.alias("pos"),
        ]
        return decode_and_drop_invalid(df, image).select(
            *lineage_cols, "label", "image"
        )

    files_df = read_table(spark, data_dir, "batch_files").select("file_id", "file_data")
    planar_df, uploads_df = (
        read_table(spark, data_dir, name) for name in ("planar_images", "png_images")
    )
    batch_images_df = select_images(batch_files.balanced_records(files_df))
    combined_df = union_all(
        [
            decode_source(
                batch_images_df, "batch", "file_id", F.col("pos"), F.col("image")
            ),
            decode_source(planar_df, "planar", "image_id", F.lit(0), planar_to_image()),
            decode_source(uploads_df, "png", "image_id", F.lit(0), F.col("image_data")),
        ]
    )
    stored_df = store(combined_df, run_folder(spark, "pooled_images", output))
    return stored_df.select(
        "origin", "source_id", "pos", "label", *image_digest(F.col("image"))
    )


def resume_batch_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt an ingest halfway, resume it, and return a per-file audit of the stored data.

    The first run stops after one commit, the second completes the ingest, and the third is a
    no-op. Each run reopens the store and relies only on persisted state.
    """
    staging_dir = run_folder(spark, "deliveries")
    output_dir = run_folder(spark, "batch_store", output)
    n_files = batch_files.unpack_deliveries(
        read_table(spark, data_dir, "batch_files"), staging_dir
    )
    files_per_commit = max(1, math.ceil(n_files / 2))
    paths = [escape_glob(staging_dir)]
    file_id = file_id_from_name()
    BatchStore(spark, output_dir).load_folders(
        paths, file_id, files_per_commit=files_per_commit, max_commits=1
    )
    while BatchStore(spark, output_dir).load_folders(paths, file_id):
        pass

    batch_store = BatchStore(spark, output_dir)
    file_stats_df = (
        batch_store.images()
        .select("file_id", sample_sum("image_data").alias("sample_sum"))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_images"), F.sum("sample_sum").alias("sample_sum"))
    )
    status = F.when(F.col("status") == pickles.OK, "loaded").otherwise("rejected")
    return (
        batch_store.outcomes()
        .select("file_id", status.alias("status"), "run_no")
        .join(file_stats_df, "file_id", "left")
        .fillna(0, ["n_images", "sample_sum"])
        .select("file_id", "status", "n_images", "sample_sum", "run_no")
    )


def upsert_redelivered_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, n_waves: int = 3
) -> DataFrame:
    """Upsert deliveries, one ``file_id`` range at a time, into a table of current images per path.

    A newer valid version replaces all images for its path, so a version with fewer images deletes
    rows. The result is read back from the stored table.
    """
    table = CurrentImages(spark, run_folder(spark, "current_images", output))
    for split_df in split_by_id_range(
        read_table(spark, data_dir, "batch_files"), "file_id", n_waves
    ):
        table.merge(split_df)
    return table.read().select("file_path", "pos", "file_id", "label", decoded_md5())
