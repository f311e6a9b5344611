"""Backfills that replay the input tables of a data directory through streaming jobs in chunks.

The job stops after each chunk and resumes from its checkpoint, as it does in scheduled runs. To
resume an interrupted backfill, call it again with the same ``output``. Once it completes, the job
can consume live data from ``<output>/inbox``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.features import DIGEST_SUMS
from pixelframe.functions.images import decoded_md5
from pixelframe.partitioning import input_bytes
from pixelframe.schema import SEED
from pixelframe.sources.batch_files import file_id_from_name, unpack_deliveries
from pixelframe.sources.filesystem import escape_glob, glob, make_folder, move
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder
from pixelframe.streaming.aggregates import DailyAccuracy, NaiveBayesUpdate
from pixelframe.streaming.appends import (
    BatchFileIngest,
    GrayFeatureIngest,
    UploadScoring,
)
from pixelframe.streaming.job import StreamJob

N_CHUNKS = 3

_INPUT_BYTES_PER_STATE_PARTITION = 4 << 30


def stream_ingest_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the delivered batch files into a table of PNGs and labels.

    Returns one row per image in each valid file. Invalid files are quarantined without failing the
    stream.
    """
    job = BatchFileIngest(
        spark,
        *_inbox_and_output_folders(spark, "batch_stream", output),
        file_id_from_name(),
    )
    deliveries = read_table(spark, data_dir, "batch_files")
    job.delivered_as.replace(deliveries)
    chunk_dir = F.concat(F.lit("piece="), _random_chunk_no())
    _run_backfill(job, lambda folder: unpack_deliveries(deliveries, folder, chunk_dir))
    return job.read().select("file_id", "pos", "label", decoded_md5())


def stream_gray_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the uploads into a grayscale feature table with one row per readable image."""
    job = GrayFeatureIngest(
        spark, *_inbox_and_output_folders(spark, "feature_stream", output)
    )
    features = backfill(job, read_table(spark, data_dir, "png_images"))
    return features.select("image_id", "label", *DIGEST_SUMS)


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = "gray_small",
) -> DataFrame:
    """Score the upload stream with a stored forest and write a table of predictions.

    Returns one row per upload, including duplicates. The prediction is null unless the image is
    readable and 32 x 32.
    """
    nodes = read_table(spark, data_dir, "forest_nodes")
    job = UploadScoring(
        spark,
        *_inbox_and_output_folders(spark, "score_stream", output),
        nodes,
        model_name,
    )
    return backfill(job, read_table(spark, data_dir, "png_images"))


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the prediction log into a table of daily accuracy per scenario."""
    job = DailyAccuracy(
        spark, *_inbox_and_output_folders(spark, "daily_accuracy", output)
    )
    return backfill(job, read_table(spark, data_dir, "predictions"))


def stream_naive_bayes_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a stored naive Bayes model from the upload stream.

    Returns one row per observed class and grayscale feature. Earlier images are never reprocessed.
    """
    job = NaiveBayesUpdate(
        spark, *_inbox_and_output_folders(spark, "naive_bayes", output)
    )
    return backfill(job, read_table(spark, data_dir, "png_images"))


def backfill(job: StreamJob, df: DataFrame) -> DataFrame:
    """Replay a DataFrame through a job with a Parquet source and return the job's output table."""
    writer = df.withColumn("piece", _random_chunk_no()).write.partitionBy("piece")
    min_partitions = math.ceil(input_bytes(df) / _INPUT_BYTES_PER_STATE_PARTITION)
    _run_backfill(
        job,
        writer.parquet,
        max(job.spark.sparkContext.defaultParallelism, min_partitions),
    )
    return job.read()


def _run_backfill(
    job: StreamJob,
    write_chunks: Callable[[str], object],
    state_partitions: int | None = None,
) -> None:
    inbox = make_folder(job.spark, job.inbox)
    staging_dir = f"{job.output}/pieces"
    if not glob(job.spark, escape_glob(staging_dir)):
        temp_dir = f"{staging_dir}-{uuid.uuid4().hex}"
        write_chunks(temp_dir)
        move(job.spark, temp_dir, staging_dir)
    pending_chunks = sorted(glob(job.spark, f"{escape_glob(staging_dir)}/piece=*"))
    for chunk_dir in pending_chunks:
        move(job.spark, chunk_dir, f"{inbox}/backfill-{chunk_dir.rpartition('=')[2]}")
        job.catch_up(state_partitions)
    if not pending_chunks:
        job.catch_up(state_partitions)


def _random_chunk_no() -> Column:
    return F.floor(F.rand(SEED) * N_CHUNKS)


def _inbox_and_output_folders(
    spark: SparkSession, name: str, output: str | None
) -> tuple[str, str]:
    folder = run_folder(spark, name, output)
    return f"{folder}/inbox", folder
