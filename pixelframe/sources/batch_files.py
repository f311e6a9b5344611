"""Read pickled batch files as DataFrames.

A single pass over the files produces *records*: one row per image, plus one outcome row per file.
The ``part`` column identifies the record type. Partitioning by ``part`` lets one job write images,
accepted files and quarantined files to three folders while reading each file only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelframe.functions.images import encode_png
from pixelframe.partitioning import input_bytes
from pixelframe.schema import ACCEPTED, IMAGES, NUM_CLASSES, QUARANTINE, IMAGE_SIZE
from pixelframe.sources.files import (
    distribute_files,
    file_contents,
    list_files,
    write_files,
)
from pixelframe.sources.pickles import OK, InvalidBatchError, load_batch
from pixelframe.sources.workspace import store

OUTCOME_SCHEMA = "struct<status:string, fault:string, n_images:bigint, n_labelled:bigint, sample_sum:bigint>"
BATCH_SHAPE = (IMAGE_SIZE, IMAGE_SIZE, 3)
"""Default height, width and channel count of the images in a batch file."""

LARGE_FILE_BYTES = 32 << 20

_PARSED_SCHEMA = f"pos int, label bigint, planes binary, outcome {OUTCOME_SCHEMA}"
_RECORDS_PER_BATCH = 1024
_BYTES_PER_FOLDER = 1 << 30


def read_batch_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_id: Column | None = None,
    delivered_as: DataFrame | None = None,
) -> DataFrame:
    """List the files under the given paths once, and repartition the listing for parallel reads.

    Files are keyed by ``file_id``, which defaults to a hash of the path. ``delivered_as``
    optionally maps each ``file_id`` to its original delivery path.
    """
    files_df = with_file_id(list_files(spark, paths), file_id)
    return distribute_files(
        files_df
        if delivered_as is None
        else with_delivered_paths(files_df, delivered_as)
    )


def with_delivered_paths(files_df: DataFrame, delivered_as: DataFrame) -> DataFrame:
    """Replace ``file_path`` with the original delivery path where ``file_id`` has a match."""
    path_lookup_df = delivered_as.select(
        "file_id", F.col("file_path").alias("delivered_path")
    )
    joined_df = files_df.join(path_lookup_df, "file_id", "left")
    path = F.coalesce("delivered_path", "file_path")
    return joined_df.withColumn("file_path", path).select(files_df.columns)


def with_file_id(files_df: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Add a ``file_id`` column from the given expression, defaulting to a hash of ``file_path``."""
    return files_df.withColumn(
        "file_id", F.xxhash64("file_path") if file_id is None else file_id
    )


def unpack_deliveries(
    deliveries_df: DataFrame, output_dir: str, subfolder: Column | None = None
) -> int:
    """Write each delivery to a file named ``<file_id>.batch`` and return the number written.

    The delivery path cannot be the file name: it is untrusted, and redeliveries reuse it.
    Large tables are sharded into numbered subfolders to keep directory listings manageable.
    """
    file_name = F.concat("file_id", F.lit(".batch"))
    n_shards = math.ceil(input_bytes(deliveries_df) / _BYTES_PER_FOLDER)
    shard = F.pmod(F.xxhash64("file_id"), F.lit(n_shards)) if n_shards > 1 else None
    path = F.concat_ws(
        "/",
        *(segment for segment in (subfolder, shard, file_name) if segment is not None),
    )
    return write_files(deliveries_df.withColumn("file_path", path), output_dir)


def file_id_from_name() -> Column:
    """Parse ``file_id`` from an ``unpack_deliveries`` file name, falling back to the path hash."""
    parsed_id = F.regexp_extract("file_path", r"(?:^|/)(-?\d+)\.batch$", 1).try_cast(
        "long"
    )
    return F.coalesce(parsed_id, F.xxhash64("file_path"))


def scan_batches(
    files_df: DataFrame, shape: tuple[int, int, int] = BATCH_SHAPE
) -> DataFrame:
    """Return only the per-file records, with summary statistics or the rejection reason."""
    return _parse(files_df, shape, with_images=False).drop("pos", "label", "image")


def batch_records(
    files_df: DataFrame, shape: tuple[int, int, int] = BATCH_SHAPE
) -> DataFrame:
    """Parse files into records with ``pos``, ``label``, a planar ``image`` and file metadata."""
    return _parse(files_df, shape, with_images=True)


def balanced_records(
    files_df: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return ``batch_records``, rebalanced to reduce skew in expensive per-image processing.

    A pickle is not splittable, so a single task must read it. When the listing provides file sizes,
    images from large files are rebalanced across all cores, while those from smaller files are
    never shuffled. Inputs without ``n_bytes`` are not rebalanced, because computing the sizes
    would require a second scan.
    """
    if "n_bytes" not in files_df.columns:
        return batch_records(files_df)
    file_size = F.col("n_bytes")
    small_df = batch_records(files_df.where(file_size <= large_file_bytes))
    large_df = batch_records(files_df.where(file_size > large_file_bytes))
    return small_df.unionByName(large_df.hint("rebalance", "pos"))


def png_records(files_df: DataFrame) -> DataFrame:
    """Parse files into records with PNG-encoded images in ``image_data``."""
    return (
        balanced_records(files_df)
        .withColumn("image_data", encode_png("image"))
        .drop("image")
    )


def store_records(records_df: DataFrame, path: str) -> DataFrame:
    """Write records partitioned by ``part`` and return the stored table."""
    return store(records_df, path, partition_by=["part"])


def select_images(records_df: DataFrame) -> DataFrame:
    """Return one row per image from the valid files."""
    return records_df.where(F.col("part") == IMAGES).drop("outcome", "part")


def select_outcomes(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and either its ``fault`` or its statistics."""
    outcomes_df = records_df.where(F.col("part") != IMAGES).select("*", "outcome.*")
    return outcomes_df.drop("pos", "label", "image", "image_data", "outcome", "part")


def select_quarantined(records_df: DataFrame) -> DataFrame:
    """Return one row per invalid file with its path, ``status`` and ``fault``."""
    rejected_df = select_outcomes(records_df.where(F.col("part") == QUARANTINE))
    return rejected_df.drop("n_images", "n_labelled", "sample_sum")


def require_valid_files(records_df: DataFrame) -> DataFrame:
    """Pass records through unchanged, failing the job with the file path if a file is invalid."""
    error_expr = F.raise_error(
        F.concat_ws(": ", "file_path", "outcome.status", "outcome.fault")
    )
    part = F.col("part")
    return records_df.withColumn(
        "part", F.when(part == QUARANTINE, error_expr).otherwise(part)
    )


def _parse(
    files_df: DataFrame, shape: tuple[int, int, int], with_images: bool
) -> DataFrame:
    files_df = files_df.drop("n_bytes")
    passthrough_schema = files_df.drop("file_data", "location").schema
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)
    row_length = math.prod(shape)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (row_index, *record)
                for row_index, content in enumerate(file_contents(batch))
                for record in _file_records(content, row_length, with_images)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                row_indices, *columns = zip(*chunk)
                result = batch.select(passthrough_schema.names).take(
                    pa.array(row_indices)
                )
                for field, values in zip(arrow_schema, columns):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    output_schema = StructType([*passthrough_schema, *parsed_schema])
    shape_cols = [
        F.lit(size).alias(name)
        for name, size in zip(("height", "width", "channels"), shape)
    ]
    is_image = F.col("pos").isNotNull()
    is_valid = F.col("outcome.status") == OK
    return (
        files_df.mapInArrow(parse_files, output_schema)
        .withColumn("image", F.when(is_image, F.struct(*shape_cols, "planes")))
        .withColumn(
            "part",
            F.when(is_image, IMAGES).when(is_valid, ACCEPTED).otherwise(QUARANTINE),
        )
        .drop("planes")
    )


def _file_records(
    content: bytes | None, row_length: int, with_images: bool
) -> Iterator[tuple]:
    try:
        samples, labels = load_batch(content, row_length)
    except InvalidBatchError as error:
        yield None, None, None, (error.status, str(error), None, None, None)
        return
    n_labelled = sum(label is not None and 0 <= label < NUM_CLASSES for label in labels)
    yield None, None, None, (
        OK,
        None,
        len(labels),
        n_labelled,
        int(samples.sum(dtype=np.int64)),
    )
    if with_images:
        for pos, (label, planes) in enumerate(zip(labels, samples)):
            yield pos, label, planes.tobytes(), None
