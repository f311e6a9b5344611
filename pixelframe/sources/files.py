"""Read folders of files into DataFrames, and write DataFrame rows as files.

Each file is a row with ``file_path`` (relative to the input root, so keys stay stable when a
dataset is moved), ``modified_at``, ``n_bytes`` and either ``file_data`` or ``location``.
"""

from __future__ import annotations

import math
import os.path
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pixelframe.settings import small_arrow_batches
from pixelframe.sources.filesystem import (
    TaskFileSystems,
    glob,
    make_folder,
    require_path_absent,
)
from pixelframe.sources.tables import literal_table
from pixelframe.sources.workspace import materialize

_LISTING_SCHEMA = (
    "location string, is_folder boolean, n_bytes bigint, modified_millis bigint"
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 32 << 10


def distribute_files(listing_df: DataFrame) -> DataFrame:
    """Materialize a file listing and repartition it evenly across read tasks."""
    materialized_df = materialize(listing_df, "listing")
    total_cost_bytes = (
        materialized_df.agg(F.sum(F.col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
        or 0
    )
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.repartition(
        max(parallelism, math.ceil(total_cost_bytes / _BYTES_PER_TASK))
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read the given files, folders or glob patterns, skipping hidden entries.

    Empty files are included. Executors list and open the files, so a large file count does not
    overload the driver.
    """
    files_df = distribute_files(list_files(spark, paths))
    schema = StructType(
        [*files_df.drop("location").schema, StructField("file_data", BinaryType())]
    )
    return files_df.mapInArrow(_load_contents, schema)


def list_empty_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the zero-byte files under the given paths."""
    empty_files_df = (
        list_files(spark, paths).filter(F.col("n_bytes") == 0).hint("rebalance")
    )
    return empty_files_df.withColumn("file_data", F.lit(b"")).drop("location")


def from_binary_scan(scan_df: DataFrame, root: str) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` scan to this module's file schema."""
    return scan_df.select(
        _relative_path(F.col("path"), root).alias("file_path"),
        _utc_time(F.unix_millis("modificationTime")).alias("modified_at"),
        F.col("length").alias("n_bytes"),
        F.col("content").alias("file_data"),
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List files without opening them, traversing the subfolders of each root in parallel."""
    roots = _resolve_roots(spark, paths)
    return (
        literal_table(
            spark, [(root, True, None, None) for root in roots], _LISTING_SCHEMA
        )
        .mapInArrow(partial(_expand_folders, recursive=False), _LISTING_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "location")
        .mapInArrow(partial(_expand_folders, recursive=True), _LISTING_SCHEMA)
        .select(
            _relative_path(F.col("location"), _common_folder(roots)).alias("file_path"),
            _utc_time(F.col("modified_millis")).alias("modified_at"),
            "n_bytes",
            "location",
        )
    )


def file_contents(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """Yield each row's ``file_data``, or read its ``location`` for a listing. Runs on executors."""
    if "file_data" in batch.schema.names:
        yield from (content.as_py() for content in batch["file_data"])
        return
    filesystems = TaskFileSystems()
    for location in batch["location"].to_pylist():
        fs, path = filesystems.resolve(location)
        with fs.open_input_file(path) as source:
            yield source.read()


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each row's ``file_data`` to its ``file_path`` in a new folder; return the row count.

    Executors write each file under a hidden temporary name and rename it on completion, so failed
    or retried tasks never expose partial files.
    """
    require_path_absent(files_df.sparkSession, output_dir)
    root = make_folder(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = TaskFileSystems().resolve(root)
        created_dirs = set()
        temp_name = f".{uuid.uuid4().hex}.unfinished"
        for batch in batches:
            for file_path, data in zip(
                batch["file_path"].to_pylist(), batch["file_data"]
            ):
                if {"", ".."} & set(file_path.split("/")):
                    raise ValueError(
                        f"{file_path!r} is not a path below the output folder"
                    )
                parent = posixpath.dirname(f"{base_path}/{file_path}")
                if parent not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                with fs.open_output_stream(
                    f"{parent}/{temp_name}", compression=None
                ) as out:
                    out.write(data.as_buffer() or b"")
                fs.move(f"{parent}/{temp_name}", f"{base_path}/{file_path}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    counts_df = files_df.select("file_path", "file_data").mapInArrow(
        write_partition, "n_files bigint"
    )
    with small_arrow_batches(files_df.sparkSession):
        return counts_df.agg(F.sum("n_files")).first()[0] or 0


def _resolve_roots(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        raise TypeError("paths must be a list of paths, not one string")
    if not paths:
        raise ValueError("no input paths were given")
    roots = set()
    for path in paths:
        matches = glob(spark, path)
        if not matches:
            raise FileNotFoundError(f"no file or folder matches {path}")
        roots.update(matches)
    return sorted(root for root in roots if roots.isdisjoint(_ancestors(root)))


def _ancestors(location: str) -> list[str]:
    return [
        location[:end] for end, character in enumerate(location) if character == "/"
    ]


def _common_folder(roots: list[str]) -> str:
    return (
        roots[0] if len(roots) == 1 else os.path.commonprefix(roots).rpartition("/")[0]
    )


def _relative_path(location: Column, root: str) -> Column:
    relative_path = F.substr(location, F.lit(len(root.rstrip("/")) + 2))
    return F.when(location == root, F.substring_index(location, "/", -1)).otherwise(
        relative_path
    )


def _utc_time(millis: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _load_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["n_bytes"].to_numpy().cumsum() // _BYTES_PER_BATCH
        for start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, count)
            contents = pa.array(list(file_contents(chunk)), pa.binary())
            yield chunk.drop_columns("location").append_column("file_data", contents)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    filesystems = TaskFileSystems()
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        pending_dirs = batch.filter(is_folder)["location"].to_pylist()
        while pending_dirs:
            entries = []
            for location, info in _list_children(filesystems, pending_dirs.pop()):
                if info.is_file:
                    entries.append((location, False, info.size, info.mtime_ns // 10**6))
                elif recursive:
                    pending_dirs.append(location)
                else:
                    entries.append((location, True, None, None))
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def _list_children(
    filesystems: TaskFileSystems, location: str
) -> list[tuple[str, arrow_fs.FileInfo]]:
    fs, path = filesystems.resolve(location)
    info = fs.get_file_info(path)
    if info.is_file:
        return [(location, info)]
    return [
        (posixpath.join(location, child.base_name), child)
        for child in fs.get_file_info(arrow_fs.FileSelector(path))
        if not child.base_name.startswith((".", "_"))
    ]
