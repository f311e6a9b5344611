"""Streaming file sources that read from inbox directories.

Producers should write to a hidden name and then rename, so that partial files are never visible.
Spark tracks files by path, so a redelivered file needs a new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelframe.partitioning import deduplicate_within_batches
from pixelframe.sources.files import from_binary_scan
from pixelframe.sources.filesystem import escape_glob, make_folder
from pixelframe.sources.tables import SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTES_PER_CORE_AND_TRIGGER = 128 << 20
_FILES_PER_CORE_AND_TRIGGER = 256


def read_row_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream rows from incoming Parquet files, using the declared schema of an input table."""
    max_bytes = _BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
    return _read_stream(
        spark, inbox, "parquet", SCHEMAS[table_name], maxBytesPerTrigger=max_bytes
    )


def read_file_stream(
    spark: SparkSession, inbox: str, archive: str | None = None
) -> DataFrame:
    """Stream one row per file. Moving processed files to ``archive`` keeps listings small."""
    parallelism = spark.sparkContext.defaultParallelism
    options = {"maxFilesPerTrigger": _FILES_PER_CORE_AND_TRIGGER * parallelism}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    scan = _read_stream(spark, inbox, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return from_binary_scan(scan, make_folder(spark, inbox)).coalesce(parallelism)


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Drop null ids and deduplicate the stream by id, regardless of how late duplicates arrive.

    There is no watermark, so the state holds every id seen. Streaming deduplication has no partial
    aggregation step; deduplicating within each Arrow batch first keeps a frequently retried id
    from skewing one state partition.
    """
    non_null_df = df.filter(df[id_column].isNotNull())
    return deduplicate_within_batches(non_null_df, [id_column]).dropDuplicates(
        [id_column]
    )


def _read_stream(
    spark: SparkSession, inbox: str, file_format: str, schema: str, **options
) -> DataFrame:
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        # By default Spark ignores files that are a week older than the newest one.
        .option("maxFileAge", "365000d")
        .options(**options)
        .load(escape_glob(make_folder(spark, inbox)))
    )
