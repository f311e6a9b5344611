"""Resolve job output directories and write tables to them."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelframe.sources.filesystem import escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pixelframe-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    return output or f"{shared_folder(spark)}/pixelframe/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Eagerly write a DataFrame to the shared directory so that it survives executor loss."""
    return store(df, run_folder(df.sparkSession, name))
