"""Intermediate operator tables, written to shared storage so they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pixelframe.sources.filesystem import hadoop_path
from pixelframe.sources.workspace import run_folder, store

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def persist_result(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the operator returns."""
    return _store_and_free_shuffles(df, run_folder(df.sparkSession, name))


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames in a new directory, deleted on exit."""
    staging_dir = run_folder(spark, name)
    counter = itertools.count()
    try:
        yield lambda df: _store_and_free_shuffles(df, f"{staging_dir}/{next(counter)}")
    finally:
        fs, staging_path = hadoop_path(spark, staging_dir)
        fs.delete(staging_path, True)


def _store_and_free_shuffles(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and delete its shuffle files without waiting for GC, as nothing rereads them."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
