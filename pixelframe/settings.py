"""Context managers that temporarily override Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    By default a worker receives 64 MB of files per batch. It buffers two batches plus their copies,
    and retains that memory for later tasks. A single row that exceeds the limit is not split.
    """
    return session_settings(
        spark, {_ARROW_BATCH_BYTES: spark.conf.get(_ARROW_BATCH_BYTES, "2m")}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings for jobs and streams started in the block, and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
