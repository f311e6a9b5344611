"""File system operations that Spark's readers and writers do not provide.

The driver uses Hadoop's FileSystem API. Python workers cannot access it and use Arrow's instead.
"""

from __future__ import annotations

import re

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)
    return fs.makeQualified(jvm_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs that match a path or glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if glob(spark, escape_glob(path)):
        raise FileExistsError(f"{path} exists already; name a new folder")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, jvm_path = hadoop_path(spark, source)
    if not fs.rename(jvm_path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class TaskFileSystems:
    """Resolves Hadoop-style URIs in a Python task, caching one connection per file system."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[arrow_fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a fully qualified URI to an Arrow file system and a path within it."""
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups(
            default=""
        )
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root_uri not in self._connected:
            self._connected[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
        fs, base_path = self._connected[root_uri]
        return fs, base_path.rstrip("/") + path


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
