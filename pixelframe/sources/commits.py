"""A Parquet table with atomic commits for restartable jobs, built on plain Spark writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelframe.sources.filesystem import escape_glob, glob
from pixelframe.sources.tables import literal_table

_APPEND, _REPLACE = "append", "replace"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/commit=(\d+)-({_APPEND}|{_REPLACE})-\w+)/_SUCCESS", re.DOTALL
)


class Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class CommittedTable:
    """A table where each commit is one Spark write to a new folder, marked by ``_SUCCESS``.

    Commits are never renamed or deleted. Incomplete writes are invisible, and readers keep the
    snapshot they opened. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def commits(self) -> list[Commit]:
        """Return the completed commits in order, starting from the latest replace, if any."""
        markers = glob(self.spark, f"{escape_glob(self.path)}/commit=*/_SUCCESS")
        parsed_markers = (
            _SUCCESS_MARKER_PATTERN.fullmatch(marker).groups() for marker in markers
        )
        completed = sorted(
            Commit(int(number), kind, folder) for folder, number, kind in parsed_markers
        )
        last_replace = max(
            (commit.number for commit in completed if commit.kind == _REPLACE),
            default=0,
        )
        return [commit for commit in completed if commit.number >= last_replace]

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if there are no commits."""
        commit_dirs = [escape_glob(commit.folder) for commit in self.commits()]
        if not commit_dirs:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*commit_dirs).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        self._write(df, _APPEND)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the current snapshot."""
        self._write(df, _REPLACE)

    def _write(self, df: DataFrame, kind: str) -> None:
        commit_number = 1 + max((commit.number for commit in self.commits()), default=0)
        (
            df.select(*self.schema.names)
            .write.partitionBy(*self.partition_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                f"{self.path}/commit={commit_number:08d}-{kind}-{uuid.uuid4().hex}"
            )
        )
