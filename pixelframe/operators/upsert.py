"""Deduplication and upserts that keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pixelframe.partitioning import MAX_BROADCAST_KEYS
from pixelframe.sources.commits import CommittedTable


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*key).agg(latest.alias("newest")).select(*key, "newest.*")


class UpsertTable:
    """A merge-on-read table that supports upserts and exposes one row per key.

    A merge reads only the table's key and order columns, and writes only the changes: inserted
    rows, and updated rows together with the version each one supersedes. After ``max_commits``
    merges the table is compacted to remove superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str],
        max_commits: int = 16,
    ) -> None:
        self.columns = schema.names
        self.key = list(key)
        self.order = list(order)
        self.max_commits = max_commits
        self.version_type = StructType([schema[name] for name in order]).toNullable()
        storage_schema = StructType(
            [*schema, StructField("retires", self.version_type)]
        )
        self.table = CommittedTable(spark, path, storage_schema)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.table.read()
        superseded_df = df.filter(F.col("retires").isNotNull()).select(
            *self.key, "retires.*"
        )
        return _null_safe_join(df, superseded_df, "left_anti").select(*self.columns)

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates`` by key, ignoring rows that are not newer than the stored version."""
        version = F.struct(*self.order)
        stored_version = F.col("retires")
        values = F.struct(*(name for name in self.columns if name not in self.key))
        source_df = updates.select(
            *self.key, version.alias("_version"), values.alias("_row")
        )
        target_df = self.table.read().select(*self.key, version.alias("retires"))
        # For small updates, a broadcast semi join avoids shuffling the rest of the table.
        if self.table.commits() and updates.count() <= MAX_BROADCAST_KEYS:
            target_df = _null_safe_join(
                target_df, F.broadcast(updates.select(*self.key)), "left_semi"
            )
        changes_df = (
            source_df.unionByName(target_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                F.max_by("_row", "_version").alias("_row"),
                F.max(stored_version).alias("retires"),
            )
            .filter(F.col("_row").isNotNull())
            .select(*self.key, "_row.*", stored_version)
            .filter(stored_version.isNull() | (version > stored_version))
        )
        self.table.append(changes_df)
        if len(self.table.commits()) > self.max_commits:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one commit that holds only current rows."""
        self.table.replace(
            self.read().withColumn("retires", F.lit(None).cast(self.version_type))
        )


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys_df``, using null-safe equality."""
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.alias("keys"), conditions, how)
