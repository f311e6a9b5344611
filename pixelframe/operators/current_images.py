"""A persisted image table that tracks the latest valid version of each batch file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelframe.operators.batch_store import DELIVERY_SCHEMA, DELIVERY_KEY, BatchStore
from pixelframe.operators.upsert import UpsertTable
from pixelframe.schema import IMAGES
from pixelframe.sources import pickles

REMOVED = "removed"
"""Status of a valid file whose images were superseded and then removed by compaction."""

_IMAGES_PER_BLOCK = 1024


class CurrentImages:
    """A merge-on-read table of the images in the current version of each ``file_path``.

    The current version is the valid delivery with the latest ``modified_at``, with ties broken by
    the highest ``file_id``. To avoid rewriting terabytes of images for each correction, a merge
    stores the new images and then upserts the path into a narrow versions table. That single write
    inserts, replaces or deletes all images for the path. Compaction removes superseded images once
    their fraction of the table exceeds ``max_retired_share``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_retired_share: float = 0.25,
        max_broadcast_files: int = 2_000_000,
    ) -> None:
        self.max_retired_share = max_retired_share
        self.max_broadcast_files = max_broadcast_files
        self.store = BatchStore(spark, f"{path}/records")
        self.versions = UpsertTable(
            spark,
            f"{path}/versions",
            StructType.fromDDL(DELIVERY_SCHEMA),
            key=["file_path"],
            order=["modified_at", "file_id"],
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge deliveries in any order. Invalid, stale or duplicate ones change no images."""
        self.store.load_deliveries(deliveries)
        self.versions.merge(
            self._held_files().join(deliveries, DELIVERY_KEY, "left_semi")
        )
        n_retired = _count_images(self._retired_files())
        if n_retired and n_retired > self.max_retired_share * _count_images(
            self._held_files()
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the images in the current version of each path."""
        return self._without_retired(self.store.images())

    def compact(self) -> None:
        """Rewrite the table without superseded images, preserving every file's metadata record."""
        # Complete any merge interrupted between its two writes, so that its pending images are not
        # treated as superseded.
        self.versions.merge(self._held_files())
        records = self.store.records.read()
        images = self._without_retired(records.filter(F.col("part") == IMAGES))
        tombstones = self._retired_files().select(
            *DELIVERY_KEY, F.lit(REMOVED).alias("mark")
        )
        outcome = F.col("outcome").withField(
            "status", F.coalesce("mark", "outcome.status")
        )
        files = (
            records.filter(F.col("part") != IMAGES)
            .join(tombstones, DELIVERY_KEY, "left")
            .withColumn("outcome", outcome)
            .drop("mark")
        )
        self.store.records.replace(images.unionByName(files))

    def _held_files(self) -> DataFrame:
        return self.store.outcomes().filter(F.col("status") == pickles.OK)

    def _retired_files(self) -> DataFrame:
        return self._held_files().join(self.versions.read(), DELIVERY_KEY, "left_anti")

    def _without_retired(self, images: DataFrame) -> DataFrame:
        retired_df = self._retired_files()
        join_keys = ["file_id", "modified_at"]
        if retired_df.count() <= self.max_broadcast_files:
            current_df = images.join(
                F.broadcast(retired_df.select(*join_keys)), join_keys, "left_anti"
            )
        else:
            # Salt the join key by position block so that very large files do not skew the shuffle.
            blocks = F.sequence(
                F.lit(0), F.floor(F.col("n_images") / _IMAGES_PER_BLOCK)
            )
            salted_keys = retired_df.select(
                *join_keys, F.explode(blocks).alias("block")
            )
            salted_images = images.withColumn(
                "block", F.floor(F.col("pos") / _IMAGES_PER_BLOCK)
            )
            current_df = salted_images.join(
                salted_keys, salted_keys.columns, "left_anti"
            )
        return current_df.select(*images.columns)


def _count_images(files: DataFrame) -> int:
    return files.agg(F.sum("n_images")).first()[0] or 0
