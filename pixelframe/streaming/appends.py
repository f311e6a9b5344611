"""Append-only streams. Each micro-batch is committed with its rows for exactly-once writes."""

from __future__ import annotations

from abc import abstractmethod
from contextlib import suppress
from functools import cached_property
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pixelframe.functions.features import gray_vector, with_digest
from pixelframe.operators import forests
from pixelframe.operators.image_tables import decode_and_route_uploads
from pixelframe.schema import IMAGES, QUARANTINE
from pixelframe.settings import small_arrow_batches
from pixelframe.sources import batch_files
from pixelframe.sources.commits import CommittedTable
from pixelframe.sources.files import list_empty_files
from pixelframe.sources.filesystem import escape_glob, make_folder
from pixelframe.streaming.inbox import (
    deduplicate_stream,
    read_file_stream,
    read_row_stream,
)
from pixelframe.streaming.job import StreamJob

_DELIVERED_PATHS_SCHEMA = StructType().add("file_id", "long").add("file_path", "string")
_PREDICTIONS_SCHEMA = (
    "image_id bigint, label bigint, prediction double, confidence double"
)


class AppendJob(StreamJob):
    """Appends ``rows`` to a Parquet table, partitioned by ``part`` if that column exists."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to append."""

    def writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.format("parquet").option(
            "path", self.table_path
        )
        return writer.partitionBy("part") if "part" in self._stream.columns else writer

    def read(self) -> DataFrame:
        return self._stored()

    @cached_property
    def _stream(self) -> DataFrame:
        return self.rows()

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._stream.schema).parquet(self.table_path)


class BatchFileIngest(AppendJob):
    """Appends images from incoming batch files as labelled PNGs and quarantines invalid files.

    Spark's file stream source skips zero-byte files, so the job scans for them at startup and then
    every ``seconds_between_sweeps`` while polling. Processed files can be moved to an ``archive``
    directory outside the inbox.
    """

    seconds_between_sweeps = 60

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        file_id: Column | None = None,
        archive: str | None = None,
    ) -> None:
        super().__init__(spark, inbox, output)
        self.file_id, self.archive = file_id, archive
        self.delivered_as = CommittedTable(
            spark, f"{output}/delivered_as", _DELIVERED_PATHS_SCHEMA
        )
        """Maps ``file_id`` to the path to report for files that arrive under a different name."""

    def rows(self) -> DataFrame:
        file_stream = read_file_stream(self.spark, self.inbox, self.archive)
        return batch_files.png_records(
            batch_files.with_file_id(file_stream, self.file_id)
        )

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        self._quarantine_empty_files()
        with small_arrow_batches(self.spark):
            query = super().start(interval, state_partitions)
        if interval:
            Thread(target=self._sweep_while_active, args=[query], daemon=True).start()
        return query

    def read(self) -> DataFrame:
        return batch_files.select_images(self._stored())

    def quarantine(self) -> DataFrame:
        """Return the quarantined files with their original delivery paths."""
        stream_rejects = batch_files.select_quarantined(self._stored())
        rejected = stream_rejects.unionByName(self._empty_files(stream_rejects).read())
        return batch_files.with_delivered_paths(rejected, self.delivered_as.read())

    def _sweep_while_active(self, query: StreamingQuery) -> None:
        # Query failures are already reported to the caller that started the query.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(self.seconds_between_sweeps):
                self._quarantine_empty_files()

    def _quarantine_empty_files(self) -> None:
        files = list_empty_files(
            self.spark, [escape_glob(make_folder(self.spark, self.inbox))]
        )
        records = batch_files.scan_batches(
            batch_files.with_file_id(files, self.file_id)
        )
        rejected = batch_files.select_quarantined(records)
        table = self._empty_files(rejected)
        checksum = F.bit_xor(F.xxhash64(*rejected.columns))
        if rejected.agg(checksum).first() != table.read().agg(checksum).first():
            table.replace(rejected)

    def _empty_files(self, template_df: DataFrame) -> CommittedTable:
        return CommittedTable(
            self.spark, f"{self.output}/empty_files", template_df.schema
        )


class GrayFeatureIngest(AppendJob):
    """Appends grayscale features for deduplicated uploads and quarantines unreadable ones."""

    def rows(self) -> DataFrame:
        uploads = read_row_stream(self.spark, self.inbox, "png_images")
        deduped = deduplicate_stream(
            uploads.select("image_id", "label", "image_data"), "image_id"
        )
        features = decode_and_route_uploads(deduped).withColumn(
            "gray", with_digest(gray_vector)("image")
        )
        return features.select("*", "gray.*").drop("image", "gray")

    def read(self) -> DataFrame:
        readable = self._stored().filter(F.col("part") == IMAGES)
        return readable.select("image_id", "label", "features", "digest")

    def quarantine(self) -> DataFrame:
        """Return the unreadable uploads with their raw bytes and ``status``."""
        unreadable = self._stored().filter(F.col("part") == QUARANTINE)
        return unreadable.select("image_id", "label", "image_data", "status")


class UploadScoring(StreamJob):
    """Scores incoming uploads with a stored forest of any size and appends the predictions."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        nodes: DataFrame,
        model_name: str,
    ) -> None:
        super().__init__(spark, inbox, output)
        self.nodes = nodes.filter(F.col("model_name") == model_name)
        if self.nodes.isEmpty():
            raise ValueError(f"{model_name!r} has 0 nodes")
        self._table = CommittedTable(
            spark, self.table_path, StructType.fromDDL(_PREDICTIONS_SCHEMA)
        )

    def writer(self) -> DataStreamWriter:
        uploads = read_row_stream(self.spark, self.inbox, "png_images")
        return uploads.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, uploads: DataFrame, batch_id: int) -> None:
        """Score and append a micro-batch in one commit, using the commit count to skip replays."""
        if len(self._table.commits()) <= batch_id:
            images = uploads.select(
                "image_id", "label", F.col("image_data").alias("image")
            )
            scored = forests.score(
                images, self.nodes, max_nodes=forests.MAX_BROADCAST_NODES
            )
            self._table.append(
                scored.withColumn("confidence", F.array_max("probability"))
            )
