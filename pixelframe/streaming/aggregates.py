"""Streaming aggregations that keep running totals in the state store and publish them as a table.

Writes contain totals rather than increments, so replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pixelframe.functions.scores import is_valid_class
from pixelframe.operators.linear_models import naive_bayes_table
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.profiles import class_pixel_sums
from pixelframe.operators.upsert import UpsertTable
from pixelframe.partitioning import cached
from pixelframe.sources.commits import CommittedTable
from pixelframe.streaming.inbox import deduplicate_stream, read_row_stream
from pixelframe.streaming.job import StreamJob

_DAILY_KEY = ("scenario_id", "scored_day")
_DAILY_METRICS_SCHEMA = (
    "scenario_id bigint, scored_day date, n_scored bigint, n_test bigint, n_correct bigint, "
    "accuracy double"
)
_NAIVE_BAYES_SCHEMA = (
    "label bigint, feature_no int, n_images bigint, prior double, weight double"
)


class DailyAccuracy(StreamJob):
    """Tracks accuracy per scenario and UTC day. Each prediction counts once, even if it is late."""

    def writer(self) -> DataStreamWriter:
        day = F.to_date("scored_at").alias("scored_day")
        prediction_log = read_row_stream(self.spark, self.inbox, "predictions")
        predictions = prediction_log.select(
            "prediction_id", "scenario_id", day, "label", "prediction"
        )
        metrics = accuracy(deduplicate_stream(predictions, "prediction_id"), _DAILY_KEY)
        metrics = metrics.withColumn("n_scored", F.col("n_test") + F.col("n_skipped"))
        return metrics.writeStream.outputMode("update").foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._table().read()

    def _merge(self, updated_metrics: DataFrame, batch_id: int) -> None:
        with cached(updated_metrics):
            self._table().merge(updated_metrics)

    def _table(self) -> UpsertTable:
        # A day's row count increases monotonically, so it also serves as the version column.
        schema = StructType.fromDDL(_DAILY_METRICS_SCHEMA)
        return UpsertTable(
            self.spark, self.table_path, schema, _DAILY_KEY, order=["n_scored"]
        )


class NaiveBayesUpdate(StreamJob):
    """Incrementally trains a multinomial naive Bayes model on deduplicated labelled uploads."""

    def writer(self) -> DataStreamWriter:
        uploads = read_row_stream(self.spark, self.inbox, "png_images").filter(
            is_valid_class("label")
        )
        images = uploads.select("image_id", "label", F.col("image_data").alias("image"))
        pixel_sums = class_pixel_sums(deduplicate_stream(images, "image_id"))
        return pixel_sums.writeStream.outputMode("complete").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self._table().read()

    def _publish(self, pixel_sums: DataFrame, batch_id: int) -> None:
        self._table().replace(naive_bayes_table(pixel_sums))

    def _table(self) -> CommittedTable:
        return CommittedTable(
            self.spark, self.table_path, StructType.fromDDL(_NAIVE_BAYES_SCHEMA)
        )
