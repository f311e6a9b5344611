"""Base class for streaming jobs, with shared checkpoint and trigger handling."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelframe.settings import session_settings

# Deduplication state is unbounded and would outgrow the heap, so use RocksDB with changelog
# checkpointing unless the session overrides these settings.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """Streams from an inbox into ``<output>/table``, checkpointing to ``<output>/progress``."""

    def __init__(self, spark: SparkSession, inbox: str, output: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self.table_path = f"{output}/table"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer from the inbox to the output table, without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start polling the inbox every ``interval``, or process the backlog and stop if unset.

        ``state_partitions`` is fixed on the first run and defaults to the shuffle partition count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.output}/progress")
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> StreamingQuery:
        """Process all available files in the inbox and return the terminated query."""
        # Spark lists each new file again, by default with one task per file.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_settings(self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
            query = self.start(state_partitions=state_partitions)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query
