"""A persistent image table with incremental, resumable loading."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelframe.operators.split import id_ranges
from pixelframe.partitioning import broadcast_if_small
from pixelframe.sources import batch_files, pickles
from pixelframe.sources.commits import CommittedTable
from pixelframe.sources.files import list_files
from pixelframe.sources.workspace import materialize

DELIVERY_KEY = ["file_id", "file_path", "modified_at"]
DELIVERY_SCHEMA = "file_id bigint, file_path string, modified_at timestamp_ntz"
_RECORD_SCHEMA = (
    f"{DELIVERY_SCHEMA}, run_no int, pos int, label bigint, image_data binary, "
    f"outcome {batch_files.OUTCOME_SCHEMA}, part string"
)
_BYTES_PER_TASK = 128 << 20


class BatchStore:
    """Stores PNG images and labels from batch files, ingesting each delivery exactly once.

    A file's images and its outcome (loaded or rejected) are committed atomically. An interrupted
    run loses at most the commit in progress, and the next run can resume from the store alone.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.records = CommittedTable(
            spark, path, StructType.fromDDL(_RECORD_SCHEMA), ["part"]
        )

    def images(self) -> DataFrame:
        """Return one row per stored image."""
        return batch_files.select_images(self.records.read())

    def outcomes(self) -> DataFrame:
        """Return one row per loaded or rejected file, with the ``run_no`` that processed it."""
        return batch_files.select_outcomes(self.records.read())

    def quarantine(self) -> DataFrame:
        """Return one row per rejected file, with its path and rejection reason."""
        return batch_files.select_quarantined(self.records.read())

    def load_folders(
        self,
        paths: Sequence[str],
        file_id: Column | None = None,
        files_per_commit: int = 500_000,
        max_commits: int | None = None,
    ) -> int:
        """Load unprocessed files and return the number of commits made.

        Processed files are filtered out of the listing and never opened. A file is identified by
        its full path, or by ``file_id`` if given. Loaded files are never reloaded, while rejected
        files are retried when modified. Each commit holds about ``files_per_commit`` files. If
        ``max_commits`` is reached, the run stops and leaves the remaining files for the next run.
        """
        unprocessed = self._unfinished_files(paths, file_id)
        # Hashes are uniform even if the ids are skewed, so equal ranges give evenly sized commits.
        pending = materialize(
            unprocessed.withColumn("turn", F.xxhash64("file_id")), "waiting"
        )
        n_files, n_bytes, min_hash, max_hash = pending.agg(
            F.count("*"), F.sum("n_bytes"), F.min("turn"), F.max("turn")
        ).first()
        if not n_files:
            return 0
        hash_ranges = id_ranges(
            "turn", min_hash, max_hash, math.ceil(n_files / files_per_commit)
        )
        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = max(n_cores, math.ceil(n_bytes / len(hash_ranges) / _BYTES_PER_TASK))
        run_no = self._next_run_no()
        ranges_to_load = hash_ranges[:max_commits]
        for hash_range in ranges_to_load:
            self._commit(
                pending.filter(hash_range).repartition(n_tasks, *DELIVERY_KEY), run_no
            )
        return len(ranges_to_load)

    def load_deliveries(self, deliveries: DataFrame) -> None:
        """Load the unprocessed files from a table or file listing in a single commit.

        A delivery is keyed by ``file_id``, ``file_path`` and ``modified_at``. The keys are checked
        first to avoid shuffling file contents in the common case where all are new and distinct.
        """
        payload = (
            ["file_data"]
            if "file_data" in deliveries.columns
            else ["location", "n_bytes"]
        )
        files = deliveries.select(*DELIVERY_KEY, *payload)
        key_stats = (
            files.groupBy(*DELIVERY_KEY)
            .count()
            .join(self.outcomes(), DELIVERY_KEY, "left")
        )
        is_duplicate = F.col("count") > 1
        n_processed, n_dupes = key_stats.agg(
            F.count("status"), F.count_if(is_duplicate)
        ).first()
        if n_processed:
            processed_keys = key_stats.filter(F.col("status").isNotNull()).select(
                *DELIVERY_KEY
            )
            files = files.join(
                broadcast_if_small(processed_keys), DELIVERY_KEY, "left_anti"
            )
        if n_dupes:
            files = files.dropDuplicates(DELIVERY_KEY)
        self._commit(files, self._next_run_no())

    def _unfinished_files(
        self, paths: Sequence[str], file_id: Column | None
    ) -> DataFrame:
        files = list_files(self.spark, paths).withColumn("file_path", F.col("location"))
        listed = batch_files.with_file_id(files, file_id)
        outcomes = self.outcomes()
        key = "file_path" if file_id is None else "file_id"
        should_skip = (outcomes.status == pickles.OK) | (
            outcomes.modified_at == listed.modified_at
        )
        return listed.join(
            outcomes, (listed[key] == outcomes[key]) & should_skip, "left_anti"
        )

    def _commit(self, files: DataFrame, run_no: int) -> None:
        self.records.append(
            batch_files.png_records(files).withColumn("run_no", F.lit(run_no))
        )

    def _next_run_no(self) -> int:
        return 1 + (self.outcomes().agg(F.max("run_no")).first()[0] or 0)
