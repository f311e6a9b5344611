"""Tests for incrementally updated tables: commits, upserts and failure recovery."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators.batch_store import BatchStore
from pixelframe.operators.current_images import CurrentImages
from pixelframe.operators.split import split_by_id_range
from pixelframe.operators.upsert import UpsertTable
from pixelframe.sources.batch_files import read_batch_files
from pixelframe.sources.commits import CommittedTable
from pixelframe.sources.tables import literal_table, read_table
from tests.support import made_up
from tests.support.compare import assert_rows_equal


def write_file_with_mtime(path, content, modified=1000):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified, modified))


def test_append_adds_rows_and_replace_overwrites_table(spark, output):
    table = CommittedTable(spark, output, spark.range(0).schema)
    assert table.read().collect() == []
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(table.read().distinct())
    table.append(spark.range(7, 8))
    assert_rows_equal(table.read(), [(0,), (1,), (7,)])
    assert_rows_equal(snapshot_df, [(0,), (0,), (1,)])


def test_partial_write_is_not_visible_to_readers(spark, output):
    table = CommittedTable(spark, output, spark.range(0).schema)
    table.append(spark.range(1))
    fail_on_last_row = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(spark.range(0, 100, 1, 4).select(fail_on_last_row.alias("id")))
    table.append(spark.range(5, 6))
    assert_rows_equal(table.read(), [(0,), (5,)])


@pytest.mark.parametrize("max_commits", [2, 16])
def test_merge_keeps_latest_row_and_writes_only_changes(spark, output, max_commits):
    def make_df(*rows):
        return literal_table(spark, rows, "key string, version int, value string")

    table = UpsertTable(
        spark, output, make_df().schema, ["key"], ["version"], max_commits
    )
    table.merge(
        make_df(("a", 1, "old"), ("b", 5, "kept"), ("b", 5, "kept"), ("b", 4, "older"))
    )
    updates_df = make_df(("a", 2, None), ("b", 3, "late"), ("c", 1, "new"))
    table.merge(updates_df)
    assert table.table.read().count() == 4
    table.merge(updates_df)
    assert table.table.read().count() == (3 if max_commits == 2 else 4)
    table.merge(make_df(("c", 2, "newer")))
    assert_rows_equal(
        table.read(), [("a", 2, None), ("b", 5, "kept"), ("c", 2, "newer")]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_matches_null_keys(spark, output, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "pixelframe.operators.upsert.MAX_BROADCAST_KEYS", broadcast_limit
    )
    initial_df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "1 AS version")
    table = UpsertTable(spark, output, initial_df.schema, ["key"], ["version"])
    table.merge(initial_df)
    table.merge(
        literal_table(spark, [(None, 2), (7, 0), (8, 3), (-1, 0)], initial_df.schema)
    )
    expected = dict.fromkeys(range(1, 5000), 1) | {None: 2, 8: 3, -1: 0}
    assert_rows_equal(table.read(), expected.items())


def test_overlapping_input_paths_load_each_file_once(spark, tmp_path, output):
    rng = np.random.default_rng(0)
    store = BatchStore(spark, output)
    for day in (1, 2):
        write_file_with_mtime(
            tmp_path / f"day{day}" / "same name", made_up.make_batch_file(rng, [day])
        )
        assert store.load_folders([f"{tmp_path}/day{day}"]) == 1
    assert store.load_folders([f"{tmp_path}/day*"]) == 0
    assert_rows_equal(store.images().select("label"), [(1,), (2,)])


def test_compaction_recovers_update_from_interrupted_merge(spark, tmp_path, output):
    rng = np.random.default_rng(0)
    table = CurrentImages(spark, output)
    path = tmp_path / "in" / "f"
    write_file_with_mtime(path, made_up.make_batch_file(rng, [1, 1]))
    files_df = read_batch_files(spark, [str(path)])
    table.merge(files_df.union(files_df))
    assert_rows_equal(table.read().select("label"), [(1,)] * 2)

    write_file_with_mtime(path, made_up.make_batch_file(rng, [2, 2, 2]), modified=2000)
    table.store.load_deliveries(read_batch_files(spark, [str(path)]))
    assert_rows_equal(table.read().select("label"), [(1,)] * 2)
    table.compact()
    assert_rows_equal(table.read().select("label"), [(2,)] * 3)


def test_merge_purges_stale_images_when_much_of_table_is_superseded(
    spark, tmp_path, output
):
    rng = np.random.default_rng(0)
    table = CurrentImages(spark, output)
    path = tmp_path / "in" / "f"
    for modified, labels in enumerate([[1, 1, 1], [2]]):
        write_file_with_mtime(path, made_up.make_batch_file(rng, labels), modified)
        table.merge(read_batch_files(spark, [str(path)]))
    assert_rows_equal(table.store.images().select("label"), [(2,)])
    assert_rows_equal(
        table.store.outcomes().select("status", "n_images"), [("removed", 3), ("ok", 1)]
    )


def test_restart_retries_incomplete_commit_and_skips_committed_files(
    spark, tmp_path, output
):
    rng = np.random.default_rng(0)
    input_dir = tmp_path / "inbox"
    for label in range(60):
        write_file_with_mtime(
            input_dir / str(label), made_up.make_batch_file(rng, [label])
        )
    paths = [str(input_dir)]
    assert (
        BatchStore(spark, output).load_folders(
            paths, files_per_commit=20, max_commits=2
        )
        == 2
    )
    n_written = BatchStore(spark, output).images().count()

    # Simulate a crash just before the second commit's _SUCCESS marker was written.
    next(Path(output).glob("commit=00000002-*/_SUCCESS")).unlink()
    committed_labels = {
        row.label for row in BatchStore(spark, output).images().collect()
    }
    assert 0 < len(committed_labels) < n_written < 60

    # Corrupt a committed file so that it would be quarantined if it were read again.
    write_file_with_mtime(
        input_dir / str(min(committed_labels)), b"no longer a batch", modified=2000
    )
    store = BatchStore(spark, output)
    assert [store.load_folders(paths), store.load_folders(paths)] == [1, 0]
    expected = [(label, 1 if label in committed_labels else 2) for label in range(60)]
    assert_rows_equal(store.images().select("label", "run_no"), expected)
    assert store.quarantine().isEmpty()


def test_partially_written_file_is_loaded_once_complete(spark, tmp_path, output):
    content = made_up.make_batch_file(np.random.default_rng(0), [4])
    path = tmp_path / "in" / "f"
    store, n_commits = BatchStore(spark, output), []
    for payload, modified in [
        (content[:99], 1),
        (content[:99], 1),
        (content, 2),
        (content, 3),
    ]:
        write_file_with_mtime(path, payload, modified)
        n_commits.append(store.load_folders([str(path)]))
    assert n_commits == [1, 0, 1, 0]
    assert_rows_equal(store.images().select("label"), [(4,)])


def test_current_images_are_unaffected_by_merge_order_replays_or_compaction(
    spark, awkward, tmp_path
):
    files_df = read_table(spark, awkward.path, "batch_files")
    bulk_table = CurrentImages(spark, str(tmp_path / "at once"))
    incremental_table = CurrentImages(
        spark, str(tmp_path / "piecemeal"), max_broadcast_files=0
    )
    bulk_table.merge(files_df)
    expected = bulk_table.read().drop("run_no").collect()

    early_df, late_df = split_by_id_range(files_df, "file_id", 2)
    incremental_table.merge(late_df)
    incremental_table.merge(early_df)
    incremental_table.compact()
    incremental_table.merge(early_df)
    assert_rows_equal(incremental_table.read().drop("run_no"), expected)
    assert incremental_table.store.images().count() == len(expected)
    assert_rows_equal(
        incremental_table.store.quarantine().select("file_path", "status"),
        [
            (file.file_path, file.status)
            for file in awkward.files
            if file.status != "ok"
        ],
    )
