"""Tests for streaming job outputs, including after restarts and micro-batch replays."""

import datetime as dt
import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelframe.operators import forests
from pixelframe.sources.tables import read_table
from pixelframe.streaming import backfills
from pixelframe.streaming.aggregates import DailyAccuracy, NaiveBayesUpdate
from pixelframe.streaming.appends import (
    BatchFileIngest,
    GrayFeatureIngest,
    UploadScoring,
)
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, group_rows


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory whose name would match nothing if treated as a glob."""
    (tmp_path / "inbox [1]").mkdir()
    return tmp_path / "inbox [1]"


def append_and_run(job, table, rows):
    file_index = len(os.listdir(job.inbox))
    pq.write_table(
        made_up.build_arrow_table(table, rows), f"{job.inbox}/{file_index}.parquet"
    )
    return run_job(job)


def run_job(job):
    return job.catch_up(state_partitions=2)


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job.output, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_stream_ingest_batches(spark, data, output):
    expected = [
        (r.file_id, r.pos, r.label, plain.compute_md5(r.picture))
        for r in data.batch_images
    ]
    assert_rows_equal(
        backfills.stream_ingest_batches(spark, data.path, output), expected
    )
    quarantine_df = BatchFileIngest(spark, f"{output}/inbox", output).quarantine()
    rejected = [
        (f.file_id, f.file_path, f.status) for f in data.files if f.status != "ok"
    ]
    assert_rows_equal(quarantine_df.select("file_id", "file_path", "status"), rejected)


def test_stream_gray_features(spark, data, output):
    by_status = group_rows(data.distinct_uploads, lambda row: row.status == "ok")
    expected = [
        (
            r.image_id,
            r.label,
            *plain.compute_feature_digest(plain.to_grayscale(r.picture)),
        )
        for r in by_status[True]
    ]
    assert_rows_equal(
        backfills.stream_gray_features(spark, data.path, output), expected
    )
    job = GrayFeatureIngest(spark, f"{output}/inbox", output)
    rejected = [(r.image_id, r.label, r.image_data, r.status) for r in by_status[False]]
    assert_rows_equal(job.quarantine(), rejected)
    assert_rows_equal(
        [
            (row.image_id, row.features.toArray().tolist())
            for row in job.read().collect()
        ],
        [
            (r.image_id, plain.features(plain.to_grayscale(r.picture)).tolist())
            for r in by_status[True]
        ],
    )


def test_stream_score_images(spark, data):
    expected = [
        (
            r.image_id,
            r.label,
            plain.best_class(probs),
            None if probs is None else probs.max(),
        )
        for r in data.uploads
        for probs in [data.forests["gray_small"].probabilities(r.picture)]
    ]
    assert_rows_equal(backfills.stream_score_images(spark, data.path), expected)


def test_stream_naive_bayes_update(spark, data):
    valid_uploads = [
        r for r in data.distinct_uploads if plain.shape(r.picture)[:2] == (32, 32)
    ]
    by_label = group_rows(
        (r for r in valid_uploads if r.label in range(10)), lambda r: r.label
    )
    n_images = sum(map(len, by_label.values()))
    expected = []
    for label, rows in by_label.items():
        feature_sums = sum(
            plain.extract_model_features(r.picture, "gray") for r in rows
        )
        prior = (len(rows) + 1) / (n_images + len(by_label))
        weights = (feature_sums + 1) / (feature_sums.sum() + 1024)
        expected += [
            (label, i, len(rows), prior, weight) for i, weight in enumerate(weights)
        ]
    assert_rows_equal(backfills.stream_naive_bayes_update(spark, data.path), expected)


def test_ingest_accepts_old_files_and_is_idempotent_on_replay(spark, inbox, output):
    rng = np.random.default_rng(0)
    job = BatchFileIngest(spark, str(inbox), output)
    (inbox / "new").write_bytes(made_up.make_batch_file(rng, [1, 2]))
    run_job(job)
    (inbox / "years old").write_bytes(made_up.make_batch_file(rng, [3]))
    os.utime(inbox / "years old", (1000, 1000))
    run_job(job)
    delete_last_commit(job)
    assert run_job(job).lastProgress.batchId == 1
    expected = [("new", 0, 1), ("new", 1, 2), ("years old", 0, 3)]
    assert_rows_equal(job.read().select("file_path", "pos", "label"), expected)


def test_ingest_job_quarantines_empty_files(spark, inbox, output):
    job = BatchFileIngest(spark, str(inbox), output)
    (inbox / "empty").touch()
    (inbox / "junk").write_text("not a batch file")
    job.catch_up()
    assert_rows_equal(job.quarantine().select("file_path"), [("empty",), ("junk",)])

    job.seconds_between_sweeps = 1
    query = job.start(interval="1 second")
    deadline = time.monotonic() + 60
    try:
        (inbox / "empty too").touch()
        while job.quarantine().count() < 3:
            assert time.monotonic() < deadline
    finally:
        query.stop()


def test_archives_processed_files(spark, tmp_path, output):
    (inbox := tmp_path / "inbox").mkdir()
    job = BatchFileIngest(spark, str(inbox), output, archive=str(tmp_path / "archive"))
    for name in ("first", "second"):
        (inbox / name).write_bytes(
            made_up.make_batch_file(np.random.default_rng(0), [1])
        )
        run_job(job)
    deadline = time.monotonic() + 60
    while not list((tmp_path / "archive").rglob("first")):
        assert time.monotonic() < deadline
    assert_rows_equal(job.read().select("file_path"), [("first",), ("second",)])


def test_scoring_is_exactly_once_when_forest_exceeds_broadcast_limit(
    spark, awkward, inbox, output, monkeypatch
):
    forest = awkward.forests["gray_small"]
    monkeypatch.setattr(forests, "MAX_BROADCAST_NODES", len(forest.nodes) // 2)
    nodes_df = read_table(spark, awkward.path, "forest_nodes")
    job = UploadScoring(spark, str(inbox), output, nodes_df, "gray_small")
    append_and_run(
        job, "png_images", [row.values() for row in awkward.table("png_images")]
    )
    delete_last_commit(job)
    assert run_job(job).lastProgress.batchId == 0
    expected = [
        (r.image_id, plain.best_class(forest.probabilities(r.picture)))
        for r in awkward.uploads
    ]
    assert_rows_equal(job.read().select("image_id", "prediction"), expected)


def test_interrupted_backfill_resumes_despite_unrelated_file(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchFileIngest, "writer", lambda job: 1 / 0)
        backfills.stream_ingest_batches(spark, awkward.path, output)
    Path(output, "inbox", "notes.txt").write_text("not a batch file")
    result = backfills.stream_ingest_batches(spark, awkward.path, output)
    assert_rows_equal(
        result.select("file_id", "pos"),
        [(r.file_id, r.pos) for r in awkward.batch_images],
    )


def test_daily_accuracy_handles_late_and_duplicate_rows(spark, inbox, output):
    def make_row(prediction_id, year, prediction):
        return prediction_id, 1, 1, 3, prediction, None, dt.datetime(year, 1, 1, 23, 59)

    job = DailyAccuracy(spark, str(inbox), output)
    append_and_run(
        job, "predictions", [make_row(1, 2020, 3.0), make_row(2, 2025, None)]
    )
    null_accuracy_row = (1, dt.date(2025, 1, 1), 1, 0, 0, None)
    assert_rows_equal(
        job.read(), [(1, dt.date(2020, 1, 1), 1, 1, 1, 1.0), null_accuracy_row]
    )

    append_and_run(job, "predictions", [make_row(1, 2020, 3.0), make_row(3, 2020, 4.0)])
    delete_last_commit(job)
    assert run_job(job).lastProgress.numInputRows == 2
    assert_rows_equal(
        job.read(), [(1, dt.date(2020, 1, 1), 2, 2, 1, 0.5), null_accuracy_row]
    )


def test_naive_bayes_updates_from_new_uploads_only(spark, inbox, output):
    png_bytes = plain.write_png(made_up.picture(np.random.default_rng(0)))
    job = NaiveBayesUpdate(spark, str(inbox), output)
    append_and_run(job, "png_images", [(i, None, None, png_bytes, 4) for i in range(5)])
    append_and_run(
        job,
        "png_images",
        [(4, None, None, png_bytes, 4), (5, None, None, png_bytes, 6)],
    )
    delete_last_commit(job)
    assert run_job(job).lastProgress.numInputRows == 2
    priors_df = job.read().select("label", "n_images", "prior").distinct()
    assert_rows_equal(priors_df, [(4, 5, 0.75), (6, 1, 0.25)])


def test_polling_job_preserves_session_config(spark, inbox, output):
    original_conf = spark.conf.getAll
    job = GrayFeatureIngest(spark, str(inbox), output)
    query = job.start(interval="100 milliseconds", state_partitions=2)
    try:
        assert spark.conf.getAll == original_conf
        row = (1, None, None, plain.write_png(np.full((1, 1, 1), 255, np.uint8)), 2)
        pq.write_table(
            made_up.build_arrow_table("png_images", [row]), inbox / ".arriving"
        )
        (inbox / ".arriving").rename(inbox / "arrived.parquet")
        query.processAllAvailable()
        assert [list(row.features) for row in job.read().collect()] == [[1.0]]
    finally:
        query.stop()


def test_scoring_raises_on_unknown_model(spark, awkward, inbox, output):
    nodes_df = read_table(spark, awkward.path, "forest_nodes")
    with pytest.raises(ValueError, match="0 nodes"):
        UploadScoring(spark, str(inbox), output, nodes_df, "no such model")
