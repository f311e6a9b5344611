"""Tests that Python workers receive bounded Arrow batches regardless of files per task."""

import pickle

import numpy as np
import pytest

from pixelframe.catalog import get_table_jobs
from tests.support import made_up

N_FILES, IMAGES_PER_FILE = 12, 200


@pytest.fixture
def run_in_few_tasks(spark, tmp_path, monkeypatch):
    """Yield a job runner that uses 7 MB of synthetic files and fails on input batches over 3 MB."""
    batch = {
        b"data": np.zeros((IMAGES_PER_FILE, 3072), np.uint8),
        b"labels": [1] * IMAGES_PER_FILE,
    }
    file_metadata = tuple(made_up.awkward_tables()["batch_files"][0])[1:4]
    files = [
        (file_id, *file_metadata, pickle.dumps(batch)) for file_id in range(N_FILES)
    ]
    data_dir = made_up.write_tables(
        tmp_path, made_up.awkward_tables() | {"batch_files": files}
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_check)
    yield lambda job_name: get_table_jobs()[job_name](spark, data_dir).collect()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_classify_gray_batches_limits_arrow_batch_size(run_in_few_tasks):
    (report,) = run_in_few_tasks("classify_gray_batches")
    assert report.n_images == N_FILES * IMAGES_PER_FILE


def test_evaluate_stored_forests_limits_arrow_batch_size(run_in_few_tasks):
    report = run_in_few_tasks("evaluate_stored_forests")
    assert {row.n_images for row in report} == {N_FILES * IMAGES_PER_FILE}
