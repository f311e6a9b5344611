"""Test file I/O, batch record parsing and job output locations."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from pixelframe.functions.images import to_image
from pixelframe.plans.modelling.classification import classify_batch_folders
from pixelframe.sources import batch_files
from pixelframe.sources.files import file_contents, list_files, read_files, write_files
from pixelframe.sources.tables import literal_table
from pixelframe.sources.workspace import run_folder, shared_folder, store
from tests.support import made_up
from tests.support.compare import assert_rows_equal

FILES_SCHEMA = "file_path string, file_data binary"
FILE_TREE = {
    "top": b"1",
    "empty": b"",
    "a b/%20 [x]": b"22",
    "a b/deep/er/empty": b"",
    "plain/data.gz": b"not compressed",
}


@pytest.fixture
def tree(spark, tmp_path):
    hidden_files = {"_marker": b"x", ".partial/file": b"x", "plain/.empty": b""}
    files_df = literal_table(spark, (FILE_TREE | hidden_files).items(), FILES_SCHEMA)
    assert write_files(files_df, str(tmp_path / "tree")) == len(
        FILE_TREE | hidden_files
    )
    return str(tmp_path / "tree")


def test_read_files_and_list_files_return_all_visible_files(spark, tree):
    scanned_df = read_files(spark, [tree])
    assert_rows_equal(scanned_df.select("file_path", "file_data"), FILE_TREE.items())
    (listing_batch,) = list_files(spark, [tree]).toArrow().combine_chunks().to_batches()
    metadata_columns = listing_batch.drop_columns("location").to_pydict().values()
    assert_rows_equal(scanned_df, zip(*metadata_columns, file_contents(listing_batch)))


@pytest.mark.parametrize(
    "paths, expected",
    [
        (["top"], ["top"]),
        (["empty"], ["empty"]),
        (["top", "plain"], ["top", "plain/data.gz"]),
        (["a b", "a b/deep", "a*"], ["%20 [x]", "deep/er/empty"]),
    ],
)
def test_read_files_accepts_files_directories_globs_and_overlapping_paths(
    spark, tree, paths, expected
):
    files_df = read_files(spark, [f"{tree}/{path}" for path in paths])
    assert_rows_equal(files_df.select("file_path"), [(path,) for path in expected])


def test_missing_or_invalid_input_paths_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="no input paths"):
        classify_batch_folders(spark, [])
    with pytest.raises(FileNotFoundError):
        classify_batch_folders(spark, [str(tmp_path / "nowhere")])
    with pytest.raises(TypeError, match="list of paths"):
        classify_batch_folders(spark, str(tmp_path))


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/../../outside"])
def test_write_files_rejects_path_traversal(spark, tmp_path, output, path):
    with pytest.raises(PythonException, match="not a path below"):
        write_files(literal_table(spark, [(path, b"x")], FILES_SCHEMA), output)
    assert not (tmp_path / "outside").exists()


def test_png_encoding_splits_only_large_files_across_tasks(spark, tmp_path):
    rng = np.random.default_rng(0)
    for name, n_images in [("large", 11_000), ("small", 9)]:
        (tmp_path / name).write_bytes(made_up.make_batch_file(rng, [1] * n_images))
    records_df = batch_files.png_records(
        batch_files.read_batch_files(spark, [str(tmp_path)])
    )
    images_df = batch_files.select_images(records_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        images_df.groupBy("file_path", "task")
        .agg(F.count("image_data").alias("n"))
        .collect()
    )
    assert [row.n for row in partition_counts if row.file_path == "small"] == [9]
    large_file_counts = [row.n for row in partition_counts if row.file_path == "large"]
    assert sum(large_file_counts) == 11_000
    assert len(large_file_counts) >= min(4, spark.sparkContext.defaultParallelism)


def test_batch_image_shape_is_configurable(spark):
    content = pickle.dumps(
        {b"data": np.arange(6, dtype=np.uint8)[None], b"labels": [5]}
    )
    records_df = batch_files.batch_records(
        literal_table(spark, [("f", content)], FILES_SCHEMA), (1, 2, 3)
    )
    (row,) = (
        batch_files.select_images(records_df)
        .select("label", to_image("image"))
        .collect()
    )
    assert row == (5, (1, 2, 3, bytes([0, 2, 4, 1, 3, 5])))


def test_require_valid_files_raises_with_file_path(spark):
    # The synthetic file has more labels than images.
    content = made_up.make_batch_file(np.random.default_rng(0), [1], labels_=[1, 2])
    records_df = batch_files.batch_records(
        literal_table(spark, [("drop/batch_7", content)], FILES_SCHEMA)
    )
    with pytest.raises(
        SparkRuntimeException, match="drop/batch_7: bad_labels: 2 labels for 1"
    ):
        batch_files.select_images(batch_files.require_valid_files(records_df)).collect()


def test_existing_table_is_not_overwritten(spark, output):
    store(spark.range(3), output)
    with pytest.raises(AnalysisException, match="already exists"):
        store(spark.range(1), output)
    with pytest.raises(FileExistsError):
        write_files(literal_table(spark, [("_SUCCESS", b"x")], FILES_SCHEMA), output)
    assert spark.read.parquet(output).count() == 3


def test_each_run_gets_unique_path_under_shared_folder(spark):
    first_path, second_path = (run_folder(spark, "job") for _ in range(2))
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
