"""Tests for physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pixelframe import partitioning
from pixelframe.catalog import get_table_jobs
from pixelframe.operators.image_tables import (
    decode_and_drop_invalid,
    decode_and_route_uploads,
)
from pixelframe.sources.tables import read_table
from tests.support.compare import get_query_plan


@pytest.fixture
def large_plan(spark, awkward, monkeypatch):
    """Return a function that gets a job's plan for simulated 1 TiB tables, with auto-broadcast disabled."""
    monkeypatch.setattr(partitioning, "input_bytes", lambda df: 1 << 40)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job_name: get_query_plan(
        get_table_jobs()[job_name](session, awkward.path)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def count_python_stages(plan):
    assert "BatchEvalPython" not in plan
    return plan.count("ArrowEvalPython") + plan.count("MapInArrow")


@pytest.mark.parametrize(
    "job, n_shuffles, n_python_stages",
    [
        ("encode_images", 0, 2),
        ("grayscale_images", 0, 2),
        ("map_images", 0, 2),
        ("extract_features", 0, 1),
        ("sql_image_functions", 1, 1),
        ("score_images", 1, 1),
        ("naive_bayes_classifier", 1, 1),
        ("classification_accuracy", 1, 0),
        ("probability_metrics", 1, 0),
        ("approx_confidence_quantiles", 1, 0),
        ("confusion_matrix", 2, 0),
        ("weighted_metrics", 2, 0),
        ("ensemble_scenarios", 2, 0),
        ("class_roc_auc", 3, 0),
        ("confident_mistakes", 1, 1),
        ("project_labelled_images", 0, 2),
    ],
)
def test_shuffle_and_python_stage_counts(large_plan, job, n_shuffles, n_python_stages):
    plan = large_plan(job)
    assert (plan.count("Exchange"), count_python_stages(plan)) == (
        n_shuffles,
        n_python_stages,
    )


@pytest.mark.parametrize(
    "job",
    [
        "accuracy_by_collection",
        "rank_scenarios",
        "paired_scenario_test",
        "parameter_effects",
        "bootstrap_accuracy_interval",
    ],
)
def test_label_reports_prune_wide_columns_and_avoid_cross_joins(large_plan, job):
    plan = large_plan(job)
    assert not re.search("image_data|probability|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("job", ["flatten_pixels", "append_derived_columns"])
def test_derived_tables_are_written_from_one_python_stage(
    large_plan, written_plans, job
):
    large_plan(job)
    assert [
        (plan.count("Exchange"), count_python_stages(plan)) for plan in written_plans
    ] == [(0, 1)]


@pytest.mark.parametrize(
    "job",
    [
        "build_gray_feature_table",
        "evaluate_stored_forests",
        "project_labelled_images",
        "union_batches",
        "union_image_tables",
        "upsert_redelivered_batches",
    ],
)
def test_batch_files_are_scanned_at_most_once_per_plan(large_plan, written_plans, job):
    plans = [large_plan(job), *written_plans]
    assert max(len(re.findall("ReadSchema: .*file_data", plan)) for plan in plans) == 1


@pytest.mark.parametrize("job", ["ingest_image_table", "export_and_read_png_folders"])
def test_directories_are_listed_once_on_executors(large_plan, written_plans, job):
    plans = [large_plan(job), *written_plans]
    assert not any("binaryFile" in plan for plan in plans)
    assert sum("is_folder" in plan for plan in plans) == 1


def test_confident_mistakes_applies_top_k_before_first_shuffle(large_plan):
    assert "worst_in_task" in large_plan("confident_mistakes").rpartition("Exchange")[2]


def test_filtering_on_a_decoded_image_does_not_decode_twice(spark, awkward):
    uploads = read_table(spark, awkward.path, "png_images")
    assert (
        count_python_stages(
            get_query_plan(decode_and_drop_invalid(uploads, "image_data"))
        )
        == 1
    )
    assert count_python_stages(get_query_plan(decode_and_route_uploads(uploads))) == 1


@pytest.mark.parametrize(
    "max_rows, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_row_limit(spark, max_rows, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = partitioning.broadcast_if_small(session.range(10), max_rows)
    unmatched_df = session.range(100).join(keys_df, "id", "left_anti")
    assert join in get_query_plan(unmatched_df)
    assert unmatched_df.agg(F.min("id"), F.count("*")).first() == (10, 90)
