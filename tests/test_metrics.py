"""Check metrics against MLlib evaluators and approximate metrics against their error bounds."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from pixelframe.functions.scores import is_evaluable
from pixelframe.operators import comparison, metrics
from pixelframe.operators.bootstrap import accuracy_interval
from pixelframe.plans.evaluation.metrics import (
    approx_confidence_quantiles,
    bootstrap_accuracy_interval,
)
from pixelframe.sources.tables import literal_table, read_table
from tests.support.compare import assert_rows_equal, group_rows


def get_valid_predictions(data):
    rows = data.table("predictions")
    return [
        row for row in rows if row.label in range(10) and row.prediction in range(10)
    ]


def test_ungrouped_metrics_match_mllib(spark, awkward):
    predictions = read_table(spark, awkward.path, "predictions")
    averaged = metrics.averaged_metrics(predictions).first()
    evaluator = MulticlassClassificationEvaluator()
    actual = {
        "accuracy": metrics.accuracy(predictions).first().accuracy,
        "weightedPrecision": averaged.weighted_precision,
        "f1": averaged.weighted_f1,
    }
    # Normalise -0.0, which the evaluator would treat as a separate class.
    evaluable_df = predictions.filter(is_evaluable()).select(
        "label", F.abs("prediction").alias("prediction")
    )
    for name, value in actual.items():
        assert value == pytest.approx(
            evaluator.setMetricName(name).evaluate(evaluable_df)
        )


def test_accuracy_is_null_for_empty_input(spark, empty):
    predictions = read_table(spark, empty.path, "predictions")
    assert metrics.accuracy(predictions).collect() == [(0, 0, 0, None)]


@pytest.mark.parametrize("lowest, step", [(0.1, 1e-12), (0.0, 1 / 79), (0.0, 1e-310)])
def test_auc_counts_all_pairs_within_and_across_buckets(spark, lowest, step):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 10, 400)
    scores = lowest + step * (rng.integers(0, 60, (400, 10)) + 20 * np.eye(10)[labels])
    rows = zip(labels.tolist(), scores.tolist())
    expected = []
    for label in range(10):
        margins = (
            scores[labels == label, label][:, None] - scores[labels != label, label]
        )
        expected.append((label, *margins.shape, (np.sign(margins).mean() + 1) / 2))
    predictions = literal_table(
        session, rows, "label bigint, probability array<double>"
    )
    assert_rows_equal(metrics.roc_auc(predictions), expected)


def test_missing_baseline_yields_null_gains_and_no_pairs(spark, awkward):
    predictions = read_table(spark, awkward.path, "predictions")
    scenarios = read_table(spark, awkward.path, "scenarios").filter(
        "scenario_name != 'baseline'"
    )
    ranked = comparison.rank_by_accuracy(
        comparison.scenario_accuracy(predictions, scenarios), "scenario_name"
    )
    assert {row.gain for row in ranked.collect()} == {None}
    assert comparison.mcnemar_test(predictions, scenarios).isEmpty()


def test_bootstrap_accuracy_interval(spark, data):
    result = {
        r.scenario_id: r
        for r in bootstrap_accuracy_interval(spark, data.path).collect()
    }
    scenarios = group_rows(get_valid_predictions(data), lambda row: row.scenario_id)
    assert result.keys() == scenarios.keys()
    for scenario, rows in scenarios.items():
        image_groups = group_rows(rows, lambda row: row.image_id).values()
        sizes = np.array([len(group) for group in image_groups])
        n_correct = np.array(
            [
                sum(row.prediction == row.label for row in group)
                for group in image_groups
            ]
        )
        actual = result[scenario]
        accuracy = n_correct.sum() / len(rows)
        assert (actual.n_test, actual.n_images, actual.accuracy) == (
            len(rows),
            len(sizes),
            accuracy,
        )
        assert 0 <= actual.low <= actual.high <= 1
        # The normal approximation needs many correct and many misclassified images, none dominating the rows.
        if (
            min(sum(n_correct > 0), sum(n_correct < sizes)) >= 50
            and sizes.max() < len(rows) / 10
        ):
            std_error = math.hypot(*(n_correct - accuracy * sizes)) / len(rows)
            assert actual.low == pytest.approx(
                accuracy - 1.96 * std_error, abs=0.75 * std_error
            )
            assert actual.high == pytest.approx(
                accuracy + 1.96 * std_error, abs=0.75 * std_error
            )


def test_duplicate_predictions_do_not_narrow_confidence_interval(spark):
    base_df = spark.range(10_000).select(
        F.col("id").alias("image_id"),
        F.lit(1).alias("label"),
        (F.col("id") < 5000).cast("double").alias("prediction"),
    )
    original, duplicated = (
        accuracy_interval(df, []).first() for df in (base_df, base_df.union(base_df))
    )
    assert (original.low, original.high) == (duplicated.low, duplicated.high)
    assert (original.low, original.high) == pytest.approx((0.4902, 0.5098), abs=0.002)


def test_approx_confidence_quantiles(spark, data):
    valid_rows = [
        row
        for row in get_valid_predictions(data)
        if [p is not None and 0 <= p <= 1 for p in row.probability or []] == [True] * 10
    ]
    groups = group_rows(
        valid_rows, lambda row: (row.scenario_id, row.prediction == row.label)
    )
    result = approx_confidence_quantiles(spark, data.path).collect()
    assert_rows_equal(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for actual in result:
        rows = groups[actual[:2]]
        n_images = len({row.image_id for row in rows})
        assert abs(actual.approx_images - n_images) <= max(2, 0.05 * n_images)
        confidences = np.array([row.probability[int(row.prediction)] for row in rows])
        for quantile, value in [
            (0.1, actual.q10),
            (0.5, actual.q50),
            (0.9, actual.q90),
        ]:
            assert value in confidences
            assert (
                np.mean(confidences < value) - 0.01
                <= quantile
                <= np.mean(confidences <= value) + 0.01
            )
