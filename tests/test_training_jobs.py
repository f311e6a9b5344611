"""Tests for the training jobs: held-out accuracy, count consistency and insufficient data."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel

from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.plans.modelling import classification, experiments
from pixelframe.sources.tables import read_table
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, group_rows

PER_IMAGE_JOBS = [
    experiments.cross_validate_forest,
    experiments.neural_net_classifier,
    experiments.boosted_trees_classifier,
    experiments.reduced_feature_forest,
]


def assert_about_a_fifth(count, total):
    assert abs(count - total / 5) <= 2 * math.sqrt(total)


def compute_accuracy(rows):
    return np.mean([row.prediction == row.label for row in rows])


def assert_duplicate_predictions_match(result, source_rows):
    predictions = {row.image_id: row.prediction for row in result}
    by_digest = group_rows(source_rows, lambda row: plain.compute_md5(row.picture))
    duplicate_groups = [
        rows for digest, rows in by_digest.items() if digest and len(rows) > 1
    ]
    assert duplicate_groups
    assert all(
        len({predictions[row.image_id] for row in rows}) == 1
        for rows in duplicate_groups
    )


def assert_classifies_train_and_test(result, data, floor):
    assert_rows_equal(
        [row[:2] for row in result], [(r.image_id, r.label) for r in data.examples]
    )
    assert {row.side for row in result} == {"train", "test"}
    assert all(row.prediction in range(10) for row in result)
    test_rows = [row for row in result if row.side == "test"]
    assert_about_a_fifth(len(test_rows), len(result))
    assert compute_accuracy(test_rows) >= floor
    assert_duplicate_predictions_match(result, data.examples)


@pytest.mark.parametrize(
    "job", [classification.classify_gray_batches, classification.classify_rgb_batches]
)
def test_classify_batches(spark, learnable, job):
    (row,) = job(spark, learnable.path).collect()
    assert row.n_images == sum(
        image.label in range(10) for image in learnable.batch_images
    )
    assert row.n_rejected_files == sum(file.status != "ok" for file in learnable.files)
    assert_about_a_fifth(row.n_test, row.n_images)
    assert row.accuracy == row.n_correct / row.n_test >= 0.3
    assert float(row.report.removeprefix("Accuracy: ")) == row.accuracy


def test_report_is_independent_of_batch_file_order(spark, awkward, tmp_path):
    rows = [row.values() for row in reversed(awkward.table("batch_files"))]
    reordered_dir = made_up.write_tables(tmp_path, {"batch_files": rows})
    first = classification.classify_gray_batches(spark, awkward.path)
    second = classification.classify_gray_batches(spark, reordered_dir)
    assert first.collect() == second.collect()
    assert first.first().n_rejected_files == sum(
        file.status != "ok" for file in awkward.files
    )


def test_report_is_independent_of_input_partition_size(spark, learnable):
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    first, second = (
        classification.classify_gray_batches(session, learnable.path).collect()
        for session in (spark, small_partition_session)
    )
    assert first == second


@pytest.mark.parametrize(
    "job, table",
    [
        (classification.fit_image_model, "png_images"),
        (experiments.reduced_feature_forest, "planar_images"),
    ],
)
def test_model_is_independent_of_test_labels(spark, awkward, tmp_path, job, table):
    expected = job(spark, awkward.path).drop("label").collect()
    test_ids = {row.image_id for row in expected if row.side == "test"}
    source_rows = awkward.table(table)
    rows = [
        (r | {"label": 5} if r.image_id in test_ids else r).values()
        for r in source_rows
    ]
    assert test_ids
    assert_rows_equal(
        job(spark, made_up.write_tables(tmp_path, {table: rows})).drop("label"),
        expected,
        0,
    )


def test_scenario_study(spark, learnable, output):
    result = classification.scenario_study(spark, learnable.path, output).collect()
    by_scenario = {row.scenario: row for row in result}
    assert sorted(by_scenario) == [
        "baseline",
        "deeper",
        "logistic",
        "more_trees",
        "rgb",
    ]
    assert len({(row.n_images, row.n_test) for row in result}) == 1
    for row in result:
        assert row.accuracy == row.n_correct / row.n_test >= 0.25
        assert row.gain == row.accuracy - by_scenario["baseline"].accuracy
        assert row.accuracy_rank == 1 + sum(
            other.accuracy > row.accuracy for other in result
        )
    assert_rows_equal(spark.read.parquet(f"{output}/report"), result)


def test_fit_image_model(spark, learnable, awkward, output):
    result = classification.fit_image_model(spark, learnable.path, output).collect()
    expected = [
        (
            r.image_id,
            r.label,
            is_usable,
            is_usable and r.label in range(10),
            is_usable,
            is_usable,
        )
        for r in learnable.distinct_uploads
        for is_usable in [plain.shape(r.picture)[:2] == (32, 32)]
    ]
    assert_rows_equal(
        [(*row[:3], *(value is not None for value in row[3:])) for row in result],
        expected,
    )
    test_rows = [row for row in result if row.side == "test"]
    assert_about_a_fifth(len(test_rows), sum(row.side is not None for row in result))
    assert compute_accuracy(test_rows) >= 0.3
    assert all(0.1 <= row.confidence <= 1 for row in result if row.usable)
    assert_duplicate_predictions_match(result, learnable.distinct_uploads)

    unlabelled_df = read_table(spark, awkward.path, "png_images").select(
        "image_id", "image_data"
    )
    scored = PipelineModel.load(output).transform(unlabelled_df).collect()
    assert_rows_equal(
        [(row.image_id, row.prediction is not None) for row in scored],
        [(r.image_id, plain.shape(r.picture)[:2] == (32, 32)) for r in awkward.uploads],
    )


def test_train_random_forest(spark, learnable, output):
    trees = sorted(
        experiments.train_random_forest(spark, learnable.path, output).collect()
    )
    saved_model = RandomForestClassificationModel.load(output)
    assert [tree.tree_no for tree in trees] == list(range(10))
    for tree, saved_tree in zip(trees, saved_model.trees, strict=True):
        assert tree.n_images == len(learnable.examples)
        assert tree.depth + 1 <= tree.n_leaves <= 2**tree.depth <= 32
        assert tree.n_nodes == 2 * tree.n_leaves - 1 == saved_tree.numNodes
        assert (
            f"(feature {tree.root_feature} <="
            in saved_tree.toDebugString.splitlines()[1]
        )
        assert tree.train_accuracy == trees[0].train_accuracy >= 0.35


def test_sweep_forest_params(spark, learnable):
    rows = sorted(experiments.sweep_forest_params(spark, learnable.path).collect())
    assert [row[:2] for row in rows] == [
        (n, depth) for n in (10, 20, 50) for depth in (5, 10)
    ]
    assert len({row[2:5] for row in rows}) == 1
    best = max(rows, key=lambda row: row.validation_accuracy)
    assert best.n_images == len(learnable.examples)
    assert_about_a_fifth(best.n_validation, best.n_images)
    assert_about_a_fifth(best.n_test, best.n_images)
    assert best.test_accuracy >= 0.3
    for row in rows:
        assert row.validation_accuracy >= 0.3
        assert row.is_best == (row.test_accuracy is not None) == (row is best)


def test_cross_validate_forest(spark, learnable):
    result = experiments.cross_validate_forest(spark, learnable.path).collect()
    assert_rows_equal(
        [row[:2] for row in result], [(r.image_id, r.label) for r in learnable.examples]
    )
    folds = group_rows(result, lambda row: row.fold)
    assert sorted(folds) == list(range(5))
    for rows in folds.values():
        assert_about_a_fifth(len(rows), len(result))
        assert {row.fold_accuracy for row in rows} == {compute_accuracy(rows)}
    assert compute_accuracy(result) >= 0.35


def test_learning_curve(spark, learnable):
    rows = sorted(experiments.learning_curve(spark, learnable.path).collect())
    assert [row.train_percent for row in rows] == [10, 25, 50, 100]
    assert [row.n_train for row in rows] == sorted(row.n_train for row in rows)
    full = rows[-1]
    assert full.n_train + full.n_test == full.n_images == len(learnable.examples)
    assert_about_a_fifth(full.n_test, full.n_images)
    assert full.test_accuracy >= 0.3
    for row in rows:
        assert (
            abs(row.n_train - full.n_train * row.train_percent / 100)
            <= 2 * full.n_images**0.5
        )
        assert row.test_accuracy < row.train_accuracy <= 1


def test_grow_forest_until_plateau(spark, learnable):
    rows = sorted(
        experiments.grow_forest_until_plateau(spark, learnable.path).collect()
    )
    assert [row[:3] for row in rows] == [
        (n, 10 * n, len(learnable.examples)) for n in range(1, 11)
    ]
    assert_about_a_fifth(rows[0].n_held_out, rows[0].n_images)
    completed = [row for row in rows if row.accuracy is not None]
    assert (
        completed == rows[: len(completed)]
        and min(row.accuracy for row in completed) >= 0.3
    )
    gains = [
        curr.accuracy - prev.accuracy for prev, curr in zip(completed, completed[1:])
    ]
    assert [row.gain for row in rows] == [None, *gains, *[None] * (10 - len(completed))]
    assert all(gain >= 0.005 for gain in gains[:-1])
    assert gains[-1] < 0.005 or len(completed) == 10


def test_compare_classifiers(spark, learnable):
    rows = sorted(experiments.compare_classifiers(spark, learnable.path).collect())
    families = ["decision_tree", "logistic_regression", "naive_bayes", "random_forest"]
    assert [row.model_family for row in rows] == families
    for row in rows:
        assert (row.n_images, row.n_test) == (len(learnable.examples), rows[0].n_test)
        assert row.accuracy == row.n_correct / row.n_test >= 0.25
        assert row.train_accuracy >= 0.25


def test_neural_net_classifier(spark, learnable):
    result = experiments.neural_net_classifier(spark, learnable.path).collect()
    assert_classifies_train_and_test(result, learnable, floor=0.3)
    assert all(0.1 <= row.confidence <= 1 for row in result)


def test_boosted_trees_classifier(spark, learnable):
    result = experiments.boosted_trees_classifier(spark, learnable.path).collect()
    assert_classifies_train_and_test(result, learnable, floor=0.3)


def test_reduced_feature_forest(spark, learnable, output):
    result = experiments.reduced_feature_forest(spark, learnable.path, output).collect()
    assert_classifies_train_and_test(result, learnable, floor=0.25)
    images_df = select_labelled_images(
        read_table(spark, learnable.path, "planar_images")
    )
    scored_df = (
        PipelineModel.load(output).transform(images_df).select("image_id", "prediction")
    )
    assert_rows_equal(scored_df, [(row.image_id, row.prediction) for row in result])


def fit_softmax_regression(features, targets, penalty):
    """Fit L2-regularized softmax regression with Newton-CG and return weights and probabilities."""
    inputs = np.column_stack([features - features.mean(axis=0), np.ones(len(features))])
    weight_decay = np.append(np.full(features.shape[1], 2 * penalty), 1e-10)[:, None]
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    for _ in range(200):
        exp_logits = np.exp(inputs @ weights)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (probs - targets) / len(inputs) + weight_decay * weights
        if np.linalg.norm(gradient) < 1e-8:
            return weights[:-1], probs
        step = np.zeros_like(weights)
        residual = gradient
        direction = gradient
        while np.linalg.norm(residual) > 0.01 * np.linalg.norm(gradient):
            softmax_jvp = probs * (inputs @ direction)
            softmax_jvp -= probs * softmax_jvp.sum(axis=1, keepdims=True)
            hessian_product = (
                inputs.T @ softmax_jvp / len(inputs) + weight_decay * direction
            )
            residual_norm_sq = (residual**2).sum()
            step_size = residual_norm_sq / (direction * hessian_product).sum()
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual**2).sum() / residual_norm_sq * direction
        weights -= step / (1 + math.sqrt((gradient * step).sum()))
    raise AssertionError("no convergence")


def test_logistic_regression_fit(spark, data, output):
    result = experiments.logistic_regression_fit(spark, data.path, output).drop(
        "n_iterations"
    )
    features, labels = data.gray_examples
    classes = sorted(set(labels.tolist()))
    assert pq.read_table(output)["label"].to_pylist() == classes
    if not classes:
        assert result.isEmpty()
        return
    targets = labels[:, None] == classes
    weights, probs = fit_softmax_regression(features, targets, penalty=0.005)
    losses = -np.log(probs[targets])
    objective = losses.mean() + 0.005 * (weights**2).sum()
    expected = [
        (
            label,
            int(mask.sum()),
            losses[mask].mean(),
            np.linalg.norm(weights[:, i]),
            objective,
        )
        for i, (label, mask) in enumerate(zip(classes, targets.T))
    ]
    assert_rows_equal(result, expected, tolerance=0.003)


def test_naive_bayes_classifier(spark, data):
    features, labels = data.gray_examples
    classes = sorted(set(labels.tolist()))
    expected = []
    priors = [
        (np.sum(labels == label) + 1) / (len(labels) + len(classes))
        for label in classes
    ]
    sums_by_class = [features[labels == label].sum(axis=0) for label in classes]
    log_weights = np.log([(sums + 1) / (sums.sum() + 1024) for sums in sums_by_class])
    for row in data.distinct_uploads:
        feature_vector = plain.extract_model_features(row.picture, "gray")
        if feature_vector is not None and classes:
            scores = np.log(priors) + log_weights @ feature_vector
            prediction = classes[int(plain.best_class(scores, 1e-6))]
            expected.append((row.image_id, row.label, scores.max(), float(prediction)))
    assert_rows_equal(experiments.naive_bayes_classifier(spark, data.path), expected)


def test_naive_bayes_returns_no_rows_without_training_images(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, made_up.awkward_tables() | {"planar_images": []}
    )
    assert experiments.naive_bayes_classifier(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (classification.classify_gray_batches, 1),
        (classification.scenario_study, 5),
        (classification.fit_image_model, 0),
        (experiments.train_random_forest, 0),
        (experiments.sweep_forest_params, 6),
        (experiments.learning_curve, 4),
        (experiments.grow_forest_until_plateau, 10),
        (experiments.compare_classifiers, 4),
        *((job, 0) for job in PER_IMAGE_JOBS),
    ],
)
def test_empty_input_returns_zero_counts_and_null_metrics(spark, empty, job, n_rows):
    rows = job(spark, empty.path).collect()
    assert len(rows) == n_rows
    for row in rows:
        assert row.n_images == 0
        assert not any(isinstance(value, float) for value in row)


@pytest.mark.parametrize(
    "job",
    [
        *PER_IMAGE_JOBS,
        experiments.compare_classifiers,
        experiments.logistic_regression_fit,
    ],
)
def test_handles_identical_images_with_single_class(spark, tmp_path, job):
    rows = [(image_id, None, 32, 32, 3, bytes(3072), 7) for image_id in range(12)]
    result = job(
        spark, made_up.write_tables(tmp_path, {"planar_images": rows})
    ).collect()
    expected = {"prediction": 7.0, "accuracy": 1.0, "log_loss": 0.0}
    assert result
    for row in result:
        assert all(
            row[name] == value for name, value in expected.items() if name in row
        )
