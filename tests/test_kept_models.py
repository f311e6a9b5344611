"""Tests for persisted models and the rows used to train them."""

import math

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import Vectors

from pixelframe.operators.custom_stages import fit_stages
from pixelframe.operators.image_models import ImageFeatures
from pixelframe.plans.modelling import classification, experiments
from pixelframe.sources.tables import read_table
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal
from tests.support.data_set import DataSet


def is_usable(row):
    return plain.shape(row.picture)[:2] == (32, 32)


def compute_accuracy(rows):
    return np.mean([row.prediction == row.label for row in rows])


def test_reloaded_rgb_model_reproduces_predictions_and_report(spark, awkward, output):
    (report,) = classification.classify_rgb_batches(
        spark, awkward.path, output
    ).collect()
    held_out = spark.read.parquet(f"{output}/predictions")
    images = spark.read.parquet(f"{output}/records/part=images")
    test_df = images.join(held_out, ["file_id", "pos"], "semi")
    model = PipelineModel.load(f"{output}/model")
    rescored_df = model.transform(test_df.withColumnRenamed("image", "image_data"))
    assert_rows_equal(
        rescored_df.select(held_out.columns), held_out.collect(), tolerance=0
    )
    assert rescored_df.count() == report.n_test
    assert rescored_df.filter("prediction = label").count() == report.n_correct


def test_train_on_batches_score_uploads(spark, learnable, output):
    result = classification.train_on_batches_score_uploads(
        spark, learnable.path, output
    ).collect()
    labelled = [r for r in learnable.batch_images if r.label in range(10)]
    expected = [
        ("batch", r.file_id, r.pos, r.label, True, True, True) for r in labelled
    ]
    for r in learnable.distinct_uploads:
        expected.append(
            ("png", r.image_id, 0, r.label, False, is_usable(r), is_usable(r))
        )
    assert_rows_equal(
        [(*row[:4], *(value is not None for value in row[4:])) for row in result],
        expected,
    )

    held_out = [row for row in result if row.side == "test"]
    assert abs(len(held_out) - len(labelled) / 5) <= 2 * math.sqrt(len(labelled))
    assert_rows_equal(
        spark.read.parquet(f"{output}/predictions"),
        [(*r[1:4], *r[5:]) for r in held_out],
    )
    assert (
        spark.read.parquet(f"{output}/report").first().accuracy
        == compute_accuracy(held_out)
        >= 0.3
    )
    uploads = [
        r for r in result if r.origin == "png" and r.confidence and r.label in range(10)
    ]
    assert compute_accuracy(uploads) >= 0.3


def test_predictions_are_null_without_training_images(spark, awkward, tmp_path):
    unlabelled = [(*row[:4], None) for row in made_up.awkward_tables()["png_images"]]
    data_dir = made_up.write_tables(
        tmp_path, {"batch_files": [], "png_images": unlabelled}
    )
    ids = [row.image_id for row in awkward.distinct_uploads]
    scored_df = classification.train_on_batches_score_uploads(spark, data_dir)
    assert_rows_equal(scored_df, [("png", n, 0, *[None] * 4) for n in ids])
    scored_df = classification.fit_custom_stages(spark, data_dir)
    assert_rows_equal(scored_df, [(n, None, False, None, None) for n in ids])


def test_fit_custom_stages(spark, awkward, output):
    result = classification.fit_custom_stages(spark, awkward.path, output).collect()
    uploads = awkward.distinct_uploads
    train_rows = [r for r in uploads if is_usable(r) and r.label in range(10)]
    matrix = np.array(
        [plain.extract_model_features(r.picture, "gray") for r in train_rows]
    )

    def standardised_norm(row):
        features = plain.extract_model_features(row.picture, "gray")
        return np.linalg.norm(
            (features - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1)
        )

    expected = [
        (
            r.image_id,
            r.label,
            usable and r.label in range(10),
            standardised_norm(r) if usable else None,
            usable,
        )
        for r in uploads
        for usable in [is_usable(r)]
    ]
    assert_rows_equal(
        [(*row[:4], row.prediction is not None) for row in result], expected
    )
    assert compute_accuracy([row for row in result if row.trained]) > 0.8

    input_df = (
        read_table(spark, awkward.path, "png_images")
        .select("image_id", "image_data")
        .distinct()
    )
    predictions_by_id = {row.image_id: row.prediction for row in result}
    assert_rows_equal(
        PipelineModel.load(output)
        .transform(input_df)
        .select("image_id", "image_data", "prediction"),
        [(r.image_id, r.image_data, predictions_by_id[r.image_id]) for r in uploads],
    )


@pytest.mark.parametrize("kind", [None, "rgb"])
def test_fit_stages_excludes_invalid_and_duplicate_uploads(spark, awkward, kind):
    seen_rows = []

    class SpyEstimator(Estimator):
        def _fit(self, dataset):
            seen_rows.extend(dataset.select("image_id").collect())
            return SQLTransformer(
                statement="SELECT *, length(image_data) AS size FROM __THIS__"
            )

    uploads = read_table(spark, awkward.path, "png_images")
    stages = (
        [SpyEstimator(), ImageFeatures(featureKind=kind)] if kind else [SpyEstimator()]
    )
    model = fit_stages(uploads, ["image_id"], stages)
    valid_uploads = [
        r
        for r in awkward.distinct_uploads
        if plain.extract_model_features(r.picture, kind) is not None
    ]
    assert_rows_equal(
        seen_rows, [(r.image_id,) for r in valid_uploads if r.label in range(10)]
    )
    sizes_df = model.transform(uploads).select("image_id", "size").dropna().distinct()
    assert_rows_equal(
        sizes_df, [(r.image_id, len(r.image_data)) for r in valid_uploads]
    )


def test_publish_forest_nodes(spark, learnable, empty, output):
    result = experiments.publish_forest_nodes(spark, learnable.path, output)
    n_images = len(learnable.examples)
    nodes_df = spark.read.parquet(f"{output}/forest_nodes.parquet")
    assert nodes_df.dtypes == read_table(spark, learnable.path, "forest_nodes").dtypes
    forest = DataSet(output).forests["gray_new"]
    probabilities = [forest.probabilities(row.picture) for row in learnable.examples]
    train_accuracy = np.mean(
        list(map(plain.best_class, probabilities)) == learnable.gray_examples[1]
    )
    assert_rows_equal(
        result, [(*node, n_images, train_accuracy) for node in nodes_df.collect()]
    )
    assert forest.trees == list(range(10)) and train_accuracy >= 0.35

    for (tree, node_no), node in forest.nodes.items():
        assert node_no or abs(sum(node.class_counts) - n_images) <= 5 * math.sqrt(
            n_images
        )
        if node.feature_no >= 0:
            child_counts = [
                forest.nodes[tree, n].class_counts
                for n in (node.left_no, node.right_no)
            ]
            assert np.add(*child_counts).tolist() == node.class_counts
    model = RandomForestClassificationModel.load(f"{output}/model")
    for features, expected in zip(learnable.gray_examples[0][:20], probabilities):
        np.testing.assert_allclose(
            model.predictProbability(Vectors.dense(features)), expected
        )
    assert experiments.publish_forest_nodes(spark, empty.path).collect() == []
