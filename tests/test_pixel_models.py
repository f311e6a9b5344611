"""Check that models fitted on raw image bytes match MLlib models fitted on feature vectors."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pixelframe.operators.descent import minimise_lbfgs
from pixelframe.operators.estimators import logistic_regression, random_forest
from pixelframe.operators.experiments import Trial, cross_validate, run_trials
from pixelframe.operators.image_models import ImageFeatures, fit_pixel_model
from pixelframe.operators.training import (
    fit_classifier,
    learns_from_samples,
    training_set,
)
from pixelframe.operators.tuning import sweep_forests
from pixelframe.schema import IMAGE_SCHEMA
from pixelframe.sources.tables import literal_table

KEY_COLUMNS = ["image_id"]


def make_noisy_examples(spark, n_rows, channels=(1,)):
    """Generate noise images, brighter for higher labels, with some constant and some two-valued pixels."""
    rng, rows = np.random.default_rng(7), []
    for image_id in range(n_rows):
        label = image_id % 3
        n_channels = channels[image_id % len(channels)]
        pixels = rng.integers(0, 200 + 20 * label, (32, 32, n_channels), np.uint8)
        pixels[0], pixels[1], pixels[2] = 0, 255, pixels[2] & 128
        rows.append((image_id, label, (32, 32, n_channels, pixels.tobytes())))
    schema = f"image_id bigint, label bigint, image {IMAGE_SCHEMA.simpleString()}"
    return literal_table(spark, rows, schema)


def assert_same_without_vectors(experiment, monkeypatch):
    def fail_on_vectorisation(image, feature_kind):
        return array_to_vector(
            F.array(F.raise_error("an image was widened").cast("double"))
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            "pixelframe.operators.training.model_vector", fail_on_vectorisation
        )
        result = sorted(experiment().collect())
    monkeypatch.setattr(
        "pixelframe.operators.training.learns_from_samples", lambda _: False
    )
    assert result == sorted(experiment().collect())


def test_run_trials_skips_vectorisation(spark, monkeypatch):
    examples = make_noisy_examples(spark, 150, channels=(3,))
    trials = {
        "rgb": Trial(random_forest(2, 3), "rgb"),
        "logistic": Trial(logistic_regression().setMaxIter(5)),
    }
    assert_same_without_vectors(
        lambda: run_trials(examples, KEY_COLUMNS, trials), monkeypatch
    )


def test_cross_validate_skips_vectorisation(spark, monkeypatch):
    examples = make_noisy_examples(spark, 150)
    forest = random_forest(2, 3)
    assert_same_without_vectors(
        lambda: cross_validate(examples, KEY_COLUMNS, forest, 2), monkeypatch
    )


def test_sweep_forests_skips_vectorisation(spark, monkeypatch):
    examples = make_noisy_examples(spark, 150)
    assert_same_without_vectors(
        lambda: sweep_forests(examples, KEY_COLUMNS, [2], [3]), monkeypatch
    )


def test_fit_pixel_model_skips_vectorisation(spark, monkeypatch):
    examples = make_noisy_examples(spark, 150)
    features = ImageFeatures(inputCol="image")

    def fit_and_score():
        model = fit_pixel_model(examples, KEY_COLUMNS, random_forest(2, 3), features)
        return model.transform(examples).select("image_id", "prediction", "probability")

    assert_same_without_vectors(fit_and_score, monkeypatch)


@pytest.mark.parametrize(
    "count, n_trees, depth, memory",
    [(3, 4, 2, 256), (40, 2, 0, 256), (300, 7, 8, 1), (10_500, 2, 3, 256)],
    ids=[
        "fewer rows than bins",
        "only roots",
        "levels in several passes",
        "sampled thresholds",
    ],
)
def test_forest_fitted_on_bytes_matches_mllib_trees(
    spark, count, n_trees, depth, memory
):
    estimator = random_forest(n_trees, depth).setMaxMemoryInMB(memory)
    with training_set(
        make_noisy_examples(spark, count, (1, 1, 1, 3)), KEY_COLUMNS, n_rows=15_000
    ) as data:
        df = data.with_features()
        custom, mllib = (
            fit_classifier(estimator, df, range(3), kind) for kind in ("gray", None)
        )
        assert custom.model.to_mllib().toDebugString == mllib.model.toDebugString
        actual, expected = (
            clf.predict(df).select("prediction").collect() for clf in (custom, mllib)
        )
        assert actual == expected


def test_logistic_regression_fitted_on_bytes_matches_mllib_weights(spark):
    with training_set(make_noisy_examples(spark, 200), KEY_COLUMNS, 200) as data:
        custom, mllib = (
            fit_classifier(
                logistic_regression(), data.with_features(), range(3), kind
            ).model
            for kind in ("gray", None)
        )
    np.testing.assert_allclose(
        custom.weights, mllib.coefficientMatrix.toArray(), atol=1e-9
    )
    np.testing.assert_allclose(
        custom.intercepts, mllib.interceptVector.toArray(), atol=1e-8
    )


@pytest.mark.parametrize("distance", [0.01, 0.52, 40.0])
def test_lbfgs_converges_when_initial_step_is_too_large_or_too_small(distance):
    def quadratic_objective(point):
        return np.square(point - distance).sum(), 2 * (point - distance)

    assert minimise_lbfgs(quadratic_objective, np.zeros(1), 50, 1e-9) == pytest.approx(
        distance
    )


def test_unsupported_params_fall_back_to_mllib(spark):
    assert learns_from_samples(random_forest(50, 10)) and learns_from_samples(
        logistic_regression()
    )
    unsupported_estimators = [
        random_forest().setImpurity("entropy"),
        random_forest().setFeatureSubsetStrategy("all"),
        random_forest().setMinInstancesPerNode(5),
        random_forest().setThresholds([0.1, 0.9]),
        logistic_regression().setElasticNetParam(0.5),
        logistic_regression().setStandardization(False),
    ]
    assert not any(map(learns_from_samples, unsupported_estimators))
