"""Test that optimised random forest training produces the same models as MLlib."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from pixelframe.operators import estimators
from pixelframe.operators.experiments import Trial, cross_validate, run_trials
from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.operators.training import as_label, fit_classifier, training_set
from pixelframe.sources.tables import read_table
from tests.support.work import recorded_jobs

KEY_COLUMNS = ["image_id"]


@pytest.fixture
def pictures(spark, learnable):
    return select_labelled_images(read_table(spark, learnable.path, "planar_images"))


def test_deep_forest_shuffles_histograms_from_fewer_tasks_and_matches_mllib(
    spark, pictures
):
    estimator = estimators.random_forest(num_trees=3, max_depth=7)
    with training_set(pictures, KEY_COLUMNS, n_rows=20_000) as dataset:
        train_df = dataset.with_features().select(
            as_label(F.col("label"), 10), "features"
        )
        with recorded_jobs(spark) as jobs:
            forest = fit_classifier(estimator, train_df).model
        assert (dataset.n_partitions, jobs[-1][0].numTasks) == (8, 4)
        expected = RandomForestClassifier.fit(estimator, train_df)
        assert forest.toDebugString == expected.toDebugString
        assert forest.extractParamMap() == expected.extractParamMap()
        assert (
            forest.transform(train_df).collect()
            == expected.transform(train_df).collect()
        )


def assert_same_without_value_validation(run_experiment, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier, "_fit", lambda *_: pytest.fail("values are checked")
        )
        actual = sorted(run_experiment().collect())
    monkeypatch.setattr(
        "pixelframe.operators.training.has_tree_steps", lambda spark: False
    )
    assert actual == sorted(run_experiment().collect())


def test_run_trials_skips_value_validation(pictures, monkeypatch):
    trials = {"rgb": Trial(estimators.random_forest(2, 3), "rgb")}
    assert_same_without_value_validation(
        lambda: run_trials(pictures, KEY_COLUMNS, trials), monkeypatch
    )


def test_cross_validate_skips_value_validation(pictures, monkeypatch):
    def run_cross_validation():
        return cross_validate(
            pictures, KEY_COLUMNS, estimators.random_forest(2, 3), n_folds=2
        )

    assert_same_without_value_validation(run_cross_validation, monkeypatch)
