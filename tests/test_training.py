"""Tests for the training operators, covering data leakage and reproducibility."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators import estimators
from pixelframe.operators.experiments import (
    Trial,
    cross_validate,
    fit_and_predict,
    run_trials,
)
from pixelframe.operators.image_models import ImageFeatures, fit_pixel_model
from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.split import assign_folds, assign_splits
from pixelframe.operators.training import (
    fit_classifier,
    repartition_deterministically,
    training_partitions,
    training_set,
)
from pixelframe.operators.tuning import (
    SWEEP_SPLIT_WEIGHTS,
    grow_with_early_stopping,
    sweep_forests,
)
from pixelframe.sources.tables import read_table
from tests.support.compare import assert_rows_equal, get_query_plan

KEY_COLUMNS = ["image_id"]


@pytest.fixture
def pictures(spark, awkward):
    """Return labelled images from eight classes, with labels 0 and 5 absent."""
    return select_labelled_images(read_table(spark, awkward.path, "planar_images"))


def relabel_rows(df, condition):
    label = F.when(condition, 5).otherwise(F.col("label"))
    return df.select("image_id", label.alias("label"), "image")


def test_predictions_are_independent_of_partitioning_and_test_labels(pictures):
    relabelled_df = relabel_rows(
        assign_splits(pictures, KEY_COLUMNS), F.col("side") == "test"
    ).repartition(5)
    first, second = (
        fit_and_predict(df, KEY_COLUMNS, estimators.random_forest())
        .drop("label")
        .collect()
        for df in (pictures, relabelled_df)
    )
    assert_rows_equal(first, second, tolerance=0)


def test_caching_images_instead_of_vectors_gives_same_model(pictures, monkeypatch):
    expected = fit_and_predict(
        pictures, KEY_COLUMNS, estimators.random_forest()
    ).collect()
    monkeypatch.setattr(
        "pixelframe.operators.training._CACHED_VECTOR_BYTES_PER_CORE", 0
    )
    assert_rows_equal(
        fit_and_predict(pictures, KEY_COLUMNS, estimators.random_forest()),
        expected,
        tolerance=0,
    )


def test_cache_eviction_preserves_partitioning_and_row_order(spark, pictures):
    with training_set(pictures.repartition(5), KEY_COLUMNS, pictures.count()) as data:
        partitioned_df = data.rows.select("image_id", F.spark_partition_id(), "gray")
        expected = partitioned_df.collect()
        spark.catalog.clearCache()
        assert partitioned_df.select("*").collect() == expected


def test_cross_validation_excludes_held_out_fold_from_training(pictures):
    relabelled_df = relabel_rows(
        assign_folds(pictures, KEY_COLUMNS, 3), F.col("fold") == 1
    )
    result = cross_validate(
        relabelled_df, KEY_COLUMNS, estimators.decision_tree(max_depth=8), n_folds=3
    )
    assert {row.fold_accuracy for row in result.collect() if row.fold == 1} == {0.0}


def test_forest_selection_is_independent_of_test_labels(pictures):
    relabelled_df = relabel_rows(
        assign_splits(pictures, KEY_COLUMNS), F.col("side") == "test"
    )
    first, second = (
        sweep_forests(df, KEY_COLUMNS, [1, 6], [1, 4])
        for df in (pictures, relabelled_df)
    )
    assert (
        first.drop("test_accuracy").collect() == second.drop("test_accuracy").collect()
    )
    assert (
        first.dropna().first().test_accuracy
        > second.dropna().first().test_accuracy
        == 0
    )


def test_non_contiguous_labels_do_not_shift_predictions(pictures):
    result = fit_and_predict(pictures, KEY_COLUMNS, estimators.naive_bayes()).collect()
    assert np.mean([row.prediction == row.label for row in result]) > 0.8


def test_pixel_model_preserves_non_contiguous_labels(pictures):
    featurizer = ImageFeatures(inputCol="image")
    model = fit_pixel_model(pictures, KEY_COLUMNS, estimators.naive_bayes(), featurizer)
    result = model.transform(pictures).collect()
    assert np.mean([row.prediction == row.label for row in result]) > 0.8
    for row in result:
        assert row.probability[int(row.prediction)] == row.confidence
        assert row.probability[0] == row.probability[5] == 0


def test_training_on_mixed_image_sizes_raises_and_releases_cache(spark, awkward):
    spark.catalog.clearCache()
    uploads_df = (
        read_table(spark, awkward.path, "png_images").filter("label = 1").distinct()
    )
    mixed_size_df = uploads_df.select(
        "image_id", "label", F.col("image_data").alias("image")
    )
    with pytest.raises(Exception, match="gray models need readable 32 x 32 images"):
        run_trials(
            mixed_size_df, KEY_COLUMNS, {"forest": Trial(estimators.random_forest())}
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_large_training_set_is_repartitioned_within_size_limit(pictures):
    n_rows = 30_000_000_000
    n_partitions = training_partitions(n_rows, 3072)
    assert n_rows / n_partitions * 3072 * 8 <= 256 << 20
    assert f"{n_partitions}), REPARTITION_BY_NUM" in get_query_plan(
        repartition_deterministically(pictures, KEY_COLUMNS, n_partitions)
    )


def test_repartition_deduplicates_in_single_shuffle(spark, awkward):
    partitioned_df = repartition_deterministically(
        read_table(spark, awkward.path, "png_images"), KEY_COLUMNS, 3, has_repeats=True
    )
    assert get_query_plan(partitioned_df).count("Exchange") == 1
    assert_rows_equal(
        partitioned_df.select(KEY_COLUMNS),
        [(row.image_id,) for row in awkward.distinct_uploads],
    )


def test_sweep_results_match_independently_trained_forests(spark, learnable):
    images_df = select_labelled_images(
        read_table(spark, learnable.path, "planar_images")
    )
    sweep_results = sweep_forests(images_df, KEY_COLUMNS, [2, 5], [2, 4]).collect()
    with training_set(
        assign_splits(images_df, KEY_COLUMNS, SWEEP_SPLIT_WEIGHTS),
        KEY_COLUMNS,
        sweep_results[0].n_images,
    ) as data:
        df = data.with_features()
        train_df = df.filter("side = 'train'")
        validation_df = df.filter("side = 'validation'")
        for row in sweep_results:
            forest = fit_classifier(
                estimators.random_forest(row.num_trees, row.max_depth), train_df
            )
            assert (
                row.validation_accuracy
                == accuracy(forest.predict(validation_df)).first().accuracy
            )


def test_logistic_regression_stops_on_convergence(spark, learnable):
    images_df = select_labelled_images(
        read_table(spark, learnable.path, "planar_images")
    )
    with training_set(images_df, KEY_COLUMNS, images_df.count()) as data:
        default, strict = (
            fit_classifier(
                estimator, data.with_features()
            ).model.summary.objectiveHistory
            for estimator in (
                estimators.logistic_regression(),
                estimators.logistic_regression(tolerance=1e-7),
            )
        )
    assert len(default) < len(strict) and default[-1] == pytest.approx(
        strict[-1], rel=1e-3
    )


def test_incremental_forest_does_not_train_on_test_labels(pictures):
    relabelled_df = relabel_rows(
        assign_splits(pictures, KEY_COLUMNS), F.col("side") == "test"
    )
    steps = grow_with_early_stopping(
        relabelled_df, KEY_COLUMNS, max_steps=2, max_depth=8
    ).collect()
    assert [step.accuracy for step in steps] == [0.0, 0.0]
