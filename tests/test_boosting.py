"""Test joint multiclass boosting against one-vs-rest MLlib models."""

import numpy as np
import pytest

from pixelframe.operators import estimators
from pixelframe.operators.blocks import sum_in_order
from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.operators.training import fit_classifier, training_set
from pixelframe.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.work import recorded_jobs


def test_joint_boosting_shares_passes_and_matches_mllib_predictions(spark, learnable):
    images_df = select_labelled_images(
        read_table(spark, learnable.path, "planar_images")
    )
    estimator = estimators.boosted_trees(num_trees=2, max_depth=3)
    with training_set(images_df, ["image_id"], images_df.count()) as dataset:
        train_df = dataset.with_features()
        with recorded_jobs(spark) as jobs:
            joint_model = fit_classifier(estimator, train_df)
        assert 2 * 3 <= len(jobs) < 10 * 2
        one_vs_rest_model = fit_classifier(
            estimators.NativeOneVsRest(estimator.settings), train_df
        )
        actual, expected = (
            model.predict(train_df).select("image_id", "prediction").collect()
            for model in (joint_model, one_vs_rest_model)
        )
    assert_rows_equal(actual, expected, tolerance=0)


@pytest.mark.parametrize("n_partitions", [2, 35])
def test_sum_in_order_covers_all_partitions_and_skips_empty_ones(spark, n_partitions):
    arrays_rdd = spark.sparkContext.parallelize(
        [np.array([1, n]) for n in range(20)], n_partitions
    )
    assert sum_in_order(arrays_rdd).tolist() == [20, 190]
