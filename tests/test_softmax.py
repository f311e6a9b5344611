"""Tests for the training cost of softmax regression."""

from pixelframe.plans.modelling.experiments import logistic_regression_fit


def test_fit_converges_within_60_iterations(spark, learnable):
    assert 0 < logistic_regression_fit(spark, learnable.path).first().n_iterations <= 60
