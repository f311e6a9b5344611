"""Test beta quantiles against closed-form results and random samples."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.llm.beta import beta_quantile
from pixelframe.sources.tables import literal_table


def quantiles(spark, shape_params, share):
    df = literal_table(spark, shape_params, "a double, b double")
    return df.select("*", beta_quantile(F.col("a"), F.col("b"), share)).collect()


@pytest.mark.parametrize("share", [0.01, 0.05, 0.5, 0.9])
def test_quantile_matches_closed_form(spark, share):
    for a, _, value in quantiles(
        spark, [(a, 1.0) for a in (0.02, 0.3, 1.0, 4.0, 1e3, 1e9)], share
    ):
        assert value**a == pytest.approx(share, abs=1e-3)


def test_quantile_matches_empirical_cdf(spark):
    rng = np.random.default_rng(1)
    shapes = [0.02, 0.5, 3.0, 200.0, 1e10]
    for a, b, value in quantiles(spark, list(product(shapes, shapes)), 0.05):
        assert np.mean(rng.beta(a, b, 1_000_000) < value) == pytest.approx(
            0.05, abs=1.5e-3
        )


def test_handles_near_zero_null_and_invalid_parameters(spark):
    actual = quantiles(spark, [(1e-30, 2.0), (2.0, 1e-30), (None, 1.0)], 0.05)
    assert {a: value for a, _, value in actual} == {1e-30: 0.0, 2.0: 1.0, None: None}
    with pytest.raises(ValueError, match="share"):
        beta_quantile(F.lit(1), F.lit(1), 1.0)
