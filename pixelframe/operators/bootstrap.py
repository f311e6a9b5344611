"""Bootstrap confidence intervals for accuracy, resampled at the image level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.scores import is_evaluable
from pixelframe.operators.metrics import accuracy
from pixelframe.schema import SEED


def accuracy_interval(
    predictions: DataFrame,
    by: Sequence[str],
    coverage: float = 0.95,
    n_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's accuracy with a bootstrap percentile interval (``low``, ``high``).

    An image's rows are resampled together, so only its row count and correct count matter. Spark
    counts the images for each ``(n_test, n_correct)`` pair, producing a small histogram per group.
    A multinomial draw from that histogram is equivalent to resampling the images themselves.
    """
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]

    @F.arrow_udf("array<double>")
    def compute_bounds(histograms: pa.Array, seeds: pa.Array) -> pa.Array:
        bounds = []
        for histogram, group_seed in zip(histograms, seeds.to_numpy().view(np.uint64)):
            n_rows, n_correct, n_images = (
                col.to_numpy() for col in histogram.values.flatten()
            )
            rng = np.random.default_rng(group_seed)
            resamples = rng.multinomial(
                n_images.sum(), n_images / n_images.sum(), n_resamples
            )
            bounds.append(
                np.quantile((resamples @ n_correct) / (resamples @ n_rows), quantiles)
            )
        return pa.array(bounds, pa.list_(pa.float64()))

    n_images = F.col("count")
    count_cols = ["n_test", "n_correct"]
    total_test, total_correct = (F.sum(n_images * F.col(name)) for name in count_cols)
    return (
        accuracy(predictions.filter(is_evaluable()), [*by, "image_id"])
        .groupBy(*by, *count_cols)
        .count()
        .groupBy(*by)
        .agg(
            total_test.alias("n_test"),
            F.sum(n_images).alias("n_images"),
            (total_correct / total_test).alias("accuracy"),
            F.sort_array(F.collect_list(F.struct(*count_cols, n_images))).alias(
                "kinds"
            ),
        )
        .filter(F.col("n_images") > 0)
        .withColumn("bounds", compute_bounds("kinds", F.xxhash64(F.lit(seed), *by)))
        .withColumns({"low": F.col("bounds")[0], "high": F.col("bounds")[1]})
        .drop("kinds", "bounds")
    )
