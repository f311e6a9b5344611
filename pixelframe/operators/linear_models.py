"""Linear classifiers on grayscale features: naive Bayes and softmax regression."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelframe.functions.features import array_sum, linear_scores
from pixelframe.functions.images import with_pushdown_barrier
from pixelframe.functions.scores import argmax_class
from pixelframe.functions.stacks import iter_feature_batches
from pixelframe.operators.blocks import cached_blocks, sum_in_order
from pixelframe.operators.components import exact_components
from pixelframe.operators.descent import lbfgs_direction
from pixelframe.operators.pixel_regression import softmax_sums
from pixelframe.operators.profiles import class_pixel_sums
from pixelframe.operators.training import (
    repartition_deterministically,
    training_partitions,
)
from pixelframe.schema import GRAY, MAX_SAMPLE, NUM_FEATURES, IMAGE_SIZE
from pixelframe.sources.tables import literal_table

SCORE_TOLERANCE = 1e-6
"""Log scores within this tolerance are tied, and ties go to the lowest class."""

# Typical p * (1 - p) for ten classes. Affects convergence speed, but not the optimum.
_CURVATURE = 0.05
_GRADIENT_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 30


class LinearModel(NamedTuple):
    """A linear classifier with an intercept and 1,024 weights for each of up to ten classes."""

    classes: list[int]
    intercepts: np.ndarray
    weights: np.ndarray

    def scores(self) -> Column:
        """Return per-class scores for ``image``, or null if it is unreadable or not 32 x 32."""
        return linear_scores("image", GRAY, self.weights, self.intercepts)

    def classify(self, images: DataFrame) -> DataFrame:
        """Replace ``image`` with the top ``log_score`` and ``prediction``; drop unscorable rows."""
        scores = F.col("scores")
        labels = F.lit(self.classes).cast("array<double>")
        return (
            images.withColumn("scores", with_pushdown_barrier(self.scores()))
            .filter(F.array_size(scores) > 0)
            .withColumn("log_score", F.array_max(scores))
            .withColumn(
                "prediction", labels[argmax_class(scores, SCORE_TOLERANCE).cast("int")]
            )
            .drop("image", "scores")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage, with one row per class."""
        rows = zip(self.classes, self.intercepts.tolist(), self.weights.tolist())
        return literal_table(
            spark, rows, "label bigint, intercept double, weights array<double>"
        )


def naive_bayes_table(pixel_sums: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Compute a multinomial model's ``prior`` and ``weight`` from ``class_pixel_sums``."""
    smoothed_count = F.col("n_images") + smoothing
    smoothed_total = F.col("total") / MAX_SAMPLE + smoothing
    return pixel_sums.select(
        "label",
        "feature_no",
        "n_images",
        (
            smoothed_count
            / F.sum(smoothed_count).over(Window.partitionBy("feature_no"))
        ).alias("prior"),
        (
            smoothed_total / F.sum(smoothed_total).over(Window.partitionBy("label"))
        ).alias("weight"),
    )


def fit_naive_bayes(images: DataFrame, smoothing: float = 1.0) -> LinearModel:
    """Fit multinomial naive Bayes in one pass, without materializing feature vectors."""
    return load_naive_bayes(naive_bayes_table(class_pixel_sums(images), smoothing))


def load_naive_bayes(model_df: DataFrame) -> LinearModel:
    """Collect a ``naive_bayes_table`` (at most 10,240 rows) into a ``LinearModel``."""
    table = model_df.toArrow().sort_by(
        [("label", "ascending"), ("feature_no", "ascending")]
    )
    label, prior, weight = (
        table[name].to_numpy().reshape(-1, NUM_FEATURES[GRAY])
        for name in ("label", "prior", "weight")
    )
    return LinearModel(label[:, 0].tolist(), np.log(prior[:, 0]), np.log(weight))


def fit_softmax_regression(
    examples: DataFrame,
    key_cols: Sequence[str],
    penalty: float,
    max_iterations: int = 2000,
) -> tuple[LinearModel, int]:
    """Fit L2-regularised softmax regression and return the model and the iteration count.

    Minimises mean log loss plus ``penalty`` times the sum of squared weights. Features are not
    standardised and intercepts are not penalised. Images are cached as bytes, and each iteration
    sums their gradients. Neighbouring pixels are highly correlated, so the optimiser is
    preconditioned with scaled principal components, which takes far fewer iterations.
    """
    n_images, labels = examples.agg(F.count("*"), F.collect_set("label")).first()
    classes = sorted(labels)
    if len(classes) < 2:
        zeros = np.zeros((len(classes), NUM_FEATURES[GRAY]))
        return LinearModel(classes, zeros[:, 0], zeros), 0
    pca = exact_components(examples, GRAY)
    if pca.n_images < n_images:
        raise ValueError(
            f"gray models need readable {IMAGE_SIZE} x {IMAGE_SIZE} images"
        )
    hessian_diag = _CURVATURE * np.maximum(pca.variances, 1e-12) + 2 * penalty
    basis = pca.directions / np.sqrt(hessian_diag)[:, None]
    intercept_scale = _CURVATURE**-0.5

    def build_model(params: np.ndarray) -> LinearModel:
        weights = params[:, 1:] @ basis
        return LinearModel(
            classes, params[:, 0] * intercept_scale - weights @ pca.means, weights
        )

    # An 8-bit pixel value takes one eighth of the memory of a double-precision feature.
    n_partitions = training_partitions(n_images, NUM_FEATURES[GRAY] // 8)
    images = repartition_deterministically(examples, key_cols, n_partitions).select(
        "label", "image"
    )
    with cached_blocks(
        images, lambda batches: iter_feature_batches(batches, GRAY, "label")
    ) as blocks:

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            means = sum_in_order(blocks.map(partial(softmax_sums, *model))) / n_images
            losses = means[:, 0]
            intercept_grad = means[:, 1]
            weight_grad = means[:, 2:]
            centred_grad = (
                weight_grad
                + 2 * penalty * model.weights
                - np.outer(intercept_grad, pca.means)
            )
            gradient = np.column_stack(
                [intercept_grad * intercept_scale, centred_grad @ basis.T]
            )
            return losses.sum() + penalty * np.square(model.weights).sum(), gradient

        initial_params = np.zeros((len(classes), 1 + len(basis)))
        best_params, n_iterations = _minimise(objective, initial_params, max_iterations)
    return build_model(best_params), n_iterations


def class_losses(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``n_images`` and the mean softmax ``log_loss`` for each label."""
    scores = F.col("scores")
    max_score = F.col("highest")
    label_position = F.array_position(
        F.lit(model.classes).cast("array<bigint>"), F.col("label")
    )
    log_sum_exp = max_score + F.log(
        array_sum(F.transform(scores, lambda s: F.exp(s - max_score)))
    )
    return (
        examples.withColumn("scores", model.scores())
        .withColumn("highest", F.array_max(scores))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_images"),
            F.avg(log_sum_exp - F.element_at(scores, label_position.cast("int"))).alias(
                "log_loss"
            ),
        )
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, int]:
    """Minimise a convex objective with L-BFGS and return the solution and the step count.

    ``objective`` must return both the loss and its gradient.
    """
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for n_steps in range(max_steps):
        if np.linalg.norm(gradient) <= _GRADIENT_TOLERANCE:
            return params, n_steps
        step = lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step = step / 2
        if trial[0] >= loss:
            return params, n_steps
        if np.vdot(step, grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params, max_steps
