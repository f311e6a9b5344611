"""Multinomial logistic regression on 8-bit pixel values.

The objective, initialisation and convergence criterion match MLlib's ``LogisticRegression``. MLlib
caches eight bytes per value and scans them in every iteration; this uses one byte per value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from pixelframe.functions.features import predict_from_pixels
from pixelframe.functions.stacks import iter_features_strict
from pixelframe.operators.blocks import (
    Block,
    cached_blocks,
    coalesce_blocks,
    sum_in_order,
)
from pixelframe.operators.descent import minimise_lbfgs
from pixelframe.schema import MAX_SAMPLE

REGRESSION_SETTINGS = frozenset({"family", "regParam", "tol", "maxIter"})
"""The parameters that may differ from MLlib's defaults. The family must be ``multinomial``."""

_MATMUL_BATCH_ROWS = 256


class PixelRegression(Model):
    """Predicts class indices from ``image`` using an intercept and a weight vector per class."""

    def __init__(self, kind: str, intercepts: np.ndarray, weights: np.ndarray) -> None:
        super().__init__()
        self.feature_kind = kind
        self.intercepts = intercepts
        self.weights = weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_fn = partial(_scores, self.intercepts, self.weights)
        return dataset.withColumn(
            "prediction", predict_from_pixels(self.feature_kind, score_fn)
        )


def fit_pixel_regression(
    settings: LogisticRegression, examples: DataFrame, feature_kind: str, n_classes: int
) -> PixelRegression:
    """Fit the equivalent of ``settings.fit`` on ``image``, with class indices in ``label``.

    Both optimisation and regularisation apply to the weights of the standardised features.
    """
    classes = list(range(n_classes))
    reg_param = settings.getRegParam()

    def iter_labelled_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for rows, samples in iter_features_strict(batch["image"], feature_kind):
                yield samples, batch["label"].to_numpy()[rows]

    with cached_blocks(examples, iter_labelled_blocks) as cache:
        blocks = coalesce_blocks(cache)
        moments = sum_in_order(blocks.map(partial(_moments, n_classes)))
        if not np.any(moments):
            raise ValueError("there are no examples to learn from")
        counts = moments[:n_classes]
        n_rows = int(moments[:n_classes].sum())
        # Use arbitrary-precision integers so that a constant feature has exactly zero variance.
        sums, squares = moments[n_classes:].astype(object).reshape(2, -1)
        variances = (n_rows * squares - sums * sums) / (n_rows * max(n_rows - 1, 1))
        means = sums.astype(float) / n_rows / MAX_SAMPLE
        stds = np.sqrt(variances.astype(float))
        scales = np.divide(MAX_SAMPLE, stds, out=np.zeros_like(stds), where=stds > 0)

        def unstandardise(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights = params[:, 1:] * scales
            return params[:, 0] - weights @ means, weights

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            totals = sum_in_order(
                blocks.map(partial(softmax_sums, classes, *unstandardise(params)))
            )
            losses, intercept_grad, weight_grad = np.split(
                totals / n_rows, [1, 2], axis=1
            )
            scaled_grad = (
                weight_grad - intercept_grad * means
            ) * scales + reg_param * params[:, 1:]
            loss = losses.sum() + reg_param / 2 * np.square(params[:, 1:]).sum()
            return loss, np.hstack([intercept_grad, scaled_grad])

        params = np.zeros((n_classes, 1 + len(means)))
        params[:, 0] = np.log1p(counts) - np.log1p(counts).mean()
        if np.count_nonzero(counts) > 1:
            params = minimise_lbfgs(
                objective, params, settings.getMaxIter(), settings.getTol()
            )
    return PixelRegression(feature_kind, *unstandardise(params))


def softmax_sums(
    classes: list[int], intercepts: np.ndarray, weights: np.ndarray, block: Block
) -> np.ndarray:
    """Sum the log loss, intercept gradient and weight gradients over a block, one row per class."""
    sums = np.zeros((len(classes), 2 + weights.shape[1]))
    for start in range(0, len(block[0]), _MATMUL_BATCH_ROWS):
        samples, labels = (array[start : start + _MATMUL_BATCH_ROWS] for array in block)
        samples = samples.astype(np.float64)
        one_hot = labels[:, None] == classes
        logits = _scores(intercepts, weights, samples)
        logits -= logits.max(axis=1, keepdims=True)
        log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        errors = np.exp(log_probs) - one_hot
        sums[:, 0] -= (log_probs * one_hot).sum(axis=0)
        sums[:, 1] += errors.sum(axis=0)
        sums[:, 2:] += errors.T @ samples / MAX_SAMPLE
    return sums


def _scores(
    intercepts: np.ndarray, weights: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    return samples @ weights.T / MAX_SAMPLE + intercepts


def _moments(n_classes: int, block: Block) -> np.ndarray:
    """Return the class counts, per-feature sums and per-feature sums of squares, concatenated."""
    samples, labels = block
    squares = np.square(samples, dtype=np.uint16)
    sums = [values.sum(axis=0, dtype=np.int64) for values in (samples, squares)]
    return np.concatenate([np.bincount(labels, minlength=n_classes), *sums])
