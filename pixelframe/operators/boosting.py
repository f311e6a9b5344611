"""One-vs-rest gradient-boosted trees, with all classes trained in the same passes over the data.

The algorithm, thresholds and feature sampling match MLlib's ``GBTClassifier``. MLlib re-bins the
rows for each class, at four bytes per value, and re-caches them for each tree. Here rows are binned
and cached once, at one byte per value, and each pass aggregates one tree level for every class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.operators.blocks import Block, cached_blocks, sum_in_order
from pixelframe.operators.tree_training import feature_subsets, split_thresholds

# A tree is an array of nodes. The root is node 1, and node n has children 2n and 2n + 1.
_NODE = np.dtype(
    [("splits", "?"), ("feature", "i4"), ("last_left_bin", "u1"), ("value", "f8")]
)


class BoostedTrees(Estimator):
    """Gradient boosting with log loss, sampling ``sqrt(n_features)`` candidate features per node.

    Expects labels indexed by ``fit_classifier``. The number of rounds, depth, step size, seed and
    number of bins (at most 256) are read from ``settings``.
    """

    def __init__(self, settings: GBTClassifier) -> None:
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = self.settings
        thresholds = split_thresholds(dataset, self.settings)
        n_classes = int(dataset.agg(F.max("label")).first()[0]) + 1
        n_features = len(thresholds)

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                yield _bin_features(batch["values"], thresholds), batch[
                    "label"
                ].to_numpy()

        rows = dataset.select("label", vector_to_array("features").alias("values"))
        rounds = []
        subset_size = math.ceil(math.sqrt(n_features))
        with cached_blocks(rows, bin_batches) as blocks:
            for round_idx in range(settings.getMaxIter()):
                seed = settings.getSeed() + round_idx
                subsets = feature_subsets(
                    dataset.sparkSession, n_features, subset_size, seed
                )
                trees = _fit_boosting_round(
                    blocks, rounds, tee(subsets, n_classes), settings
                )
                trees["value"] *= settings.getStepSize() if rounds else 1
                rounds.append(trees)
        return BoostedTreesModel(thresholds, rounds)


class BoostedTreesModel(Model):
    """Predicts the class with the highest margin. Each boosting round holds one tree per class."""

    def __init__(self, thresholds: np.ndarray, rounds: list[np.ndarray]) -> None:
        super().__init__()
        self.thresholds, self.rounds = thresholds, rounds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds = self.thresholds
        trees_by_class = list(zip(*self.rounds))

        def predict(values: pa.Array) -> pa.Array:
            bins = np.asfortranarray(_bin_features(values, thresholds))
            margins = [_margins(trees, bins) for trees in trees_by_class]
            return pa.array(np.argmax(margins, axis=0).astype(np.float64))

        prediction = F.arrow_udf(predict, "double")(vector_to_array("features"))
        return dataset.withColumn("prediction", prediction)


def _fit_boosting_round(
    blocks: RDD,
    rounds: list[np.ndarray],
    subsets: Sequence[Iterator],
    settings: GBTClassifier,
) -> np.ndarray:
    """Fit one new tree per class, growing one level per pass over the data."""
    trees = np.zeros((len(subsets), 2 << settings.getMaxDepth()), _NODE)
    impurities = {(label, 1): None for label in range(len(trees))}
    for _ in range(settings.getMaxDepth()):
        # Sample feature subsets in reverse order of node creation.
        candidates = {
            (label, node): next(subsets[label]) for label, node in reversed(impurities)
        }
        if not candidates:
            break
        aggregate = partial(
            _compute_histograms, rounds, trees, candidates, settings.getMaxBins()
        )
        parent_impurities, impurities = impurities, {}
        for (label, node), histogram in zip(
            candidates, sum_in_order(blocks.map(aggregate))
        ):
            features = candidates[label, node]
            impurity = parent_impurities[label, node]
            for child, variance in _split_node(
                trees[label], node, features, histogram, impurity
            ):
                if abs(variance) >= np.finfo(float).eps:
                    impurities[label, child] = variance
    return trees


def _compute_histograms(
    rounds: list[np.ndarray], trees: np.ndarray, tried: dict, n_bins: int, block: Block
) -> np.ndarray:
    """Compute the residual count, sum and sum of squares per node, candidate feature and bin."""
    bins, labels = block
    leaf_indices = [_leaf_indices(tree, bins) for tree in trees]
    residuals = []
    histograms = []
    for label in range(len(trees)):
        signs = np.where(labels == label, 1.0, -1.0)
        margins = _margins([round_trees[label] for round_trees in rounds], bins)
        # Use extended precision because the last bit breaks ties between equally good splits.
        odds = np.exp(2 * signs * margins, dtype=np.longdouble).astype(np.float64)
        residuals.append(4 * signs / (1 + odds) if rounds else signs)
    for (label, node), features in tried.items():
        rows = np.flatnonzero(leaf_indices[label] == node)
        cells = (
            bins.T[features].take(rows, axis=1)
            + n_bins * np.arange(len(features))[:, None]
        )
        res, size = (
            np.tile(residuals[label][rows], len(features)),
            len(features) * n_bins,
        )
        histograms.append(
            [np.bincount(cells.ravel(), w, size) for w in (None, res, res * res)]
        )
    return np.array(histograms, np.float64).reshape(len(tried), 3, -1, n_bins)


def _split_node(
    tree: np.ndarray,
    node: int,
    features: np.ndarray,
    histogram: np.ndarray,
    impurity: float | None,
) -> list[tuple[int, float]]:
    """Apply the split with the largest variance reduction. Returns ``(child, variance)`` pairs."""
    cumulative = histogram.cumsum(axis=2)
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    if impurity is None:
        totals = left[:, 0, 0] + right[:, 0, 0]
        impurity, tree["value"][node] = _variance(totals), totals[1] / totals[0]
    n_rows = cumulative[0, 0, -1]
    gains = (
        impurity
        - left[0] / n_rows * _variance(left)
        - right[0] / n_rows * _variance(right)
    )
    gains[(left[0] == 0) | (right[0] == 0)] = 0
    feature_idx, last_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature_idx, last_bin] <= 0:
        return []
    tree[node] = True, features[feature_idx], last_bin, 0
    children = [2 * node, 2 * node + 1]
    sums = np.column_stack(
        [left[:, feature_idx, last_bin], right[:, feature_idx, last_bin]]
    )
    tree["value"][children] = sums[1] / sums[0]
    return list(zip(children, _variance(sums)))


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _margins(trees: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    return sum(tree["value"][_leaf_indices(tree, bins)] for tree in trees)


def _leaf_indices(tree: np.ndarray, bins: np.ndarray, node: int = 1) -> np.ndarray:
    has_split, feature, last_left_bin, _ = tree[node].item()
    if not has_split:
        return np.full(len(bins), node, np.int32)
    left = _leaf_indices(tree, bins, 2 * node)
    right = _leaf_indices(tree, bins, 2 * node + 1)
    return np.where(bins[:, feature] <= last_left_bin, left, right)


def _bin_features(values: pa.ListArray, thresholds: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's thresholds that it exceeds."""
    matrix = values.flatten().to_numpy().reshape(len(values), len(thresholds))
    return sum(
        (matrix > edges).view(np.uint8) for edges in np.ascontiguousarray(thresholds.T)
    )
