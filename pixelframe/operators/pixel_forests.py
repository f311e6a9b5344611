"""Random forests trained directly on 8-bit pixel values.

The algorithm, thresholds and random sampling match MLlib's ``RandomForestClassifier``, so the
trees are identical. MLlib scans its input three times as doubles and caches it at four bytes per
value; this implementation scans it once and caches it at one byte per value. Tasks build class
histograms by node, feature and bin, a shuffle sums them by node, and only each node's best split
is collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from pixelframe.functions.features import predict_from_pixels
from pixelframe.functions.stacks import iter_features_strict
from pixelframe.operators import tree_training
from pixelframe.operators.blocks import (
    Block,
    cached_blocks,
    coalesce_blocks,
    sum_in_order,
)
from pixelframe.schema import MAX_SAMPLE, NUM_FEATURES

FOREST_SETTINGS = frozenset(
    {
        "numTrees",
        "maxDepth",
        "maxBins",
        "maxMemoryInMB",
        "featureSubsetStrategy",
        "seed",
    }
)
"""The parameters that may differ from MLlib's defaults. The subset strategy must be ``sqrt``."""

_N_VALUES = MAX_SAMPLE + 1
_FEATURE_VALUES = np.arange(_N_VALUES) / MAX_SAMPLE
_EPSILON = np.finfo(float).eps
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000
# Limits the task count: each task shuffles a histogram per node, however few rows reach that node.
_ROWS_PER_TASK_AND_NODE = 32
_MIN_TASKS = 4
_HISTOGRAM_BATCH_NODES = 32
_HISTOGRAM_BATCH_ROWS = 1024


class PixelForest(Model):
    """A random forest that predicts class indices from ``image``. Node n is the root of tree n.

    Pixel values above a node's ``cut`` go to node ``left + 1``, and all others go to ``left``.
    A leaf points to itself.
    """

    def __init__(
        self, settings: RandomForestClassifier, kind: str, nodes: np.ndarray
    ) -> None:
        super().__init__()
        self.settings = settings
        self.feature_kind = kind
        self.nodes = nodes

    def to_mllib(self) -> Model:
        """Convert to the equivalent MLlib model, which takes ``features`` and can be saved."""
        impurities = _gini(self.nodes["counts"].T)
        n_features = NUM_FEATURES[self.feature_kind]
        return tree_training.forest_from_nodes(
            self.settings, self.nodes, impurities, n_features
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vote_fn = partial(_sum_votes, self.nodes, self.settings.getNumTrees())
        return dataset.withColumn(
            "prediction", predict_from_pixels(self.feature_kind, vote_fn)
        )


def fit_pixel_forest(
    settings: RandomForestClassifier,
    examples: DataFrame,
    feature_kind: str,
    n_classes: int,
) -> PixelForest:
    """Fit the same forest as ``settings.fit``, from ``image`` and a class index in ``label``."""
    spark = examples.sparkSession
    n_trees = settings.getNumTrees()

    def iter_training_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            bootstrap_counts = (
                batch["draws"]
                .flatten()
                .to_numpy()
                .astype(np.uint8)
                .reshape(-1, n_trees)
            )
            for rows, samples in iter_features_strict(batch["image"], feature_kind):
                yield np.hstack([samples, bootstrap_counts[rows]]), batch[
                    "label"
                ].to_numpy()[rows]

    bootstrapped_df = tree_training.with_bootstrap_counts(examples, settings)
    with cached_blocks(bootstrapped_df, iter_training_blocks) as blocks:
        thresholds, n_rows = _compute_thresholds(
            spark, blocks, NUM_FEATURES[feature_kind], settings
        )
        nodes = _grow_trees(
            spark, coalesce_blocks(blocks), thresholds, n_rows, n_classes, settings
        )
    return PixelForest(settings, feature_kind, _prune(nodes))


def _compute_thresholds(
    spark: SparkSession, blocks: RDD, n_features: int, settings: RandomForestClassifier
) -> tuple[list[np.ndarray], int]:
    """Return per-feature thresholds from the rows MLlib would sample, and the total row count."""
    partition_sizes = blocks.mapPartitions(
        lambda partition: [sum(len(labels) for _, labels in partition)]
    ).collect()
    if not (n_rows := sum(partition_sizes)):
        raise ValueError("there are no examples to learn from")
    n_bins = min(settings.getMaxBins(), n_rows)
    fraction = min(1.0, max(n_bins * n_bins, _MIN_THRESHOLD_SAMPLE_ROWS) / n_rows)
    sampled_indices = tree_training.sample_threshold_indices(
        spark, partition_sizes, fraction, settings.getSeed()
    )

    def count_values(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[np.ndarray]:
        indices = np.array(sampled_indices[partition_id], np.intp)
        for matrix, _ in partition:
            samples = matrix[
                indices[(indices >= 0) & (indices < len(matrix))], :n_features
            ]
            flat_indices = samples + _N_VALUES * np.arange(n_features)
            yield np.bincount(
                flat_indices.ravel(), minlength=n_features * _N_VALUES
            ).astype(np.int32)
            indices -= len(matrix)

    value_counts = sum_in_order(blocks.mapPartitionsWithIndex(count_values)).reshape(
        n_features, -1
    )
    return [
        _equal_frequency_thresholds(counts, fraction * n_rows, n_bins)
        for counts in value_counts.astype(np.float64)
    ], n_rows


def _equal_frequency_thresholds(
    counts: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split a feature's values into roughly equal-frequency bins.

    Rows missing from the expected sample size are counted as zeros.
    """
    n_nonzero = counts[1:].sum()
    counts[0] = (
        n_expected - n_nonzero
        if n_expected - n_nonzero > _EPSILON * n_nonzero * 100
        else 0
    )
    values = _FEATURE_VALUES[counts > 0]
    cumulative_counts = counts[counts > 0].cumsum().tolist()
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    split_indices = []
    target_count = n_expected / n_bins
    for index, (current_count, next_count) in enumerate(pairwise(cumulative_counts)):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(index)
            target_count += n_expected / n_bins
    return midpoints[split_indices]


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    thresholds: list[np.ndarray],
    n_rows: int,
    n_classes: int,
    settings: RandomForestClassifier,
) -> np.ndarray:
    """Split pending nodes until none remain, as many per pass as ``maxMemoryInMB`` allows."""
    n_trees = settings.getNumTrees()
    subset_size = math.ceil(math.sqrt(len(thresholds)))
    bins = np.array(
        [edges.searchsorted(_FEATURE_VALUES) for edges in thresholds], np.uint8
    )
    histogram_bytes = np.array(
        [8 * n_classes * (len(edges) + 1) for edges in thresholds]
    )
    subsets = tree_training.feature_subsets(
        spark, len(thresholds), subset_size, settings.getSeed()
    )
    nodes = _make_leaves(0, n_trees, n_classes)
    pending = [(tree, tree, 0) for tree in range(n_trees)]
    while pending:
        nodes_by_tree = defaultdict(list)
        features_by_node = {}
        free_bytes = settings.getMaxMemoryInMB() << 20
        while pending:
            features = next(subsets)
            if (
                free_bytes := free_bytes - histogram_bytes[features].sum()
            ) < 0 and features_by_node:
                break
            tree, node, depth = pending.pop()
            nodes_by_tree[tree].append((node, depth))
            features_by_node[node] = features

        n_tasks = max(
            _MIN_TASKS,
            math.ceil(n_rows / (_ROWS_PER_TASK_AND_NODE * len(features_by_node))),
        )
        coalesced_blocks = (
            blocks.coalesce(n_tasks) if n_tasks < blocks.getNumPartitions() else blocks
        )
        splits = _find_splits(
            coalesced_blocks, nodes, list(nodes_by_tree), features_by_node, bins
        )
        left = len(nodes)
        nodes = np.concatenate(
            [nodes, _make_leaves(left, 2 * len(features_by_node), n_classes)]
        )
        for tree in tree_training.tree_order(spark, nodes_by_tree):
            for node, depth in nodes_by_tree[tree]:
                gain, subset_index, split_bin, child_counts = splits[node]
                nodes["counts"][node] = parent_counts = child_counts.sum(axis=0)
                if gain <= 0 or depth == settings.getMaxDepth():
                    continue
                feature = features_by_node[node][subset_index]
                cut = np.count_nonzero(bins[feature] <= split_bin) - 1
                nodes[node] = (
                    feature,
                    cut,
                    thresholds[feature][split_bin],
                    gain,
                    left,
                    parent_counts,
                )
                nodes["counts"][left : left + 2] = child_counts
                for child, counts in enumerate(child_counts, left):
                    if (
                        depth + 1 < settings.getMaxDepth()
                        and np.count_nonzero(counts) > 1
                    ):
                        pending.append((tree, child, depth + 1))
                left += 2
        nodes = nodes[:left]
    return nodes


def _find_splits(
    blocks: RDD, nodes: np.ndarray, trees: list[int], tried: dict, bins: np.ndarray
) -> dict[int, tuple]:
    """Return the ``_best_splits`` result for each node in ``tried``, in one pass over the data.

    ``tried`` maps each node to its candidate features.
    """
    n_batches = math.ceil(len(tried) / _HISTOGRAM_BATCH_NODES)
    n_tasks = min(
        n_batches, blocks.getNumPartitions(), blocks.context.defaultParallelism
    )
    splits_by_batch = (
        blocks.mapPartitions(partial(_build_histograms, nodes, trees, tried, bins))
        .reduceByKey(partial(np.add, dtype=np.int64), n_tasks)
        .mapValues(_best_splits)
        .collectAsMap()
    )
    return dict(
        zip(
            tried,
            (
                split
                for batch_id in range(n_batches)
                for split in splits_by_batch[batch_id]
            ),
        )
    )


def _build_histograms(
    nodes: np.ndarray,
    trees: list[int],
    tried: dict,
    bins: np.ndarray,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Count a partition's bootstrapped rows by node, class, candidate feature and bin.

    Yields ``(batch_id, histograms)`` for each batch of nodes.
    """
    features = np.array(list(tried.values()), np.intp)
    node_to_slot = np.full(len(nodes), -1)
    node_to_slot[list(tried)] = np.arange(len(tried))
    n_classes = nodes["counts"].shape[1]
    subset_size = features.shape[1]
    n_bins = int(bins.max()) + 1
    histograms = np.zeros((len(tried), n_classes, subset_size, n_bins), np.int32)
    bin_starts = features * _N_VALUES
    offsets = np.arange(subset_size) * n_bins
    for matrix, labels in blocks:
        flat_values = matrix.ravel("F")
        column_starts = features * len(matrix)
        for tree in trees:
            bootstrap_counts = matrix[:, len(bins) + tree]
            in_bag_rows = np.flatnonzero(bootstrap_counts)
            row_slots = node_to_slot[
                _find_leaves(nodes, tree, flat_values, len(matrix), in_bag_rows)
            ]
            in_bag_rows, row_slots = (
                in_bag_rows[row_slots >= 0],
                row_slots[row_slots >= 0],
            )
            for start in range(0, len(in_bag_rows), _HISTOGRAM_BATCH_ROWS):
                rows, slots = (
                    array[start : start + _HISTOGRAM_BATCH_ROWS]
                    for array in (in_bag_rows, row_slots)
                )
                samples = flat_values.take(
                    column_starts.take(slots, axis=0) + rows[:, None]
                )
                flat_indices = (
                    (slots * n_classes + labels[rows]) * subset_size * n_bins
                )[:, None] + offsets
                flat_indices += bins.take(bin_starts.take(slots, axis=0) + samples)
                weights = bootstrap_counts[rows].astype(np.int32).repeat(subset_size)
                np.add.at(histograms.reshape(-1), flat_indices.ravel(), weights)
    for batch_id, start in enumerate(range(0, len(histograms), _HISTOGRAM_BATCH_NODES)):
        batch = histograms[start : start + _HISTOGRAM_BATCH_NODES]
        yield batch_id, batch.astype(np.min_scalar_type(batch.max()))


def _best_splits(histograms: np.ndarray) -> list[tuple]:
    """Return the highest-gain split for each node.

    Each split is (gain, index into the feature subset, last left bin, class counts per child).
    """
    splits = []
    for histogram in histograms:
        left = histogram.cumsum(axis=2, dtype=np.float64)
        right, parent = left[..., -1:] - left, left[:, 0, -1]
        left_weight, right_weight = (
            child.sum(axis=0) / max(parent.sum(), 1) for child in (left, right)
        )
        gains = _gini(parent) - left_weight * _gini(left) - right_weight * _gini(right)
        gains[(left_weight == 0) | (right_weight == 0)] = 0
        subset_index, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        child_counts = np.array(
            [left[:, subset_index, split_bin], right[:, subset_index, split_bin]]
        )
        splits.append(
            (gains[subset_index, split_bin], subset_index, split_bin, child_counts)
        )
    return splits


def _gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity along axis 0. Subtraction order determines how tied splits resolve."""
    proportions = counts / np.maximum(counts.sum(axis=0), 1)
    return np.subtract.reduce(proportions * proportions, axis=0, initial=1.0)


def _make_leaves(start_index: int, n_leaves: int, n_classes: int) -> np.ndarray:
    split_fields = [
        ("feature", "i8"),
        ("cut", "u1"),
        ("threshold", "f8"),
        ("gain", "f8"),
        ("left", "i8"),
    ]
    nodes = np.zeros(
        n_leaves, np.dtype([*split_fields, ("counts", "f8", (n_classes,))], align=True)
    )
    nodes["cut"], nodes["left"] = MAX_SAMPLE, np.arange(
        start_index, start_index + n_leaves
    )
    return nodes


def _prune(nodes: np.ndarray) -> np.ndarray:
    """Collapse a node into a leaf when both children are leaves that predict the same class."""
    left_children = nodes["left"]
    predictions = nodes["counts"].argmax(axis=1)
    for node in reversed(range(len(nodes))):
        left = left_children[node]
        right = left_children[node] + 1
        if left != node and (
            left_children[left],
            left_children[right],
            predictions[left],
        ) == (left, right, predictions[right]):
            left_children[node], nodes["cut"][node] = node, MAX_SAMPLE
    return nodes


def _find_leaves(
    nodes: np.ndarray,
    tree: int,
    flat_values: np.ndarray,
    stride: int,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Return each row's leaf index. A row's values start at its offset and are ``stride`` apart."""
    node_ids = np.full(len(row_offsets), tree)
    while not np.array_equal(left := nodes["left"][node_ids], node_ids):
        node_ids = left + (
            flat_values.take(nodes["feature"][node_ids] * stride + row_offsets)
            > nodes["cut"][node_ids]
        )
    return node_ids


def _sum_votes(nodes: np.ndarray, n_trees: int, samples: np.ndarray) -> np.ndarray:
    """Sum each row's leaf class probabilities across all trees."""
    probabilities = nodes["counts"] / np.maximum(
        nodes["counts"].sum(axis=1, keepdims=True), 1
    )
    row_offsets = np.arange(len(samples)) * samples.shape[1]
    return sum(
        probabilities[_find_leaves(nodes, tree, samples.ravel(), 1, row_offsets)]
        for tree in range(n_trees)
    )
