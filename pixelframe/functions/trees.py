"""Vectorised traversal of all trees in a stored forest for a batch of images."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelframe.schema import CHANNELS, MAX_SAMPLE, NUM_CLASSES


class ForestLimits(NamedTuple):
    """Pruning limits: keep trees with an index below ``num_trees``, truncated at ``max_depth``."""

    num_trees: int
    max_depth: int


NO_LIMITS = ForestLimits(2**31 - 1, 2**31 - 1)


class Forest(NamedTuple):
    """A model's nodes stored as parallel arrays. Both child indices of a leaf point to itself."""

    name: str
    feature_kind: str
    tree_nos: np.ndarray
    roots: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shares: np.ndarray

    def walk(self, samples: np.ndarray) -> list[np.ndarray]:
        """Return decision paths as one (trees x images) array of node indices per depth from 0."""
        image_indices = np.arange(len(samples))
        path = [np.repeat(self.roots[:, None], len(samples), axis=1)]
        while ((split_features := self.feature_no[path[-1]]) >= 0).any():
            if len(path) > len(self.feature_no):
                raise ValueError(f"the nodes of {self.name} form a cycle")
            node = path[-1]
            goes_left = (
                samples[image_indices, split_features] / MAX_SAMPLE
                <= self.threshold[node]
            )
            path.append(np.where(goes_left, self.left[node], self.right[node]))
        return path

    def share_sums(
        self, samples: np.ndarray, limits: Sequence[ForestLimits]
    ) -> Iterator[tuple[ForestLimits, int, np.ndarray]]:
        """Yield each set of limits with its tree count and summed class probabilities per image."""
        path = self.walk(samples)
        for num_trees, max_depth in limits:
            leaves = path[min(max_depth, len(path) - 1)][self.tree_nos < num_trees]
            yield ForestLimits(num_trees, max_depth), len(leaves), self.shares.take(
                leaves, axis=0
            ).sum(axis=0)

    def pixel_visits(
        self, samples: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Count split visits per pixel and sum the gains and losses in true-label probability."""
        path = np.stack(self.walk(samples))
        split_features = self.feature_no[path[:-1]]
        pixel_indices = (
            split_features[split_features >= 0] // CHANNELS[self.feature_kind]
        )
        prob_delta = np.diff(self.shares[path, labels], axis=0)[split_features >= 0]
        n_visits = np.bincount(pixel_indices)
        visited = np.flatnonzero(n_visits)
        return {
            "pixel_no": visited,
            "n_visits": n_visits[visited],
            "rise": np.bincount(pixel_indices, np.maximum(prob_delta, 0))[
                visited
            ].astype(np.float64),
            "fall": np.bincount(pixel_indices, np.maximum(-prob_delta, 0))[
                visited
            ].astype(np.float64),
        }


def forests_from_nodes(nodes: pa.Table) -> list[Forest]:
    """Build one forest per ``model_name``. The table must contain every node of each tree."""
    names = sorted(nodes["model_name"].unique().to_pylist())
    return [
        _build_forest(name, nodes.filter(pc.field("model_name") == name))
        for name in names
    ]


def _build_forest(name: str, nodes: pa.Table) -> Forest:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree_no, node_no, feature_no, left_no, right_no = (
        nodes[column].to_numpy().astype(np.int64)
        for column in ("tree_no", "node_no", "feature_no", "left_no", "right_no")
    )
    tree_base = tree_no << 32
    left, right = (
        np.searchsorted(
            tree_base + node_no, tree_base + np.where(feature_no < 0, node_no, child)
        )
        for child in (left_no, right_no)
    )
    counts = pc.list_flatten(nodes["class_counts"]).to_numpy().reshape(-1, NUM_CLASSES)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True, dtype=np.float64), 1)
    roots = np.flatnonzero(node_no == 0)
    kind = nodes["feature_kind"][0].as_py()
    threshold = nodes["threshold"].to_numpy()
    return Forest(
        name, kind, tree_no[roots], roots, feature_no, threshold, left, right, probs
    )
