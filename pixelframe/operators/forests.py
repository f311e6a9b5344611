"""Score images with random forests stored as a table with one row per node.

Trees are broadcast so that images are never shuffled. A table with too many nodes to broadcast is
processed one group of trees at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelframe.functions.images import pixel_position
from pixelframe.functions.scores import (
    argmax_class,
    is_valid_class,
    is_correct,
    probability_of,
)
from pixelframe.functions.stacks import list_array, iter_image_slices
from pixelframe.functions.trees import (
    NO_LIMITS,
    ForestLimits,
    Forest,
    forests_from_nodes,
)
from pixelframe.operators.image_tables import union_all
from pixelframe.operators.sampling import stratified_sample
from pixelframe.schema import CHANNELS, NUM_CLASSES, RGB, SEED, IMAGE_SIZE
from pixelframe.sources.workspace import materialize

MAX_BROADCAST_NODES = 1_000_000
"""About 110 MB of node arrays in each Python worker."""

_FOREST_SIZE_COLUMNS = ["num_trees", "max_depth"]
_PROBABILITY_SUMS_SCHEMA = (
    "model_name string, num_trees int, max_depth int, n_trees int, sums array<double>"
)
_PIXEL_VISITS_SCHEMA = (
    "model_name string, pixel_no bigint, n_visits bigint, rise double, fall double"
)


def score(
    images: DataFrame,
    nodes: DataFrame,
    limits: Sequence[ForestLimits] | None = None,
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Replace ``image`` with each model's ``model_name``, ``probability`` and ``prediction``.

    Class probabilities are averaged over the leaves reached, and are null for images incompatible
    with the model. With ``limits``, each truncated version of a model gets its own row, identified
    by ``num_trees`` and ``max_depth``; the trees are still traversed only once.
    """
    tree_groups = _group_trees(nodes, max_nodes)
    unique_limits = list(dict.fromkeys(limits or [NO_LIMITS]))
    if len(tree_groups) == 1:
        sums_df = _sum_leaf_probabilities(images, tree_groups[0], unique_limits)
    else:
        sums_df = _sum_leaf_probabilities_sequentially(
            images, tree_groups, unique_limits
        )
    mean_probs = [
        F.col("sums")[label] / F.col("n_trees") for label in range(NUM_CLASSES)
    ]
    is_scored = F.col("sums").isNotNull() & (F.col("n_trees") > 0)
    return (
        sums_df.withColumn("probability", F.when(is_scored, F.array(*mean_probs)))
        .withColumn("prediction", argmax_class(F.col("probability")))
        .drop("sums", "n_trees", *([] if limits else _FOREST_SIZE_COLUMNS))
    )


def evaluate(
    images: DataFrame, nodes: DataFrame, limits: Sequence[ForestLimits] | None = None
) -> DataFrame:
    """Compute the accuracy of each model, or truncated version, on compatible labelled images."""
    models = nodes.select("model_name").distinct()
    if limits:
        sizes = [F.struct(*map(F.lit, limit)) for limit in dict.fromkeys(limits)]
        models = models.select(
            "*", F.inline(F.array(*sizes)).alias(*_FOREST_SIZE_COLUMNS)
        )
    labelled_df = images.filter(is_valid_class("label")).select("label", "image")
    metrics = (
        score(labelled_df, nodes, limits)
        .groupBy(*models.columns)
        .agg(
            F.count("prediction").alias("n_images"),
            F.count_if(is_correct()).alias("n_correct"),
            F.avg(is_correct().cast("int")).alias("accuracy"),
            F.avg(probability_of("label")).alias("mean_label_probability"),
        )
    )
    return models.join(metrics, models.columns, "left").fillna(
        0, ["n_images", "n_correct"]
    )


def estimate_accuracy(
    images: DataFrame,
    key: Sequence[str],
    nodes: DataFrame,
    fraction: Fraction,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each model's accuracy from a proportional sample stratified by class."""
    sample_df = stratified_sample(images, key, fraction, seed).select(
        "label", "class_size", "image"
    )
    class_size = F.col("class_size")
    metrics = (
        score(sample_df, nodes)
        .groupBy("model_name", "label", "class_size")
        .agg(F.count("*").alias("n_drawn"), F.count_if(is_correct()).alias("n_correct"))
        .groupBy("model_name")
        .agg(
            F.sum(class_size).alias("n_images"),
            F.sum("n_drawn").alias("n_sampled"),
            (
                F.sum(F.col("n_correct") / F.col("n_drawn") * class_size)
                / F.sum(class_size)
            ).alias("estimate"),
        )
    )
    models = nodes.select("model_name").distinct()
    return models.join(metrics, "model_name", "left").fillna(
        0, ["n_images", "n_sampled"]
    )


def pixel_contributions(
    images: DataFrame, nodes: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Compute split counts, node visits and probability contributions per model and pixel.

    ``rise`` and ``fall`` sum the increases and decreases in true-label probability over all visits.
    """
    labelled_df = images.filter(is_valid_class("label")).select("label", "image")
    tree_groups = _group_trees(nodes, max_nodes)
    if len(tree_groups) == 1:
        visits = _count_pixel_visits(labelled_df, tree_groups[0])
    else:
        visits = union_all(
            [
                materialize(_count_pixel_visits(labelled_df, g), "visits")
                for g in tree_groups
            ]
        )

    channels = F.when(F.col("feature_kind") == RGB, CHANNELS[RGB]).otherwise(1)
    splits = nodes.filter(F.col("feature_no") >= 0).select(
        "model_name",
        F.floor(F.col("feature_no") / channels).alias("pixel_no"),
        F.lit(1).alias("n_splits"),
    )
    pixel_indices = F.explode(F.sequence(F.lit(0), F.lit(IMAGE_SIZE * IMAGE_SIZE - 1)))
    pixels = nodes.select("model_name").distinct().withColumn("pixel_no", pixel_indices)
    metric_cols = ("n_splits", "n_visits", "rise", "fall")
    return (
        visits.unionByName(splits, allowMissingColumns=True)
        .unionByName(pixels, allowMissingColumns=True)
        .groupBy("model_name", *pixel_position(F.col("pixel_no")))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )


def _group_trees(nodes: DataFrame, max_nodes: int) -> list[DataFrame]:
    """Split nodes into groups of whole trees. A group may exceed ``max_nodes`` by under one tree."""
    n_nodes = nodes.count()
    if n_nodes <= max_nodes:
        return [nodes]
    tree_key = ["model_name", "tree_no"]
    node_offset = F.sum("count").over(Window.orderBy(*tree_key)) - F.col("count")
    trees = (
        nodes.groupBy(*tree_key)
        .count()
        .withColumn("group", F.floor(node_offset / max_nodes))
    )
    group_ids = sorted(row.group for row in trees.select("group").distinct().collect())
    return [
        nodes.join(trees.filter(F.col("group") == n), tree_key, "left_semi")
        for n in group_ids
    ]


def _broadcast_forests(tree_group: DataFrame) -> Callable[[], list[Forest]]:
    """Broadcast a group of trees and return a function that tasks call to retrieve the forests."""
    # Plain tuples can be unpickled on executors that do not have this package.
    forest_tuples = [
        tuple(forest) for forest in forests_from_nodes(tree_group.toArrow())
    ]
    broadcast_var = tree_group.sparkSession.sparkContext.broadcast(forest_tuples)
    return lambda: [Forest(*fields) for fields in broadcast_var.value]


def _sum_leaf_probabilities(
    images: DataFrame, tree_group: DataFrame, limits: list[ForestLimits]
) -> DataFrame:
    """Sum leaf class probabilities over the group's trees for each image, model and size limit."""
    get_forests = _broadcast_forests(tree_group)
    schema = StructType(
        [*images.drop("image").schema, *StructType.fromDDL(_PROBABILITY_SUMS_SCHEMA)]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_kinds = {forest.feature_kind for forest in get_forests()}
        for batch in batches:
            for chunk in iter_image_slices(batch["image"]):
                passthrough = batch.drop_columns("image").slice(
                    chunk.start, chunk.length
                )
                samples_by_kind = {
                    kind: chunk.model_samples(kind) for kind in feature_kinds
                }
                for forest in get_forests():
                    row_indices, samples = samples_by_kind[forest.feature_kind]
                    take_indices = chunk.positions_of(row_indices)
                    for limit, n_trees, sums in forest.share_sums(samples, limits):
                        constants = (forest.name, *map(np.int32, (*limit, n_trees)))
                        constant_arrays = [
                            pa.repeat(value, chunk.length) for value in constants
                        ]
                        columns = [
                            *passthrough.columns,
                            *constant_arrays,
                            list_array(sums).take(take_indices),
                        ]
                        yield pa.record_batch(columns, names=schema.names)

    return images.mapInArrow(score_batches, schema)


def _sum_leaf_probabilities_sequentially(
    images: DataFrame, tree_groups: list[DataFrame], limits: list[ForestLimits]
) -> DataFrame:
    """Sum leaf probabilities over groups, materializing each result before the next broadcast."""
    indexed_df = materialize(
        images.withColumn("row_no", F.monotonically_increasing_id()), "numbered"
    )
    input_df = indexed_df.select("row_no", "image")
    partial_sums = [
        materialize(_sum_leaf_probabilities(input_df, group, limits), "shares")
        for group in tree_groups
    ]
    class_totals = F.array(
        *(F.sum(F.col("sums")[label]) for label in range(NUM_CLASSES))
    )
    sums_df = (
        union_all(partial_sums)
        .groupBy("row_no", "model_name", *_FOREST_SIZE_COLUMNS)
        .agg(
            F.sum("n_trees").alias("n_trees"),
            F.when(F.count("sums") > 0, class_totals).alias("sums"),
        )
    )
    return indexed_df.join(sums_df, "row_no").drop("row_no", "image")


def _count_pixel_visits(labelled_df: DataFrame, tree_group: DataFrame) -> DataFrame:
    get_forests = _broadcast_forests(tree_group)

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in iter_image_slices(batch["image"]):
                for forest in get_forests():
                    row_indices, samples = chunk.model_samples(forest.feature_kind)
                    visits = forest.pixel_visits(
                        samples, labels[row_indices + chunk.start]
                    )
                    model_names = pa.repeat(forest.name, len(visits["pixel_no"]))
                    yield pa.record_batch({"model_name": model_names, **visits})

    return labelled_df.mapInArrow(count_visits, _PIXEL_VISITS_SCHEMA)
