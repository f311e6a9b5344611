"""Reproducible training of MLlib classifiers on image tables.

An *example* is a row with a unique key, a valid class ``label`` and an ``image``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.features import model_vector
from pixelframe.functions.stacks import incompatible_image_message
from pixelframe.operators.pixel_forests import (
    FOREST_SETTINGS,
    PixelForest,
    fit_pixel_forest,
)
from pixelframe.operators.pixel_regression import (
    REGRESSION_SETTINGS,
    fit_pixel_regression,
)
from pixelframe.operators.tree_training import (
    fit_forest,
    has_tree_steps,
    is_plain_forest,
)
from pixelframe.partitioning import cached, deduplicate_within_batches
from pixelframe.schema import GRAY, NUM_CLASSES, NUM_FEATURES

ALL_CLASSES = tuple(range(NUM_CLASSES))

# Every tree training task shuffles a full set of histograms, so partitions should be large.
_FEATURE_BYTES_PER_PARTITION = 256 << 20
_SMALL_SET_ROWS_PER_PARTITION = 2500
_SMALL_SET_PARTITIONS = 8
_CACHED_VECTOR_BYTES_PER_CORE = 128 << 20
_TASKS_PER_CORE = 4

Item, Result = TypeVar("Item"), TypeVar("Result")


class Classifier(NamedTuple):
    """A fitted model and its mapping from class index to label."""

    model: Model
    classes: tuple[int, ...]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted label, as a double, to a DataFrame with a ``features`` column."""
        label = predicted_label(self.classes).alias(output_col)
        return self.model.transform(df).select(*df.columns, label)

    def predict_with_confidence(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, and its probability as ``confidence`` if the model provides one."""
        scored_df = self.model.transform(df)
        confidence = F.lit(None).cast("double")
        if "probability" in scored_df.columns:
            confidence = F.array_max(vector_to_array("probability"))
        new_cols = [
            predicted_label(self.classes).alias("prediction"),
            confidence.alias("confidence"),
        ]
        return scored_df.select(*df.columns, *new_cols)


class TrainingSet(NamedTuple):
    """Cached examples with ``image`` and a vector column named after each feature kind."""

    rows: DataFrame
    n_partitions: int

    def with_features(self, feature_kind: str = GRAY) -> DataFrame:
        """Return the rows with the ``feature_kind`` vector column as ``features``."""
        return self.rows.withColumn("features", F.col(feature_kind))


@contextmanager
def training_set(
    examples: DataFrame,
    key: Sequence[str],
    n_rows: int,
    feature_kinds: Sequence[str] = (GRAY,),
    has_repeats: bool = False,
    needs_vectors: bool = True,
) -> Iterator[TrainingSet]:
    """Repartition examples by key, vectorise their images, and cache them within the context.

    If ``needs_vectors`` is false, only the images are cached and vectors are computed on demand.
    """
    n_features = sum(NUM_FEATURES[kind] for kind in feature_kinds)
    n_partitions = training_partitions(n_rows, n_features)
    images = repartition_deterministically(examples, key, n_partitions, has_repeats)
    vectors = images.withColumns(
        {kind: required_features(kind) for kind in feature_kinds}
    )
    with cached(
        choose_cache_representation(images, vectors, n_rows * n_features)
        if needs_vectors
        else images
    ):
        yield TrainingSet(vectors, n_partitions)


def choose_cache_representation(
    images: DataFrame, vectors: DataFrame, n_values: int
) -> DataFrame:
    """Return ``vectors`` if they fit in memory, else ``images``, to be vectorised on each pass."""
    budget = (
        images.sparkSession.sparkContext.defaultParallelism
        * _CACHED_VECTOR_BYTES_PER_CORE
    )
    return vectors if n_values * 8 <= budget else images


def training_partitions(n_rows: int, n_features: int) -> int:
    """Derive a partition count from the data size alone, so every cluster fits the same model."""
    min_partitions = min(
        _SMALL_SET_PARTITIONS, math.ceil(n_rows / _SMALL_SET_ROWS_PER_PARTITION)
    )
    return max(
        2,
        min_partitions,
        math.ceil(n_rows * n_features * 8 / _FEATURE_BYTES_PER_PARTITION),
    )


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], n_partitions: int, has_repeats: bool = False
) -> DataFrame:
    """Repartition and sort by key. MLlib's seeded sampling depends on partitioning and row order.

    With ``has_repeats``, rows are also deduplicated by key, without an extra shuffle.
    """
    if not has_repeats:
        return df.repartition(n_partitions, *key).sortWithinPartitions(*key)
    partitioned_df = deduplicate_within_batches(df, key).repartition(n_partitions, *key)
    return partitioned_df.dropDuplicates(list(key)).sortWithinPartitions(*key)


def required_features(feature_kind: str) -> Column:
    """Return the feature vector of ``image``. An incompatible image fails with a clear error."""
    message = incompatible_image_message(feature_kind)
    return F.coalesce(model_vector("image", feature_kind), F.raise_error(message))


def fit_classifier(
    estimator: Estimator,
    train_df: DataFrame,
    classes: Sequence[int] = ALL_CLASSES,
    feature_kind: str | None = None,
) -> Classifier:
    """Fit a classifier on ``label`` and ``features``. Features must be finite, as pixel values are.

    Labels are mapped to contiguous indices, as some estimators require, and the class count is
    declared in the column metadata, which saves MLlib a pass over the data.

    Pass ``feature_kind`` when the features are derived from ``image``. If ``learns_from_samples``
    is true for the estimator, training and prediction then read that column directly.
    """
    classes = tuple(sorted(classes))
    class_idx = F.array_position(F.lit(list(classes)), F.col("label")) - 1
    label = as_label(class_idx, len(classes))
    n_classes = max(2, len(classes))
    is_forest = is_plain_forest(estimator) and has_tree_steps(train_df.sparkSession)
    if feature_kind and learns_from_samples(estimator):
        fit_fn = fit_pixel_forest if is_forest else fit_pixel_regression
        model = fit_fn(
            estimator, train_df.select(label, "image"), feature_kind, n_classes
        )
    elif is_forest:
        model = fit_forest(estimator, train_df.select(label, "features"), n_classes)
    else:
        model = estimator.fit(train_df.select(label, "features"))
    # A neural network has ten outputs even when trained on fewer classes.
    unseen_classes = tuple(
        class_id for class_id in ALL_CLASSES if class_id not in classes
    )
    return Classifier(model, classes + unseen_classes)


def fit_vector_classifier(
    estimator: Estimator,
    train_df: DataFrame,
    classes: Sequence[int] = ALL_CLASSES,
    feature_kind: str | None = None,
) -> Classifier:
    """Fit a classifier whose model must accept ``features``, be saved or output probabilities."""
    kind = feature_kind if is_plain_forest(estimator) else None
    model, labels = fit_classifier(estimator, train_df, classes, kind)
    return Classifier(
        model.to_mllib() if isinstance(model, PixelForest) else model, labels
    )


def learns_from_samples(estimator: Estimator) -> bool:
    """Return whether the estimator can be fitted on raw image bytes, without feature vectors."""

    def get_non_default_params() -> set[str]:
        defaults = {
            param.name: value
            for param, value in type(estimator)().extractParamMap().items()
        }
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        return {
            name
            for name in params
            if name not in defaults or params[name] != defaults[name]
        }

    if type(estimator) is LogisticRegression:
        return (
            estimator.getFamily() == "multinomial"
            and get_non_default_params() <= REGRESSION_SETTINGS
        )
    return (
        is_plain_forest(estimator)
        and has_tree_steps(SparkSession.active())
        and estimator.getFeatureSubsetStrategy() == "sqrt"
        and get_non_default_params() <= FOREST_SETTINGS
    )


def as_label(class_idx: Column, n_classes: int) -> Column:
    """Convert a class index to a ``label`` column, with the class count in its metadata."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, n_classes)}}
    return class_idx.cast("double").alias("label", metadata=metadata)


def predicted_label(classes: Sequence[int]) -> Column:
    """Map the class index in ``prediction`` to its label, as a double."""
    return F.lit(list(classes))[F.col("prediction").cast("int")].cast("double")


def run_fits_concurrently(
    spark: SparkSession,
    fit_fn: Callable[[Item], Result],
    items: Sequence[Item],
    n_partitions: int,
) -> list[Result]:
    """Run independent fits concurrently, using enough threads to saturate the cluster.

    A dataset with many partitions saturates it already, so its models are fitted sequentially.
    """
    n_threads = math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_partitions
    )
    # Each call gets its own copy of the caller's job group and other local properties.
    targets = [inheritable_thread_target(spark)(fit_fn) for _ in items]
    with ThreadPoolExecutor(n_threads) as pool:
        return list(pool.map(lambda target, item: target(item), targets, items))
