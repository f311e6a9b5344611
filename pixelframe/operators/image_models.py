"""Image models that combine feature extraction and a classifier in one ``PipelineModel``.

Both are saved and loaded together with standard MLlib persistence, avoiding training-serving skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.features import linear_scores, model_vector
from pixelframe.functions.images import with_pushdown_barrier, to_model_image
from pixelframe.functions.scores import is_valid_class
from pixelframe.operators.components import leading_components
from pixelframe.operators.training import (
    ALL_CLASSES,
    fit_vector_classifier,
    repartition_deterministically,
    learns_from_samples,
    predicted_label,
    training_partitions,
    training_set,
)
from pixelframe.operators.tree_training import is_plain_forest
from pixelframe.partitioning import cached
from pixelframe.schema import GRAY, NUM_FEATURES, RGB, SEED

# Quantising directions to this grid makes their products with 8-bit samples exact, so identical
# images get identical projections regardless of their position in a block.
_DIRECTION_GRID = 2.0**-30


class EmptyTrainingSetError(ValueError):
    """Raised when the training data contains no valid labelled images."""

    def __init__(self) -> None:
        super().__init__("no image is both usable and labelled")


class ImageFeatures(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Add a ``usable`` flag and grayscale or RGB ``features`` from any image representation.

    MLlib cannot skip null vectors, so invalid images get a zero vector and ``PredictionFormatter``
    discards their predictions. Use ``fit_stages`` to exclude them when fitting custom stages.
    """

    featureKind = Param(
        Params._dummy(), "featureKind", "gray or rgb", TypeConverters.toString
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(inputCol="image_data", featureKind=GRAY)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector, n_features = self._vector()
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), n_features))
        return (
            dataset.withColumn("features", with_pushdown_barrier(vector))
            .withColumn("usable", F.col("features").isNotNull())
            .withColumn("features", F.coalesce("features", zero_vector))
        )

    def _vector(self) -> tuple[Column, int]:
        feature_kind = self.getOrDefault(self.featureKind)
        return (
            model_vector(self.getInputCol(), feature_kind),
            NUM_FEATURES[feature_kind],
        )


class ProjectedFeatures(ImageFeatures):
    """Mean-centre image features and project them onto ``directions`` to reduce dimensionality."""

    means = Param(
        Params._dummy(), "means", "the mean of each feature", TypeConverters.toListFloat
    )
    directions = Param(
        Params._dummy(), "directions", "one list of weights per coordinate"
    )

    def _vector(self) -> tuple[Column, int]:
        feature_kind = self.getOrDefault(self.featureKind)
        grid_steps = np.rint(
            np.array(self.getOrDefault(self.directions)) / _DIRECTION_GRID
        )
        directions = grid_steps * _DIRECTION_GRID
        offsets = -directions @ np.array(self.getOrDefault(self.means))
        projection = linear_scores(
            self.getInputCol(), feature_kind, directions, offsets
        )
        return F.when(projection.isNotNull(), array_to_vector(projection)), len(
            directions
        )


class PredictionFormatter(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Output ``prediction``, a ``probability`` array and ``confidence``; null unless ``usable``."""

    classes = Param(Params._dummy(), "classes", "the label of each class number")

    def __init__(self, classes: Sequence[int] = ALL_CLASSES) -> None:
        super().__init__()
        self._set(classes=list(classes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_valid = F.col("usable")
        classes = self.getOrDefault(self.classes)
        label_probs = [
            F.zeroifnull(F.get("probability", classes.index(c))) for c in ALL_CLASSES
        ]
        return (
            dataset.withColumn("prediction", F.when(is_valid, predicted_label(classes)))
            .withColumn("probability", vector_to_array("probability"))
            .withColumn("probability", F.when(is_valid, F.array(*label_probs)))
            .withColumn("confidence", F.array_max("probability"))
            .drop("features", "rawPrediction")
        )


def fit_pixel_model(
    train_df: DataFrame,
    key: Sequence[str],
    estimator: Estimator,
    extractor: ImageFeatures,
    has_repeats: bool = False,
) -> PipelineModel:
    """Fit an image classification pipeline on the valid, labelled rows.

    Images are decoded and shuffled once. Keys must be unique unless ``has_repeats`` is set.
    """
    feature_kind = extractor.getOrDefault(extractor.featureKind)
    labelled_df = train_df.filter(is_valid_class("label"))
    image = with_pushdown_barrier(
        to_model_image(extractor.getInputCol(), feature_kind)
    ).alias("image")
    examples = labelled_df.select(*key, "label", image).filter(
        F.col("image").isNotNull()
    )
    n_rows = (
        labelled_df.select(*key).distinct() if has_repeats else labelled_df
    ).count()
    needs_vectors = not (is_plain_forest(estimator) and learns_from_samples(estimator))
    with training_set(
        examples, key, n_rows, [feature_kind], has_repeats, needs_vectors
    ) as data:
        return _fit_pipeline(
            extractor, estimator, data.with_features(feature_kind), feature_kind
        )


def fit_projected_model(
    train_df: DataFrame,
    key: Sequence[str],
    estimator: Estimator,
    n_components: int = 32,
    feature_kind: str = RGB,
    seed: int = SEED,
) -> PipelineModel:
    """Fit PCA on ``image``, then fit a classifier on the projected features."""
    labelled_df = train_df.filter(is_valid_class("label"))
    pca = leading_components(labelled_df, feature_kind, n_components, seed=seed)
    extractor = ProjectedFeatures(
        inputCol="image",
        featureKind=feature_kind,
        means=pca.means.tolist(),
        directions=pca.directions.tolist(),
    )
    projected_df = (
        extractor.transform(labelled_df)
        .filter("usable")
        .select(*key, "label", "features")
    )
    n_partitions = training_partitions(pca.n_images, n_components)
    with cached(
        repartition_deterministically(projected_df, key, n_partitions)
    ) as cached_df:
        return _fit_pipeline(extractor, estimator, cached_df)


def _fit_pipeline(
    extractor: ImageFeatures,
    estimator: Estimator,
    train_df: DataFrame,
    feature_kind: str | None = None,
) -> PipelineModel:
    labels = train_df.agg(F.collect_set("label")).first()[0]
    if not labels:
        raise EmptyTrainingSetError
    model, classes = fit_vector_classifier(estimator, train_df, labels, feature_kind)
    return PipelineModel([extractor, model, PredictionFormatter(classes)])
