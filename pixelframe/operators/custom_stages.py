"""Fit user-supplied MLlib stages as a single model that tolerates invalid images."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions import png
from pixelframe.functions.images import with_pushdown_barrier, to_model_image
from pixelframe.functions.scores import is_valid_class
from pixelframe.operators.image_models import ImageFeatures, EmptyTrainingSetError
from pixelframe.operators.training import (
    as_label,
    repartition_deterministically,
    training_partitions,
    choose_cache_representation,
)
from pixelframe.partitioning import cached
from pixelframe.schema import CHANNELS, GRAY, NUM_CLASSES, NUM_FEATURES, RGB, IMAGE_SIZE

_IMAGE_BACKUP_COLUMN = "image_set_aside"


class _InvalidImageGuard(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)


class MaskInvalidImages(_InvalidImageGuard):
    """Replace invalid PNGs with a black placeholder so that downstream stages do not fail."""

    featureKind = Param(
        Params._dummy(), "featureKind", "gray or rgb", TypeConverters.toString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        is_invalid = to_model_image(
            input_col, self.getOrDefault(self.featureKind)
        ).isNull()
        (black_png,) = png.encode(
            np.zeros((1, IMAGE_SIZE, IMAGE_SIZE, CHANNELS[RGB]), np.uint8)
        )
        backup_df = dataset.withColumn(
            _IMAGE_BACKUP_COLUMN,
            with_pushdown_barrier(F.when(is_invalid, F.array(input_col))),
        )
        return backup_df.withColumn(
            input_col,
            F.nvl2(F.col(_IMAGE_BACKUP_COLUMN), F.lit(black_png), F.col(input_col)),
        )


class RestoreInvalidImages(_InvalidImageGuard, HasOutputCols):
    """Restore invalid PNGs, setting ``usable`` to false and all outputs to null for those rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        is_valid = F.col(_IMAGE_BACKUP_COLUMN).isNull()
        columns = {name: F.when(is_valid, F.col(name)) for name in self.getOutputCols()}
        columns[input_col] = F.when(is_valid, F.col(input_col)).otherwise(
            F.col(_IMAGE_BACKUP_COLUMN)[0]
        )
        return dataset.withColumns(columns | {"usable": is_valid}).drop(
            _IMAGE_BACKUP_COLUMN
        )


def fit_stages(
    train_df: DataFrame,
    key: Sequence[str],
    stages: Sequence[Estimator | Transformer],
    image_col: str = "image_data",
) -> PipelineModel:
    """Fit the stages as a pipeline and return a model that accepts raw PNG bytes.

    Regardless of the stages, training data is deduplicated by key and filtered to decodable
    32 x 32 images with a valid class label. Images must be in colour if a stage uses RGB features.
    """
    feature_kind = RGB if _takes_colour(stages) else GRAY
    mask_stage = MaskInvalidImages(inputCol=image_col, featureKind=feature_kind)
    valid_df = mask_stage.transform(train_df.filter(is_valid_class("label"))).filter(
        F.col(_IMAGE_BACKUP_COLUMN).isNull()
    )
    n_rows = valid_df.select(*key).distinct().count()
    if not n_rows:
        raise EmptyTrainingSetError
    examples = valid_df.drop(_IMAGE_BACKUP_COLUMN).withColumn(
        "label", as_label(F.col("label"), NUM_CLASSES)
    )
    n_partitions = training_partitions(n_rows, NUM_FEATURES[feature_kind])
    images = repartition_deterministically(
        examples, key, n_partitions, has_repeats=True
    )

    preprocessors = list(
        takewhile(lambda stage: isinstance(stage, Transformer), stages)
    )
    prepared_df = PipelineModel(preprocessors).transform(images)
    with cached(
        choose_cache_representation(
            images, prepared_df, n_rows * NUM_FEATURES[feature_kind]
        )
    ):
        model = Pipeline(stages=list(stages[len(preprocessors) :])).fit(prepared_df)
    output_cols = model.transform(prepared_df).drop(*images.columns).columns
    restore_stage = RestoreInvalidImages(inputCol=image_col, outputCols=output_cols)
    return PipelineModel([mask_stage, *preprocessors, *model.stages, restore_stage])


def _takes_colour(stages: Sequence[Estimator | Transformer]) -> bool:
    def requires_rgb(stage: Estimator | Transformer) -> bool:
        if isinstance(stage, ImageFeatures):
            return stage.getOrDefault(stage.featureKind) == RGB
        if isinstance(stage, Pipeline):
            return _takes_colour(stage.getStages())
        return isinstance(stage, PipelineModel) and _takes_colour(stage.stages)

    return any(map(requires_rgb, stages))
