"""Convert image columns to numeric arrays and MLlib vectors.

Doubles are eight times the size of 8-bit samples, so jobs call these functions after any shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from pixelframe.functions.stacks import (
    channel_planes,
    flatten,
    list_array,
    luma,
    model_samples,
    iter_features_strict,
    vector_array,
)
from pixelframe.functions.udfs import ImageFunction, stack_udf
from pixelframe.schema import MAX_SAMPLE

DIGEST_SUMS = ("digest.n_features", "digest.feature_sum", "digest.weighted_sum")

_DIGEST_STATS = ("feature_sum", "weighted_sum", "min_feature", "max_feature")
_DIGEST = StructType(
    [
        StructField("n_features", IntegerType()),
        *(StructField(n, DoubleType()) for n in _DIGEST_STATS),
    ]
)


@stack_udf(ArrayType(IntegerType()))
def flat_samples(stack: np.ndarray) -> pa.Array:
    """Flatten an image to pixel values (0-255) in row-major order with interleaved channels."""
    return list_array(flatten(stack))


@stack_udf(ArrayType(DoubleType()))
def normalized_samples(stack: np.ndarray) -> pa.Array:
    """Flatten an image and normalise its pixel values by dividing by 255."""
    return _normalize_pixels(stack)


@stack_udf(VectorUDT())
def feature_vector(stack: np.ndarray) -> pa.Array:
    """Return normalised pixel values as a dense vector, with no resizing or colour conversion."""
    return vector_array(_normalize_pixels(stack))


@stack_udf(VectorUDT())
def gray_vector(stack: np.ndarray) -> pa.Array:
    """Return an image's normalised grayscale values as a dense vector."""
    return vector_array(_normalize_pixels(luma(stack)))


@stack_udf(ArrayType(DoubleType()))
def channel_means(stack: np.ndarray) -> pa.Array:
    """Compute the mean normalised pixel value of each channel."""
    return list_array(channel_planes(stack).mean(axis=2) / MAX_SAMPLE)


def with_digest(function: ImageFunction) -> ImageFunction:
    """Wrap one of the functions above to return a struct of ``features`` and their ``digest``.

    The digest holds the ``feature_digest`` statistics plus the min and max. Storing it with the
    features lets reports avoid reading thousands of doubles per row.
    """
    kernel = function.kernel
    fields = [
        StructField("features", function.return_type),
        StructField("digest", _DIGEST),
    ]

    @stack_udf(StructType(fields))
    def compute_features_with_digest(stack: np.ndarray) -> pa.Array:
        features = kernel(stack)
        lists = (
            features.field("values") if pa.types.is_struct(features.type) else features
        )
        values = lists.flatten().to_numpy().reshape(len(stack), -1)
        stats = [
            np.full(len(values), values.shape[1]),
            values.sum(axis=1),
            np.einsum("ij,j->i", values, np.arange(1.0, values.shape[1] + 1)),
            values.min(axis=1),
            values.max(axis=1),
        ]
        digest = pa.StructArray.from_arrays(stats, _DIGEST.names)
        return pa.StructArray.from_arrays([features, digest], ["features", "digest"])

    return compute_features_with_digest


def extract_vector(
    image: Column | str, function: Callable[[np.ndarray], Sequence[float]]
) -> Column:
    """Build a vector by applying a custom function to each H x W x C ``uint8`` image."""

    @stack_udf(VectorUDT())
    def extract_features(stack: np.ndarray) -> pa.Array:
        results = [
            np.asarray(function(pixels.copy()), np.float64).ravel() for pixels in stack
        ]
        return vector_array(pa.array(results, pa.list_(pa.float64())))

    return extract_features(image)


def model_vector(image: Column | str, feature_kind: str) -> Column:
    """Return the gray or rgb model input vector, or null if the image shape is incompatible."""

    @stack_udf(VectorUDT())
    def compute_features(stack: np.ndarray) -> pa.Array:
        samples = model_samples(stack, feature_kind)
        if samples is None:
            return pa.nulls(len(stack))
        return vector_array(list_array(samples / MAX_SAMPLE))

    return compute_features(image)


def linear_scores(
    image: Column | str, feature_kind: str, weights: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Compute ``weights @ features + intercepts`` as an array, keeping features local to the task.

    The weights (one row per score, at most 3,072 columns) are serialised in the task closure.
    """

    @stack_udf(ArrayType(DoubleType()))
    def compute_scores(stack: np.ndarray) -> pa.Array:
        samples = model_samples(stack, feature_kind)
        if samples is None:
            return pa.nulls(len(stack))
        return list_array(
            samples.astype(np.float64) @ weights.T / MAX_SAMPLE + intercepts
        )

    return compute_scores(image)


def predict_from_pixels(
    feature_kind: str, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return the argmax of ``score_fn`` applied to the unscaled features of the ``image`` column.

    Multiple prediction columns share one Python worker, so each image is transferred only once.
    """

    def predict(images: pa.Array) -> pa.Array:
        batches = iter_features_strict(images, feature_kind)
        predictions = [score_fn(samples).argmax(axis=1) for _, samples in batches]
        return pa.array(np.concatenate([np.empty(0), *predictions]))

    return F.arrow_udf(predict, DoubleType())("image")


def dense_vector(values: Column) -> Column:
    """Convert an array to a dense vector; null if empty or any value is not a finite number."""
    doubles = values.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when((F.size(doubles) > 0) & all_finite, array_to_vector(doubles))


def dense_values(vector: Column) -> Column:
    """Return a dense vector's values without copying. Null-safe, unlike ``vector_to_array``."""
    return F.unwrap_udt(vector)["values"]


def array_sum(values: Column) -> Column:
    """Sum a numeric array in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def weighted_sum(values: Column) -> Column:
    """Sum the values weighted by their 1-based position, giving an order-sensitive checksum."""
    return array_sum(F.transform(values, lambda x, i: x * (i + 1.0)))


def feature_digest(values: Column) -> list[Column]:
    """Return an array's size, sum and weighted sum for reporting; all null for a null array."""
    return [
        F.array_size(values).alias("n_features"),
        array_sum(values).alias("feature_sum"),
        weighted_sum(values).alias("weighted_sum"),
    ]


def _normalize_pixels(stack: np.ndarray) -> pa.ListArray:
    return list_array(flatten(stack) / MAX_SAMPLE)
