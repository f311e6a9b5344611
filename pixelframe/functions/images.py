"""Image column functions: layout, PNG encoding and decoding, grayscale and custom filters.

Functions that take an image accept PNG bytes, a ``planar_to_image`` result or a decoded image.
Null or unreadable images return null; only ``decode_png`` raises on unreadable input. Nested
calls run in a single Python stage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from pixelframe.functions import png
from pixelframe.functions.stacks import ImageSlice, image_array, luma, model_samples
from pixelframe.functions.udfs import slice_udf, stack_udf
from pixelframe.schema import IMAGE_SCHEMA, IMAGE_SIZE

_INSPECTED = StructType(
    [StructField("status", StringType()), StructField("image", IMAGE_SCHEMA)]
)


def is_well_formed() -> Column:
    """Check that the length of ``pixels`` matches ``height``, ``width`` and 1 or 3 ``channels``."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("channels")
    size = F.try_multiply(height.cast("long") * width, channels)
    return (
        (height > 0) & (width > 0) & channels.isin(1, 3) & (F.length("pixels") == size)
    )


def has_model_size() -> Column:
    """Check that a raw row's declared height and width match the model input size."""
    return (F.col("height") == IMAGE_SIZE) & (F.col("width") == IMAGE_SIZE)


def planar_to_image() -> Column:
    """Build an image struct from a raw row's planar ``pixels``, or null if the row is malformed."""
    image = F.struct("height", "width", "channels", F.col("pixels").alias("planes"))
    return F.when(is_well_formed(), image)


@stack_udf(IMAGE_SCHEMA)
def to_image(stack: np.ndarray) -> pa.Array:
    """Decode PNG bytes or interleave a planar image, returning null for unreadable input."""
    return image_array(stack)


@slice_udf(_INSPECTED)
def inspect_png(files: ImageSlice) -> pa.Array:
    """Decode PNG bytes to ``image``, with a ``status``: ok, missing, unsupported or corrupt."""
    status = pa.array([files.faults.get(row, png.OK) for row in range(files.length)])
    image = files.apply(image_array, to_arrow_type(IMAGE_SCHEMA))
    return pa.StructArray.from_arrays([status, image], _INSPECTED.names)


@slice_udf(IMAGE_SCHEMA)
def decode_png(files: ImageSlice) -> pa.Array:
    """Decode PNG bytes, failing the job if a non-null file is unreadable."""
    if errors := set(files.faults.values()) - {png.MISSING}:
        raise ValueError(f"{min(errors)} PNG; use to_image to get null for such files")
    return files.apply(image_array, to_arrow_type(IMAGE_SCHEMA))


@stack_udf(BinaryType())
def encode_png(stack: np.ndarray) -> pa.Array:
    """Encode an image as an 8-bit grayscale or RGB PNG."""
    return pa.array(png.encode(stack), pa.binary())


@stack_udf(IMAGE_SCHEMA)
def to_gray(stack: np.ndarray) -> pa.Array:
    """Convert an image to a single 8-bit luma channel. Grayscale pixel values are unchanged."""
    return image_array(luma(stack))


@stack_udf(BinaryType())
def gray_png(stack: np.ndarray) -> pa.Array:
    """Convert an image to grayscale and encode it as PNG."""
    return pa.array(png.encode(luma(stack)), pa.binary())


@stack_udf(LongType())
def sample_sum(stack: np.ndarray) -> pa.Array:
    """Sum an image's pixel values (0-255) across all channels."""
    return pa.array(stack.sum(axis=(1, 2, 3), dtype=np.int64))


def to_model_image(image: Column | str, feature_kind: str) -> Column:
    """Convert an image to gray or rgb model input; null if unreadable or the wrong shape."""

    @stack_udf(IMAGE_SCHEMA)
    def to_model_input(stack: np.ndarray) -> pa.Array:
        samples = model_samples(stack, feature_kind)
        if samples is None:
            return pa.nulls(len(stack))
        return image_array(samples.reshape(len(stack), IMAGE_SIZE, IMAGE_SIZE, -1))

    return to_model_input(image)


def map_image(
    image: Column | str, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a custom function to each image.

    The function receives a copy of the image as an H x W x C ``uint8`` array. It must return a
    ``uint8`` array of any height and width, with 1 or 3 channels or no channel axis.
    """

    @stack_udf(IMAGE_SCHEMA)
    def transform_images(stack: np.ndarray) -> pa.Array:
        results = [_validate_image(function(pixels.copy())) for pixels in stack]
        rows = [(*result.shape, result.tobytes()) for result in results]
        return pa.array(rows, to_arrow_type(IMAGE_SCHEMA))

    return transform_images(image)


def pixel_position(pixel_no: Column) -> list[Column]:
    """Convert a row-major pixel index to its row ``y`` and column ``x``."""
    return [
        (pixel_no / IMAGE_SIZE).cast("int").alias("y"),
        (pixel_no % IMAGE_SIZE).cast("int").alias("x"),
    ]


def image_digest(image: Column) -> list[Column]:
    """Return a decoded image's dimensions and pixel MD5, both independent of encoder settings."""
    dimensions = [image[name].alias(name) for name in ("height", "width", "channels")]
    return [*dimensions, pixel_md5(image).alias("pixel_md5")]


def pixel_md5(image: Column) -> Column:
    """Return the lowercase hex MD5 of a decoded image's pixel data."""
    return F.md5(image["pixels"])


def decoded_md5(png_col: Column | str = "image_data") -> Column:
    """Decode a column of PNG bytes and return each image's ``pixel_md5``."""
    return pixel_md5(to_image(png_col)).alias("pixel_md5")


def with_pushdown_barrier(column: Column) -> Column:
    """Return the same values, blocking predicate pushdown so filters do not recompute them."""
    return F.explode(F.array(column))


def _validate_image(result: np.ndarray) -> np.ndarray:
    image = np.asarray(result)
    if image.ndim == 2:
        image = image[..., None]
    if image.dtype != np.uint8 or image.shape[2:] not in ((1,), (3,)) or not image.size:
        raise ValueError(
            "an image function must return a uint8 array with 1 or 3 channels, "
            f"not {image.dtype} of shape {image.shape}"
        )
    return image
