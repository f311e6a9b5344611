"""Convert image columns between Arrow batches and NumPy arrays within a task.

A *stack* is an N x H x W x C array of 8-bit images with the same shape. Kernels are vectorised
over stacks, making one NumPy call per shape instead of one per row. An image column may hold PNG
bytes, planar images or decoded images. All three convert to the same stack format, so a job can
decode and process images in a single Python stage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelframe.functions import png
from pixelframe.schema import CHANNELS, GRAY, IMAGE_SCHEMA, NUM_FEATURES, IMAGE_SIZE

# BT.601 luma weights of red, green and blue, in 16-bit fixed point.
LUMA_WEIGHTS = (19595, 38470, 7471)

# Decoding and upcasting multiply memory usage, so process batches in slices of this many samples.
SLICE_SAMPLES = 1 << 22


class ImageSlice(NamedTuple):
    """Contiguous rows of a batch. ``groups`` pairs slice-relative row indices with their stack."""

    start: int
    length: int
    groups: list[tuple[np.ndarray, np.ndarray]]
    faults: dict[int, str]

    def apply(
        self, kernel: Callable[[np.ndarray], pa.Array], result_type: pa.DataType
    ) -> pa.Array:
        """Run a kernel on each stack and return one value per row, null where there is no image."""
        results = [kernel(stack).cast(result_type) for _, stack in self.groups]
        if not results:
            return pa.nulls(self.length, result_type)
        if len(results[0]) == self.length:
            return results[0]
        row_indices = np.concatenate([indices for indices, _ in self.groups])
        return pa.concat_arrays(results).take(self.positions_of(row_indices))

    def positions_of(self, row_indices: np.ndarray) -> pa.Array:
        """Map each row in the slice to its position in ``row_indices``, or null if absent."""
        positions = np.full(self.length, -1)
        positions[row_indices] = np.arange(len(row_indices))
        return pa.array(positions, mask=positions < 0)

    def model_samples(self, feature_kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and unscaled features for images compatible with ``feature_kind``."""
        compatible = [
            (np.empty(0, int), np.empty((0, NUM_FEATURES[feature_kind]), np.uint8))
        ]
        for row_indices, stack in self.groups:
            if (samples := model_samples(stack, feature_kind)) is not None:
                compatible.append((row_indices, samples))
        row_indices, samples = zip(*compatible)
        return np.concatenate(row_indices), np.concatenate(samples)


def iter_image_slices(images: pa.Array) -> Iterator[ImageSlice]:
    """Split an image column in any supported format into slices of bounded decoded size."""
    return (
        _iter_raw_slices(images)
        if pa.types.is_struct(images.type)
        else _iter_png_slices(images)
    )


def luma(stack: np.ndarray) -> np.ndarray:
    """Convert a stack to one luma channel, rounded to 8 bits. Grayscale stacks are unchanged."""
    if stack.shape[3] == 1:
        return stack
    total = sum(
        stack[..., c].astype(np.uint32) * weight
        for c, weight in enumerate(LUMA_WEIGHTS)
    )
    return ((total + (1 << 15)) >> 16).astype(np.uint8)[..., None]


def flatten(stack: np.ndarray) -> np.ndarray:
    """Flatten each image to a single row, in row-major order with interleaved channels."""
    if not stack.flags.c_contiguous:
        # Copying whole channels is several times faster than NumPy's element-wise transpose.
        source = stack
        stack = np.empty(stack.shape, stack.dtype)
        for channel in range(stack.shape[3]):
            stack[..., channel] = source[..., channel]
    return stack.reshape(len(stack), -1)


def channel_planes(stack: np.ndarray) -> np.ndarray:
    """Rearrange a stack to N x C x (H*W) for computing per-channel statistics."""
    return np.ascontiguousarray(np.moveaxis(stack, -1, 1)).reshape(
        len(stack), stack.shape[3], -1
    )


def model_samples(stack: np.ndarray, feature_kind: str) -> np.ndarray | None:
    """Return unscaled features, one row per image, or None if the shape is incompatible."""
    _, height, width, channels = stack.shape
    if (height, width) != (IMAGE_SIZE, IMAGE_SIZE) or channels < CHANNELS[feature_kind]:
        return None
    return flatten(luma(stack) if feature_kind == GRAY else stack)


def iter_feature_batches(
    batches: Iterable[pa.RecordBatch], feature_kind: str, *columns: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of unscaled features and ``columns`` for rows with a compatible ``image``."""
    for batch in batches:
        for chunk in iter_image_slices(batch["image"]):
            row_indices, samples = chunk.model_samples(feature_kind)
            yield samples, *(
                batch[name].take(row_indices + chunk.start).to_numpy()
                for name in columns
            )


def iter_features_strict(
    images: pa.Array, feature_kind: str
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row ranges and their unscaled features in order, raising on incompatible images."""
    for chunk in iter_image_slices(images):
        row_indices, samples = chunk.model_samples(feature_kind)
        if len(row_indices) < chunk.length:
            raise ValueError(incompatible_image_message(feature_kind))
        ordered_samples = (
            samples[row_indices.argsort()] if len(chunk.groups) > 1 else samples
        )
        yield slice(chunk.start, chunk.start + chunk.length), ordered_samples


def incompatible_image_message(feature_kind: str) -> str:
    """Return the error message for an image that is not valid model input."""
    return f"{feature_kind} models need readable {IMAGE_SIZE} x {IMAGE_SIZE} images with enough channels"


def image_array(stack: np.ndarray) -> pa.StructArray:
    """Convert a stack to an Arrow struct array of decoded images."""
    count = len(stack)
    data = pa.py_buffer(flatten(stack))
    pixels = pa.Array.from_buffers(pa.binary(stack[0].size), count, [None, data])
    dimensions = [pa.array(np.full(count, size, np.int32)) for size in stack.shape[1:]]
    return pa.StructArray.from_arrays(
        [*dimensions, pixels.cast(pa.binary())], IMAGE_SCHEMA.names
    )


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def vector_array(values: pa.ListArray) -> pa.StructArray:
    """Wrap lists of doubles in the struct layout that MLlib uses for dense vectors."""
    count = len(values)
    fields = {
        "type": pa.array(np.ones(count, np.int8)),
        "size": pa.nulls(count, pa.int32()),
        "indices": pa.nulls(count, pa.list_(pa.int32())),
        "values": values,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_raw_slices(images: pa.StructArray) -> Iterator[ImageSlice]:
    *dimensions, samples = images.flatten()
    is_planar = images.type.field(3).name == "planes"
    shapes = np.column_stack([size.fill_null(0).to_numpy() for size in dimensions])
    lengths = pc.binary_length(samples).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        lengths.cumsum() // SLICE_SAMPLES, return_index=True, return_counts=True
    )
    for start, count in zip(starts.tolist(), counts.tolist()):
        valid_indices = np.flatnonzero(lengths[start : start + count])
        unique_shapes, shape_ids = np.unique(
            shapes[valid_indices + start], axis=0, return_inverse=True
        )
        groups = []
        for shape_id, (height, width, channels) in enumerate(unique_shapes.tolist()):
            row_indices = valid_indices[shape_ids.ravel() == shape_id]
            size = height * width * channels
            data = samples.take(row_indices + start).cast(pa.binary(size)).buffers()[1]
            flat = np.frombuffer(data, np.uint8, len(row_indices) * size)
            if is_planar:
                stack = np.moveaxis(flat.reshape(-1, channels, height, width), 1, -1)
            else:
                stack = flat.reshape(-1, height, width, channels)
            groups.append((row_indices, stack))
        yield ImageSlice(start, count, groups, {})


def _iter_png_slices(files: pa.Array) -> Iterator[ImageSlice]:
    start, buffered_bytes, by_shape, errors = 0, 0, defaultdict(dict), {}
    for row, data in enumerate(files.to_pylist()):
        try:
            shape, scanlines = png.inflate(data)
        except png.PngDecodeError as exc:
            errors[row - start] = str(exc)
        else:
            by_shape[shape][row - start] = scanlines
            buffered_bytes += len(scanlines)
        if buffered_bytes >= SLICE_SAMPLES or row + 1 == len(files):
            stacks = png.unfilter(
                {shape: by_row.values() for shape, by_row in by_shape.items()}
            )
            groups = [
                (np.array(list(by_row)), stacks[shape])
                for shape, by_row in by_shape.items()
            ]
            yield ImageSlice(start, row + 1 - start, groups, errors)
            start, buffered_bytes, by_shape, errors = row + 1, 0, defaultdict(dict), {}
