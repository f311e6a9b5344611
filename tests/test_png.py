"""Tests for the PNG codec and Arrow array slicing that run without Spark."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pixelframe.functions import png, stacks
from tests.support import made_up, plain

SHAPES = st.tuples(
    st.integers(1, 3), st.integers(1, 6), st.integers(1, 6), st.sampled_from([1, 3])
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        arrays(np.uint8, SHAPES), max_size=3, unique_by=lambda stack: stack.shape[1:]
    ),
    st.lists(st.integers(0, 4), min_size=3, max_size=8),
)
def test_unfilter_restores_images_with_mixed_shapes_and_row_filters(originals, filters):
    inflated = defaultdict(list)
    for stack in originals:
        for i, image in enumerate(stack):
            shape, scanlines = png.inflate(plain.write_png(image, filters[i:]))
            inflated[shape].append(scanlines)
    np.testing.assert_equal(
        png.unfilter(inflated), {stack.shape[1:]: stack for stack in originals}
    )


@settings(max_examples=100, deadline=None, database=None)
@given(arrays(np.uint8, SHAPES))
def test_encode_round_trips_through_reference_decoder(stack):
    for image, png_bytes in zip(stack, png.encode(stack), strict=True):
        np.testing.assert_array_equal(plain.read_png(png_bytes)[1], image)


@pytest.mark.parametrize(
    "file, status",
    made_up.make_unreadable_pngs(np.random.default_rng(0)),
    ids=lambda value: value if isinstance(value, str) else "file",
)
def test_unreadable_png_raises_decode_error_with_status(file, status):
    with pytest.raises(png.PngDecodeError, match=status):
        png.inflate(file)


def test_oversized_valid_png_raises_overflow_instead_of_decode_error(monkeypatch):
    monkeypatch.setattr(png, "MAX_IMAGE_BYTES", 48)
    at_limit, oversized = (
        plain.write_png(np.zeros((n, 4, 3), np.uint8)) for n in (4, 5)
    )
    assert png.inflate(at_limit)[0] == (4, 4, 3)
    with pytest.raises(OverflowError, match="4 x 5 pixels does not fit"):
        png.inflate(oversized)
    with pytest.raises(png.PngDecodeError, match="corrupt"):
        png.inflate(plain.build_png_header(6, 4) + oversized[33:])


def test_slices_have_bounded_size_and_preserve_row_order(monkeypatch):
    monkeypatch.setattr(stacks, "SLICE_SAMPLES", 100)
    rng = np.random.default_rng(1)
    shapes = [(4, 4, 3), (2, 2, 1), None, (4, 4, 3), None, None, (9, 9, 3)] * 3
    images = [shape and made_up.picture(rng, shape=shape) for shape in shapes]
    encoded = pa.array(
        [None if image is None else plain.write_png(image, (4, 1)) for image in images]
    )
    image_type = stacks.image_array(images[0][None]).type
    rows = [
        None if image is None else (*image.shape, image.tobytes()) for image in images
    ]
    decoded = pa.array(rows, image_type)

    for column in (encoded[1:], decoded[1:]):
        chunks = list(stacks.iter_image_slices(column))
        assert (
            max(sum(stack.size for _, stack in chunk.groups) for chunk in chunks)
            <= 100 + 243
        )
        results = [chunk.apply(stacks.image_array, image_type) for chunk in chunks]
        assert pa.concat_arrays(results) == decoded[1:]
