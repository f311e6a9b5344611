"""Minimal PNG (RFC 2083) codec for image columns: non-interlaced 8-bit grayscale or RGB."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Mapping

import numpy as np

OK = "ok"
MISSING = "missing"
UNSUPPORTED = "unsupported"
CORRUPT = "corrupt"

# Constants from the PNG specification: signature, header layout, colour types and filter types.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER = ">IIBBBBB"
_COLOUR_TYPE_OF_CHANNELS = {1: 0, 3: 2}
_CHANNELS_OF_COLOUR_TYPE = {0: 1, 2: 3}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_MAX_DEFLATE_RATIO = 1032

# Spark rows are limited to just under 2 GiB; leave headroom for a few other small columns.
MAX_IMAGE_BYTES = 2**31 - 2**16

Shape = tuple[int, int, int]


class PngDecodeError(ValueError):
    """Raised when decoding fails. The message is the status: missing, unsupported or corrupt."""


def encode(stack: np.ndarray) -> list[bytes]:
    """Encode each image in an N x H x W x C stack as PNG bytes."""
    count, height, width, channels = stack.shape
    rows = stack.reshape(count, height, width * channels)
    scanlines = np.full((count, height, 1 + width * channels), _UP, np.uint8)
    scanlines[:, :, 1:] = rows
    scanlines[:, 1:, 1:] -= rows[:, :-1]
    header = struct.pack(
        _HEADER, width, height, 8, _COLOUR_TYPE_OF_CHANNELS[channels], 0, 0, 0
    )
    prefix = _SIGNATURE + _encode_chunk(b"IHDR", header)
    suffix = _encode_chunk(b"IEND", b"")
    return [
        prefix + _encode_chunk(b"IDAT", zlib.compress(image, 1)) + suffix
        for image in scanlines
    ]


def inflate(data: bytes | None) -> tuple[Shape, bytes]:
    """Validate and decompress a PNG, returning (height, width, channels) and filtered scanlines."""
    if data is None:
        raise PngDecodeError(MISSING)
    chunks = _iter_validated_chunks(data)
    chunk_type, header = next(chunks)
    if chunk_type != b"IHDR" or len(header) != struct.calcsize(_HEADER):
        raise PngDecodeError(CORRUPT)
    width, height, depth, colour, compression, filtering, interlace = struct.unpack(
        _HEADER, header
    )
    if depth != 8 or colour not in _CHANNELS_OF_COLOUR_TYPE or interlace:
        raise PngDecodeError(UNSUPPORTED)

    channels = _CHANNELS_OF_COLOUR_TYPE[colour]
    stride = 1 + width * channels
    size = height * stride
    deflated = b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
    if (
        compression
        or filtering
        or not width
        or not 0 < size <= _MAX_DEFLATE_RATIO * len(deflated)
    ):
        raise PngDecodeError(CORRUPT)
    inflater = zlib.decompressobj()
    try:
        if size - height > MAX_IMAGE_BYTES:
            blocks = (deflated[i : i + 2**14] for i in range(0, len(deflated), 2**14))
            if (
                sum(map(len, map(inflater.decompress, blocks))) != size
                or not inflater.eof
            ):
                raise PngDecodeError(CORRUPT)
            raise OverflowError(
                f"a PNG of {width} x {height} pixels does not fit a Spark row"
            )
        scanlines = inflater.decompress(deflated, size + 1)
    except zlib.error:
        raise PngDecodeError(CORRUPT) from None
    if not inflater.eof or len(scanlines) != size or max(scanlines[::stride]) > _PAETH:
        raise PngDecodeError(CORRUPT)
    return (height, width, channels), scanlines


def unfilter(
    scanlines_by_shape: Mapping[Shape, Collection[bytes]],
) -> dict[Shape, np.ndarray]:
    """Reverse the filters on decompressed scanlines, returning an N x H x W x C stack per shape."""
    stacks, size_buckets = {}, defaultdict(list)
    for shape, images in scanlines_by_shape.items():
        scanlines = np.frombuffer(b"".join(images), np.uint8).reshape(
            len(images), shape[0], -1
        )
        filters = scanlines[:, :, 0]
        residuals = scanlines[:, :, 1:].reshape(-1, *shape)
        if (filters == _UP).all():
            stacks[shape] = _unfilter_up(residuals)
        else:
            size_buckets[_size_bucket(*shape[:2])].append((filters, residuals))
    for filtered in size_buckets.values():
        stacks.update((stack.shape[1:], stack) for stack in _unfilter_mixed(filtered))
    return stacks


def _unfilter_up(residuals: np.ndarray) -> np.ndarray:
    stack = residuals.copy()
    for y in range(1, stack.shape[1]):
        stack[:, y] += stack[:, y - 1]
    return stack


def _size_bucket(height: int, width: int) -> Hashable:
    """Return a bucket key grouping sizes that can share a buffer without excessive padding."""
    short_side, long_side = sorted((max(height, 32), max(width, 32)))
    return (
        (long_side - 1).bit_length() if long_side <= 2 * short_side else (height, width)
    )


def _unfilter_mixed(filtered: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Reverse any mix of filters using a padded buffer with one vector lane per image channel.

    A sample depends on its left, upper and upper-left neighbours, so samples on the same
    anti-diagonal are independent. Each iteration reconstructs one anti-diagonal across all lanes.
    """
    counts, heights, widths, channels = np.array(
        [residuals.shape for _, residuals in filtered]
    ).T
    height = int(heights.max())
    width = int(widths.max())
    lane_ends = np.cumsum(counts * channels)
    padded = np.zeros((height + 1, width + 1, lane_ends[-1]), np.uint8)
    filter_types = np.zeros((height, lane_ends[-1]), np.uint8)
    stacks = []
    for (filters, residuals), end in zip(filtered, lane_ends):
        n, h, w, c = residuals.shape
        lanes = slice(end - n * c, end)
        filter_types[:h, lanes] = np.tile(filters.T, c)
        stacks.append(
            np.moveaxis(padded[1 : h + 1, 1 : w + 1, lanes].reshape(h, w, c, n), -1, 0)
        )
        stacks[-1][...] = residuals

    masks = np.stack([filter_types == t for t in (_SUB, _UP, _AVERAGE, _PAETH)]).view(
        np.uint8
    )
    flat = padded.reshape(-1, lane_ends[-1])
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(diagonal, height - 1)
        first, last = ((y + 1) * width + diagonal + 2 for y in (top, bottom))
        current, left, up, up_left = (
            flat[first - offset : last - offset + 1 : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        average = (left & up) + ((left ^ up) >> 1)
        for mask, predicted in zip(
            masks, (left, up, average, _paeth(left, up, up_left))
        ):
            current += mask[top : bottom + 1] * predicted
    return stacks


def _paeth(left: np.ndarray, up: np.ndarray, up_left: np.ndarray) -> np.ndarray:
    """Return the neighbour nearest to ``left + up - up_left``, preferring left then up on ties."""
    up_delta, left_delta = (
        np.subtract(side, up_left, dtype=np.int16) for side in (up, left)
    )
    dist_left = np.abs(up_delta)
    dist_up = np.abs(left_delta)
    dist_up_left = np.abs(up_delta + left_delta)
    nearest = up_left + (dist_up <= dist_up_left).view(np.uint8) * (up - up_left)
    return nearest + (dist_left <= np.minimum(dist_up, dist_up_left)).view(np.uint8) * (
        left - nearest
    )


def _encode_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def _iter_validated_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not data.startswith(_SIGNATURE):
        raise PngDecodeError(CORRUPT)
    start, chunk_type = len(_SIGNATURE), b""
    while chunk_type != b"IEND":
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if data[end : end + 4] != struct.pack(">I", zlib.crc32(data[start + 4 : end])):
            raise PngDecodeError(CORRUPT)
        chunk_type = data[start + 4 : start + 8]
        yield chunk_type, data[start + 8 : end]
        start = end + 4
