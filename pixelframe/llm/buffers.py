"""NumPy views of Arrow columns for vectorised text kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Kernels use tens of bytes of working memory per input byte in a slice.
SLICE_BYTES = 2 << 20

SPANS = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_PARTIAL_AGG_ROWS = 1_000_000


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = as_bytes(texts)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Return row slices of about ``size`` items each; a slice may overshoot by one row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each, without splitting any text."""
    return row_slices(flatten_bytes(texts)[1], size)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values, with 0 for empty rows. The last offset must be ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def partial_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate bounded batches before a shuffle, summing the last column by all the others."""

    def aggregate(buffered: list[pa.Table]) -> list[pa.RecordBatch]:
        *keys, count = buffered[0].column_names
        groups = pa.concat_tables(buffered).group_by(keys, use_threads=False)
        return (
            groups.aggregate([(count, "sum")])
            .rename_columns([*keys, count])
            .to_batches()
        )

    buffered = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) >= _PARTIAL_AGG_ROWS:
            yield from aggregate(buffered)
            buffered = []
    if buffered:
        yield from aggregate(buffered)
