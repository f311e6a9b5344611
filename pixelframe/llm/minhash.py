"""Executor-side passage deduplication helpers: MinHash sketches and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from pixelframe.llm.buffers import (
    as_bytes,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    struct_column,
)
from pixelframe.llm.components import Links

PARAGRAPHS = "array<struct<start: int, end: int, digest: binary, bands: array<bigint>>>"
RUNS = "array<struct<start: int, end: int, anchor: bigint, content: bigint>>"

# Any odd multiplier works for the rolling hash. This is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_SEED = 42
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MatchConfig:
    """Duplicate matching criteria and the target recall.

    Passages shorter than ``min_words`` are ignored as common phrases. Two paragraphs match if the
    Jaccard similarity of their word shingles is at least ``threshold``. LSH bands are tuned, using
    at most ``max_hashes`` hash functions, so that a pair exactly at the threshold becomes a
    candidate with probability at least ``recall``.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words < self.min_words:
            raise ValueError("a passage must be longer than a shingle")
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)`` meeting recall with the fewest false positives."""
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


class HashedWords:
    """The concatenated words of a batch of texts, with constant-time hashing of any span."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = as_bytes(texts).to_pylist()
        lines = [line.split() for text in encoded for line in text.split(b"\n")]
        self.line_offsets = lengths_to_offsets([len(words) for words in lines])
        self.offsets = self.line_offsets[
            lengths_to_offsets([text.count(b"\n") + 1 for text in encoded])
        ]
        words = chain.from_iterable(lines)
        self._hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        powers, self._inverses = (
            np.full(len(self._hashes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (self._hashes * powers).cumsum()]
        )

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the rolling hash of each word span ``[start, end)``."""
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )

    def paragraphs(self, matching: MatchConfig) -> pa.Array:
        """Return each text's lines of at least ``min_words``, with digests and LSH band keys."""
        long_lines = np.flatnonzero(np.diff(self.line_offsets) >= matching.min_words)
        starts = self.line_offsets[long_lines]
        ends = self.line_offsets[long_lines + 1]
        n_shingles = ends - starts - matching.shingle_words + 1
        positions = concat_ranges(starts, n_shingles)
        shingles = (
            self.stretches(positions, positions + matching.shingle_words) >> 32
        ).astype(np.uint32)
        shingle_offsets, (n_bands, n_rows) = (
            lengths_to_offsets(n_shingles)[:-1],
            matching.banding(),
        )
        bands = np.zeros((len(long_lines), n_bands), np.uint64)
        for i in range(n_bands * n_rows):
            multiplier = xxhash.xxh64_intdigest(str(i).encode(), _SEED) | 1
            permuted = shingles * np.uint32(multiplier % 2**32) + np.uint32(
                multiplier >> 32
            )
            bands[:, i // n_rows] += np.minimum.reduceat(
                permuted, shingle_offsets
            ) * np.uint64(multiplier)
        digests = [
            xxhash.xxh3_128_digest(self._hashes[s:e]) for s, e in zip(starts, ends)
        ]
        band_keys = list_column(
            np.arange(len(long_lines) + 1) * n_bands, bands.ravel().view(np.int64)
        )
        return self._per_text(
            starts, ends, digest=pa.array(digests, pa.binary()), bands=band_keys
        )

    def runs(self, window_size: int) -> pa.Array:
        """Return each text's runs of consecutive windows with the same MinHash, the ``anchor``.

        Identical windows have the same anchor. Long shingles keep other collisions rare.
        """
        shingle_size = math.ceil(window_size * 3 / 8)
        positions = np.arange(len(self._hashes) - shingle_size + 1)
        min_hashes = _sliding_minimum(
            self.stretches(positions, positions + shingle_size),
            window_size - shingle_size + 1,
        )
        positions = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - window_size + 1, 0)
        )
        anchors = min_hashes[positions]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (np.diff(positions) > 1)
        starts = positions[is_boundary[:-1]]
        ends = positions[is_boundary[1:]] + window_size
        content_hashes = self.stretches(starts, ends)
        return self._per_text(
            starts, ends, anchor=anchors[is_boundary[:-1]], content=content_hashes
        )

    def _per_text(
        self, starts: np.ndarray, ends: np.ndarray, **fields: pa.Array
    ) -> pa.Array:
        bounds = np.searchsorted(starts, self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(bounds))
        start, end = (
            (positions - text_starts).astype(np.int32) for positions in (starts, ends)
        )
        return list_column(bounds, struct_column(start=start, end=end, **fields))


def jaccard_links(
    members: pa.Table, offsets: np.ndarray, threshold: float
) -> Iterator[Links]:
    """Yield the pairs in each tile whose ``shingles`` meet the Jaccard similarity threshold."""
    shingle_sets = members["shingles"].combine_chunks()
    shingles = shingle_sets.flatten().to_numpy()
    all_sizes = shingle_sets.value_lengths().to_numpy()
    bounds = lengths_to_offsets(all_sizes)
    for start, end in pairwise(offsets):
        sizes = all_sizes[start:end]
        intersections = _pairwise_intersection_sizes(
            shingles[bounds[start] : bounds[end]], sizes
        )
        is_similar = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        left, right = np.nonzero(np.triu(is_similar, 1))
        yield left + start, right + start


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles each pair of sets shares, via an incidence matrix of repeated shingles."""
    order = np.argsort(shingles)
    equals_previous = np.r_[False, np.diff(shingles[order]) == 0]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
