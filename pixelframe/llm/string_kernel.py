"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002), with Nystroem approximation.

Word similarity is based on shared subsequences, each weighted by a decay per skipped character, so
a word with inserted characters stays close to the original. Subsequences are feature-hashed into
slots, so any weighted sum of kernels against landmarks can be precomputed as one lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from pixelframe.llm.buffers import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_rows,
    text_slices,
)

_SLOT_BITS = 22
N_SLOTS = 1 << _SLOT_BITS

# Sentinels that pad each word so that subsequences capture word boundaries.
_WORD_START, _WORD_END = 1, 2
# Odd multipliers for hashing a character together with its position in a subsequence.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_BYTES_IN_CACHE = 1 << 17


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given lengths, skipping at most ``max_gap`` total characters.

    Words are UTF-32 Arrow binaries. A word with no repeated subsequence has unit feature norm.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.85

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features: the word index, hash slot and weight of each subsequence."""
        padded = _PaddedWords(words)
        parts = [
            (
                padded.owners[: len(slots)][valid],
                slots[valid],
                np.full(valid.sum(), gap_weight),
            )
            for slots, valid, gap_weight in self._subsequences(padded)
        ]
        rows, slots, weights = map(np.concatenate, zip(*parts))
        return rows, slots, weights / self._norms(padded)[rows]

    def fold(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Build the table ``apply`` uses to sum ``coefficients[n] * kernel(words[n], other)``."""
        table = np.zeros(N_SLOTS, np.float32)
        for batch in text_slices(words, _BYTES_IN_CACHE):
            rows, slots, weights = self.features(words[batch])
            np.add.at(
                table, slots, (weights * coefficients[batch][rows]).astype(np.float32)
            )
        return table

    def apply(self, table: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return the dot product of each word's features with a table of per-slot weights."""
        products = np.zeros(len(words))
        for batch in text_slices(words, _BYTES_IN_CACHE):
            padded = _PaddedWords(words[batch])
            sums = np.zeros(len(padded.codes), np.float32)
            for slots, valid, gap_weight in self._subsequences(padded):
                sums[: len(slots)] += table.take(slots) * valid * np.float32(gap_weight)
            products[batch] = sum_rows(sums, padded.offsets) / self._norms(padded)
        return products

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between words (rows) and landmarks (columns)."""
        columns, slots, weights = self.features(landmarks)
        landmark_slots, indices = np.unique(slots, return_inverse=True)
        by_slot = np.zeros((len(landmark_slots), len(landmarks)), np.float32)
        np.add.at(by_slot, (indices, columns), weights)

        rows, slots, weights = self.features(words)
        shared = np.isin(slots, landmark_slots)
        cells, inverse = np.unique(
            rows[shared] * N_SLOTS + slots[shared], return_inverse=True
        )
        indices = np.searchsorted(landmark_slots, cells % N_SLOTS)
        weights = np.bincount(inverse, weights[shared]).astype(np.float32)
        bounds = np.searchsorted(cells, np.arange(len(words) + 1) * N_SLOTS)
        return np.array(
            [weights[a:b] @ by_slot[indices[a:b]] for a, b in pairwise(bounds)], float
        )

    def nystroem_basis(self, landmarks: pa.Array) -> np.ndarray:
        """Return the projection from landmark kernel values to approximate kernel features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix(landmarks, landmarks))
        stable = eigenvalues > 1e-4 * eigenvalues.max()
        return eigenvectors[:, stable] / np.sqrt(eigenvalues[stable])

    def _shapes(self) -> Iterator[tuple[tuple[int, ...], float]]:
        for length in self.lengths:
            for rest in combinations(range(1, length + self.max_gap), length - 1):
                yield (0, *rest), self.decay ** (max(rest, default=0) + 1 - length)

    def _subsequences(
        self, padded: _PaddedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield each gap pattern's hash slots by start position, within-word mask and weight."""
        char_hashes = []
        for position in range(max(self.lengths)):
            code = (padded.codes + np.uint32(position << 24)) * _HASH_MULTIPLIERS[0]
            code = (code ^ (code >> 15)) * _HASH_MULTIPLIERS[1]
            char_hashes.append((code ^ (code >> 13)) * _HASH_MULTIPLIERS[2])
        for steps, gap_weight in self._shapes():
            n_starts = max(len(padded.codes) - steps[-1], 0)
            hashes = sum(
                codes[step : step + n_starts] for codes, step in zip(char_hashes, steps)
            )
            yield hashes >> (32 - _SLOT_BITS), padded.room[:n_starts] > steps[
                -1
            ], gap_weight

    def _norms(self, padded: _PaddedWords) -> np.ndarray:
        sizes = np.diff(padded.offsets)
        squared_norms = sum(
            np.maximum(sizes - steps[-1], 0) * w**2 for steps, w in self._shapes()
        )
        return np.sqrt(np.maximum(squared_norms, 1))


class _PaddedWords:
    """A flat array of code points, with each word padded by start and end sentinels."""

    def __init__(self, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        letters = data.view(np.uint32)
        sizes = np.diff(offsets) // 4
        self.offsets = lengths_to_offsets(sizes + 2)
        self.codes = np.full(self.offsets[-1], _WORD_END, np.uint32)
        self.codes[self.offsets[:-1]] = _WORD_START
        self.codes[concat_ranges(self.offsets[:-1] + 1, sizes)] = letters
        self.owners = np.repeat(np.arange(len(words)), sizes + 2)
        self.room = (self.offsets[self.owners + 1] - np.arange(len(self.codes))).astype(
            np.int32
        )
