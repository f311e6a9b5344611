"""A minimal acyclic transducer from words to id sequences, stored in a memory-mappable flat file.

Outputs are pushed as close to the start state as possible and equivalent states are merged
(Mihov and Maurel, 2000), so that words share both their prefixes and their suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from pixelframe.llm.buffers import (
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    concat_ranges,
)

_N_TABLES = 7
_NOT_FINAL = -1
# A state's arc labels form a 256-bit bitmap (one bit per byte value), stored as four 64-bit words.
_WORDS_PER_STATE = 4


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build and serialize a transducer from ``(word, ids)`` pairs. Words must be distinct."""
    states: dict[tuple, int] = {}
    outputs: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state id for the words' shared prefix. Equivalent states share an id."""
        final, arcs = _NOT_FINAL, []
        if words and len(words[0][0]) == depth:
            final = outputs.setdefault(words[0][1][n_emitted:], len(outputs))
            words = words[1:]
        for byte, group in groupby(words, lambda entry: entry[0][depth]):
            branch = list(group)
            prefix = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            output_id = outputs.setdefault(prefix[n_emitted:], len(outputs))
            arcs.append((byte, output_id, build_state(branch, depth + 1, len(prefix))))
        return states.setdefault((final, *arcs), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in entries), 0, 0)
    return _serialize(list(states), list(outputs))


class Transducer:
    """Zero-copy reader for a compiled transducer, so processes can share one memory map."""

    def __init__(self, contents: bytes | np.memmap) -> None:
        header = np.frombuffer(contents, "<i8", _N_TABLES)
        body = np.frombuffer(contents, np.uint8, offset=header.nbytes)
        bitmaps, *tables = np.split(body, np.cumsum(header)[:-1])
        self._bitmaps = bitmaps.view("<u8")
        self._first_arcs, self._targets, self._arc_outputs = (
            t.view("<i4") for t in tables[:3]
        )
        self._final_outputs, self._output_offsets, self._ids = (
            t.view("<i4") for t in tables[3:]
        )

    @property
    def n_states(self) -> int:
        return len(self._final_outputs)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the known words and the id sequences of those words.

        Traversal is vectorized across words and consumes one byte per iteration.
        """
        data, offsets = flatten_bytes(words)
        known = np.zeros(len(words), bool)
        # One output slot per byte of each word, plus one for its final output.
        emitted = np.zeros(len(data) + len(words), np.int32)
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        while len(word_idx):
            at_end = pos == offsets[word_idx + 1]
            final = self._final_outputs[state[at_end]]
            known[word_idx[at_end]], emitted[(pos + word_idx)[at_end]] = (
                final != _NOT_FINAL,
                final,
            )
            word_idx = word_idx[~at_end]
            pos = pos[~at_end]
            state = state[~at_end]
            has_arc, arc = self._arcs(state, data[pos])
            word_idx, pos = word_idx[has_arc], pos[has_arc]
            emitted[pos + word_idx] = self._arc_outputs[arc]
            pos, state = pos + 1, self._targets[arc]

        n_steps = np.diff(offsets) + 1
        emitted = emitted[np.repeat(known, n_steps)]
        starts = self._output_offsets[emitted]
        lengths = self._output_offsets[emitted + 1] - starts
        id_offsets = lengths_to_offsets(lengths)[lengths_to_offsets(n_steps[known])]
        return known, list_column(id_offsets, self._ids[concat_ranges(starts, lengths)])

    def _arcs(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states with an arc for their label, and those arcs' indices."""
        slots = states * _WORDS_PER_STATE + (labels >> 6)
        bitmaps = self._bitmaps[slots]
        bit = np.uint64(1) << (labels & 63)
        has_arc = bitmaps & bit != 0
        arcs = self._first_arcs[slots] + np.bitwise_count(
            bitmaps & (bit - np.uint64(1))
        )
        return has_arc, arcs[has_arc]


def _serialize(states: list[tuple], outputs: list[tuple]) -> bytes:
    """Serialize a header of table sizes followed by the tables. The start state is stored last."""
    arcs = np.array([arc for state in states for arc in state[1:]], np.int64).reshape(
        -1, 3
    )
    labels, arc_outputs, targets = arcs.T
    source_states = np.repeat(
        np.arange(len(states)), [len(state) - 1 for state in states]
    )
    slots = source_states * _WORDS_PER_STATE + (labels >> 6)
    bitmaps = np.zeros(len(states) * _WORDS_PER_STATE, "<u8")
    np.bitwise_or.at(bitmaps, slots, np.uint64(1) << (labels & 63).astype(np.uint64))
    int_tables = [
        np.searchsorted(slots, np.arange(len(bitmaps))),
        targets,
        arc_outputs,
        [state[0] for state in states],
        lengths_to_offsets([len(ids) for ids in outputs]),
        list(chain.from_iterable(outputs)),
    ]
    tables = [
        bitmaps.tobytes(),
        *(np.asarray(table, "<i4").tobytes() for table in int_tables),
    ]
    return np.array([len(table) for table in tables], "<i8").tobytes() + b"".join(
        tables
    )
