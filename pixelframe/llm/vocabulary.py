"""A byte-level BPE vocabulary that pre-tokenizes texts into words and applies BPE merges."""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from pixelframe.llm.buffers import (
    split_bytes,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Contraction suffixes that byte-level BPE splits into separate words, including the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per character class: letter, digit and other visible. Anything else is whitespace.
_CLASS_EXAMPLES = "a1!"
_SPACE = len(_CLASS_EXAMPLES)
_NO_MERGE = np.iinfo(np.int32).max
_LONG_WORD_BYTES = 128


class Vocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` file, by default in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int64)

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int32
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        bytes_by_id = {token_id: token for token, token_id in self.special_ids.items()}
        for token, token_id in ids.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(char_to_byte).encode("latin-1")
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._classes: dict[bytes, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offset into it.

        A word is a special token, a contraction, or a run of one character class. The last
        whitespace character before a visible one is split from its run and, if it is a plain space,
        becomes part of the next word. Merges never cross word boundaries.
        """
        data, offsets = flatten_bytes(texts)
        specials = self._special_spans(data, offsets)
        hard_boundary = np.zeros(len(data) + 1, bool)
        hard_boundary[offsets] = hard_boundary[specials] = True

        classes = self._classify(data)
        starts = hard_boundary.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & starts[1:] & ~hard_boundary[1:]
        )
        starts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        starts[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[~hard_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True

        starts[
            concat_ranges(specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1)
        ] = False
        word_offsets = np.flatnonzero(starts)
        return split_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode words as token ids. Each step merges every word's leftmost lowest-rank pair."""
        data, offsets = flatten_bytes(words)
        # A token's id is stored at its first byte position; its remaining positions hold -1.
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            self._merge_long_word(ids[offsets[word_idx] : offsets[word_idx + 1]])
        is_active = (lengths > 1) & (lengths <= _LONG_WORD_BYTES)
        lengths = lengths[is_active]
        indices = concat_ranges(offsets[:-1][is_active], lengths)
        ranks = self._ranks(ids[indices], ids[np.roll(indices, -1)])
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            is_active = best >> 32 != _NO_MERGE
            left = best[is_active] & 0xFFFFFFFF
            ids[indices[left]], ids[indices[left + 1]] = (
                self._merged_ids[ranks[left]],
                -1,
            )
            ranks[left - 1] = self._ranks(ids[indices[left - 1]], ids[indices[left]])
            ranks[left] = self._ranks(
                ids[indices[left]], ids[indices.take(left + 2, mode="clip")]
            )
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[left + 1] = False
            indices = indices[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[is_active] - 1
        return list_column(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0].astype(np.int32)
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each token id to its bytes. Raises an error for an unknown id."""
        return self._tokens.take(ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        idx = np.minimum(
            np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1
        )
        return np.where(
            self._pair_keys[idx] == keys, self._pair_ranks[idx], np.int64(_NO_MERGE)
        )

    @cached_property
    def _ranks_by_key(self) -> dict[int, int]:
        return dict(zip(self._pair_keys.tolist(), self._pair_ranks.tolist()))

    def _merge_long_word(self, word: np.ndarray) -> None:
        """Apply BPE merges in place using a heap, since one scan per merge would be quadratic."""
        ids = [*word.tolist(), -1]
        get_rank = self._ranks_by_key.get
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def rank_at(left: int) -> int:
            return get_rank(ids[left] << 32 | ids[next_idx[left]], _NO_MERGE)

        heap = sorted((rank_at(left), left) for left in range(len(word)))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == rank_at(left):
                ids[left], ids[next_idx[left]] = int(self._merged_ids[rank]), -1
                next_idx[left] = next_idx[next_idx[left]]
                prev_idx[next_idx[left]] = left
                for changed_idx in {max(prev_idx[left], 0), left}:
                    heapq.heappush(heap, (rank_at(changed_idx), changed_idx))
        word[:] = ids[:-1]

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        spans = []
        if longest_first and pattern.search(data):
            for start, end in zip(offsets, offsets[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the UTF-8 character that each byte belongs to."""
        ascii_classes = bytes(
            self._class_of(bytes([byte % 128])) for byte in range(256)
        )
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        bounds = np.flatnonzero(np.append(data[non_ascii] >= 0xC0, True))
        chars = split_bytes(data[non_ascii], bounds).dictionary_encode()
        char_classes = np.array(
            [self._class_of(c) for c in chars.dictionary.to_pylist()], np.uint8
        )
        classes[non_ascii] = np.repeat(
            char_classes[chars.indices.to_numpy()], np.diff(bounds)
        )
        return classes

    def _class_of(self, character: bytes) -> int:
        """Return a character's class, caching the result.

        Delegates to ``tokenizers`` because the format depends on that library's Unicode version.
        """
        if character not in self._classes:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = [
                len(split(example + character.decode())) == 1
                for example in _CLASS_EXAMPLES
            ]
            self._classes[character] = [*matches, True].index(True)
        return self._classes[character]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(unused)
        for c in map(chr, range(256))
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser or prefix space is supported"
        )
