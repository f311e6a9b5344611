"""Tokenize texts into sentences of normalized words, reversing common obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pixelframe.llm.buffers import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    sum_rows,
)

ENCODING = "utf-32-le"

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts, stored as a flat array of indices into a vocabulary of UTF-32 strings."""

    vocabulary: pa.Array
    words: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray


def tokenize_sentences(texts: pa.Array) -> Sentences:
    """Split texts on whitespace into lowercase, letter-only words, merging spaced-out letters.

    A sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?``.
    """
    data, offsets = flatten_bytes(texts)
    word_starts = _word_starts(data, offsets)
    raw_tokens = split_bytes(data, word_starts).dictionary_encode()
    token_bytes, bounds = flatten_bytes(raw_tokens.dictionary)
    codes = np.frombuffer(token_bytes.tobytes().decode().encode(ENCODING), np.uint32)
    bounds = lengths_to_offsets(
        sum_rows((token_bytes & 0xC0 != 0x80).astype(np.int32), bounds)
    )

    letter_lookup = np.bincount(codes).astype(np.uint32)
    unique_codes = np.flatnonzero(letter_lookup)
    letter_lookup[unique_codes] = [_normalize_char(chr(code)) for code in unique_codes]
    letters = letter_lookup[codes]
    letter_bounds = lengths_to_offsets(
        sum_rows((letters != 0).astype(np.int32), bounds)
    )
    normalized = split_bytes(
        letters[letters != 0], letter_bounds * letters.itemsize
    ).dictionary_encode()

    is_terminator = (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?"))
    ends_sentence = (codes == ord("\n")) | (
        is_terminator & (np.roll(codes, -1) <= ord(" "))
    )
    token_ids = raw_tokens.indices.to_numpy()
    text_offsets = np.searchsorted(word_starts, offsets)
    starts_sentence = np.r_[
        True, (sum_rows(ends_sentence.astype(np.int32), bounds) > 0)[token_ids]
    ]
    starts_sentence[text_offsets] = True
    word_ids = normalized.indices.to_numpy()[token_ids]
    return Sentences(
        normalized.dictionary, word_ids, np.flatnonzero(starts_sentence), text_offsets
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = data <= ord(" ")
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_space[:-1] & ~is_space[1:]
    is_letter = np.pad(((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80), 1)
    starts[offsets] = True
    ends_text = np.zeros(len(data) + 1, bool)
    ends_text[offsets] = True
    isolated = starts[:-1] & is_letter[1:-1] & (~is_letter[2:] | ends_text[1:])
    starts[2:-1] &= ~(
        isolated[2:] & isolated[:-2] & (data[1:-1] == ord(" ")) & ~ends_text[1:-2]
    )
    return np.flatnonzero(starts | ends_text)


def _normalize_char(character: str) -> int:
    """Return the lowercase code point after leetspeak substitution, or 0 for a non-letter."""
    letter = _LEETSPEAK_MAP.get(character, character).lower()[0]
    return ord(letter) if letter.isalpha() else 0
