"""Fingerprint documents as Merkle trees of sections, paragraphs and sentences.

Each line is a paragraph. A section ends at an empty line or at a paragraph whose digest is below a
threshold (one in four on average). Because these boundaries are content-defined, an insertion
changes only its own branch. Each paragraph also has short hashes of its sentences, with long
sentences split into chunks, to locate edits more precisely. Trees are built with DataFrame
functions and can be compared without the source text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.buffers import SPANS, ARROW_SPANS
from pixelframe.llm.columns import bind, indexes, evaluate_once, or_empty

# A paragraph ends a section if the first hex digit of its digest is below this value.
_SECTION_BOUNDARY_THRESHOLD = "4"
# Split at a sentence end within 64 characters, else at the next word end, else at 128 characters.
_SENTENCE_CHUNK = r"(?s).{0,63}?(?:[.!?] |[。！？])|.{1,64}[^\s。！？]{0,64}[\s。！？]?"
_TREE_BATCH_SIZE = 256


class _TreeLevel(NamedTuple):
    """The ordered nodes of one level. Sizes are child counts, or code points at the leaf level."""

    hashes: list
    sizes: list[int]


def with_merkle_tree(
    df: DataFrame, text_column: str = "text", tree_column: str = "tree"
) -> DataFrame:
    """Add or replace a column with each text's Merkle tree. Only identical texts share a ``root``.

    The struct also holds the ``hashes`` and ``sizes`` of its ``sections``, ``paragraphs`` and
    ``sentences``; all but the last use SHA-256. Null is treated as an empty string, which has one
    empty paragraph. All rows and other columns are preserved.
    """
    return df.withColumn(
        tree_column,
        evaluate_once(bind(F.split(or_empty(text_column), "\n"), _build_tree)),
    )


def compare_trees(old: str, new: str) -> Column:
    """Diff two tree columns, returning a struct with their similarity and the changed spans.

    Only nodes with no match in the other tree are expanded. ``removed`` and ``added`` are the
    spans of the unmatched sentences, as code point offsets into the old and new text.
    ``likeness`` is the fraction of both texts outside those spans, counting a trailing newline in
    each. Reordering paragraphs therefore changes the root but not ``likeness``. The result is null
    if either tree is null.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        fields = {
            "likeness": pa.float64(),
            "removed": ARROW_SPANS,
            "added": ARROW_SPANS,
        }
        diffs = map(_diff_trees, _iter_trees(old_trees), _iter_trees(new_trees))
        return pa.array(list(diffs), pa.struct(fields))

    return F.arrow_udf(compare, f"likeness double, removed {SPANS}, added {SPANS}")(
        old, new
    )


def _digest(node_type: str, content: Column) -> Column:
    return F.sha2(F.concat_ws("", F.lit(f"{node_type}:"), content), 256)


def _build_tree(lines: Column) -> Column:
    def build_level(
        name: str, hashes: Column, nodes: Column, size_fn: Callable
    ) -> Column:
        sizes = F.transform(nodes, lambda node: size_fn(node))
        return F.struct(hashes.alias("hashes"), sizes.alias("sizes")).alias(name)

    def split_sentences(line: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(line, F.lit("\n")), F.lit(_SENTENCE_CHUNK), 0
        )

    def assemble_tree(sections: Column, paragraphs: Column) -> Column:
        digests = F.transform(sections, lambda children: _digest("section", children))
        sentences = F.flatten(paragraphs)
        sentence_hashes = F.transform(sentences, lambda sentence: F.xxhash64(sentence))
        return F.struct(
            _digest("document", digests).alias("root"),
            build_level("sections", digests, sections, F.size),
            build_level("paragraphs", F.flatten(sections), paragraphs, F.size),
            build_level("sentences", sentence_hashes, sentences, F.length),
        )

    paragraph_digests = F.transform(lines, lambda line: _digest("paragraph", line))
    parts = F.struct(
        bind(
            paragraph_digests, lambda digests: _group_into_sections(lines, digests)
        ).alias("sections"),
        F.transform(lines, split_sentences).alias("paragraphs"),
    )
    return bind(parts, lambda bound: assemble_tree(bound.sections, bound.paragraphs))


def _group_into_sections(lines: Column, digests: Column) -> Column:
    """Group paragraph digests into one array per section."""

    def is_section_end(index: Column) -> Column:
        return (
            (digests[index] < _SECTION_BOUNDARY_THRESHOLD)
            | (lines[index] == "")
            | (index == F.size(lines) - 1)
        )

    def split_sections(boundaries: Column) -> Column:
        def slice_section(boundary: Column, section_index: Column) -> Column:
            prev_boundary = F.coalesce(F.get(boundaries, section_index - 1), F.lit(-1))
            return F.slice(digests, prev_boundary + 2, boundary - prev_boundary)

        return F.transform(boundaries, slice_section)

    return bind(F.filter(indexes(F.size(lines)), is_section_end), split_sections)


def _iter_trees(column: pa.Array) -> Iterator[tuple]:
    """Yield each tree as a ``(root, *levels)`` tuple."""

    def to_python_lists(list_array: pa.Array) -> list[list]:
        values = list_array.flatten().to_numpy(zero_copy_only=False).tolist()
        offsets = accumulate(
            list_array.value_lengths().fill_null(0).to_numpy().tolist(), initial=0
        )
        return [values[start:end] for start, end in pairwise(offsets)]

    for start in range(0, len(column), _TREE_BATCH_SIZE):
        roots, *levels = column.slice(start, _TREE_BATCH_SIZE).flatten()
        by_level = (
            map(_TreeLevel, *map(to_python_lists, level.flatten())) for level in levels
        )
        yield from zip(roots.to_pylist(), *by_level)


def _diff_trees(old: tuple, new: tuple) -> tuple | None:
    (old_root, *old_levels), (new_root, *new_levels) = old, new
    if old_root is None or new_root is None:
        return None
    if old_root == new_root:
        return 1.0, [], []
    removed, added = [(0, len(old_levels[0].hashes))], [(0, len(new_levels[0].hashes))]
    for old_level, new_level in zip(old_levels, new_levels):
        candidates = [
            [n for span in side for n in range(*span)] for side in (removed, added)
        ]
        old_unmatched, new_unmatched = _find_unmatched(
            [old_level.hashes[n] for n in candidates[0]],
            [new_level.hashes[n] for n in candidates[1]],
        )
        removed = _child_spans(old_level, [candidates[0][n] for n in old_unmatched])
        added = _child_spans(new_level, [candidates[1][n] for n in new_unmatched])
    old_size = sum(old_levels[-1].sizes)
    new_size = sum(new_levels[-1].sizes)
    changed_size = sum(end - start for start, end in removed + added)
    return (
        1 - changed_size / (old_size + new_size),
        [(start, min(end, old_size - 1)) for start, end in removed],
        [(start, min(end, new_size - 1)) for start, end in added],
    )


def _find_unmatched(old: list, new: list) -> tuple[list[int], list[int]]:
    """Return each list's unmatched indices, matching the common prefix and suffix first."""
    prefix_len = len(commonprefix([old, new]))
    suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))

    def iter_unmatched(hashes: list, other_hashes: list) -> Iterator[int]:
        remaining = Counter(other_hashes[prefix_len : len(other_hashes) - suffix_len])
        for index in range(prefix_len, len(hashes) - suffix_len):
            if remaining.get(hashes[index]):
                remaining[hashes[index]] -= 1
            else:
                yield index

    return list(iter_unmatched(old, new)), list(iter_unmatched(new, old))


def _child_spans(level: _TreeLevel, nodes: list[int]) -> list[tuple[int, int]]:
    """Return the spans these nodes cover in the level below, merging adjacent spans."""
    starts = list(accumulate(level.sizes, initial=0))
    spans = []
    for n in nodes:
        is_adjacent = spans and spans[-1][1] == starts[n]
        spans.append((spans.pop()[0] if is_adjacent else starts[n], starts[n + 1]))
    return spans
