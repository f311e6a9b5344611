"""Tests for comparing documents by Merkle root and locating edits by diffing their trees."""

import hashlib
import random
from collections import Counter

import pytest

from pixelframe.llm.merkle import compare_trees, with_merkle_tree
from pixelframe.sources.tables import literal_table
from tests.llm import made_up

LINES = [f"é😀 {made_up.make_text(n, 5)}" for n in range(40)]


def merkle_root(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", line))
        if not line or leaf[0] in "0123":
            sections.append("")
    return digest("document", "".join(digest("section", s) for s in sections if s))


def compare_text_pairs(spark, pairs):
    pairs_df = literal_table(spark, pairs, "old string, new string")
    trees_df = with_merkle_tree(with_merkle_tree(pairs_df, "old", "old"), "new", "new")
    return [row[0] for row in trees_df.select(compare_trees("old", "new")).collect()]


def test_roots_match_reference_for_edge_case_rows(odd_documents, no_documents):
    rows = with_merkle_tree(odd_documents).select("text", "tree.root").collect()
    assert [root for _, root in rows] == [merkle_root(text) for text, _ in rows]
    assert len({root for _, root in rows}) == len({text or "" for text, _ in rows})
    assert (
        with_merkle_tree(no_documents).select(compare_trees("tree", "tree")).isEmpty()
    )


def test_insertion_preserves_other_section_hashes(spark):
    texts = ["\n".join(LINES), "\n".join(["new first line", *LINES])]
    rows = with_merkle_tree(made_up.make_documents(spark, texts)).collect()
    old, new = (row.tree.sections for row in rows)
    assert len(old.hashes) > 4 and len(set(old.hashes) - set(new.hashes)) <= 1


def test_diff_reports_removed_and_added_spans(spark):
    old = "\n".join(LINES)
    new = "\n".join([*LINES[:5], "changed", *LINES[6:20], *LINES[22:], "appended"])
    (diff,) = compare_text_pairs(spark, [(old, new)])
    assert [old[s:e] for s, e in diff.removed] == [
        f"{LINES[5]}\n",
        f"{LINES[20]}\n{LINES[21]}\n",
    ]
    assert [new[s:e] for s, e in diff.added] == ["changed\n", "appended"]


def test_diff_narrows_paragraph_edit_to_sentence(spark):
    (diff,) = compare_text_pairs(
        spark, [("Head\nOne. Two! Three", "Head\nOne. 2? Three")]
    )
    assert (diff.removed, diff.added) == ([(10, 15)], [(10, 13)])
    assert diff.likeness == pytest.approx(32 / 40)


@pytest.mark.parametrize("gap", [" ", "", "😀", "。"])
def test_diff_locates_edit_in_text_without_periods(spark, gap):
    prefix, old_suffix, new_suffix = (
        gap.join(made_up.words(n, n)) for n in (3000, 1000, 1001)
    )
    (diff,) = compare_text_pairs(spark, [(prefix + old_suffix, prefix + new_suffix)])
    assert diff.likeness == pytest.approx(0.75, abs=0.08)
    assert abs(diff.removed[0].start - len(prefix)) <= 129
    assert diff.removed[-1].end == len(prefix + old_suffix)


def test_chunk_boundaries_realign_after_insertion(spark):
    old = made_up.make_text(1, 20_000)
    (diff,) = compare_text_pairs(spark, [(old, f"a few more words {old}")])
    assert diff.likeness > 0.95


def test_similarity_matches_length_weighted_dice_coefficient(spark):
    rng = random.Random(1)
    texts = ["\n".join(rng.choices([*LINES[:6], ""], k=n % 15)) for n in range(300)] + [
        None,
        "",
    ]
    pairs = [*zip(texts, texts[1:]), ("a", "b"), (texts[9], texts[9])]
    for pair, diff in zip(pairs, compare_text_pairs(spark, pairs)):
        old, new = (Counter((text or "").split("\n")) for text in pair)
        shared, total = (
            sum(len(line) + 1 for line in c.elements()) for c in (old & new, old + new)
        )
        assert diff.likeness == pytest.approx(2 * shared / total)
