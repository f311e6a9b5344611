"""Test passage deduplication against a brute-force comparison of paragraphs and word windows."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from pixelframe.llm.minhash import HashedWords, MatchConfig
from pixelframe.llm.passages import deduplicate_passages
from pixelframe.llm.queries import cut_repeats
from pixelframe.llm.tables import read_text_table
from tests.llm import made_up
from tests.llm.made_up import replace_words, make_text
from tests.llm.plain import lowest_reachable, words_of
from tests.support.compare import assert_rows_equal


def expected_deduplicated_words(rows):
    """Return (doc_id, words) pairs after brute-force deduplication.

    Keeps the first paragraph in each connected component of near-duplicates and removes
    50-word windows that appear in an earlier document.
    """
    words = {}
    removed = set()
    shingles = {}
    first_doc = {}
    for doc, text in sorted(rows):
        words[doc] = []
        for line in map(words_of, text.split("\n")):
            if len(line) >= 50:
                span = (doc, len(words[doc]), len(line))
                shingles[span] = {
                    hash(tuple(line[n : n + 5])) for n in range(len(line) - 4)
                }
            words[doc] += line
        for n in range(len(words[doc]) - 49):
            if first_doc.setdefault(" ".join(words[doc][n : n + 50]), doc) < doc:
                removed.update((doc, n + k) for k in range(50))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if 0.8 <= len(left) / len(right) <= 1.25
        and not left.isdisjoint(right)
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    for (doc, start, size), first in lowest_reachable(edges).items():
        removed.update(
            (doc, start + k) for k in range(size) if (doc, start, size) != first
        )
    return [
        (doc, [w for n, w in enumerate(words[doc]) if (doc, n) not in removed])
        for doc in words
    ]


def assert_matches_brute_force(actual, rows):
    texts = dict(rows)
    assert_rows_equal(
        [(row.doc_id, words_of(row.text)) for row in actual],
        expected_deduplicated_words(rows),
    )
    for row in actual:
        offsets = [0, *(offset for span in row.removed_spans for offset in span), None]
        assert row.text == "".join(
            texts[row.doc_id][a:b] for a, b in zip(offsets[::2], offsets[1::2])
        )


def test_corpus_matches_brute_force(spark, corpus):
    rows = (
        read_text_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    actual = cut_repeats(spark, corpus).collect()
    assert_matches_brute_force(actual, rows)
    assert 50 < sum(row.n_removed_chars > 0 for row in actual) < 250


def test_deduplicates_large_cluster_and_common_passage_with_small_blocks(
    spark, without_broadcasts
):
    original = make_text(1, 160)
    passage = make_text(2, 90)
    rng = random.Random(1)
    texts = [
        f"{make_text(n, 9)}\n{replace_words(original, n, n % 7)}"
        for n in range(10, 110)
    ]
    texts += [
        f"{make_text(n, n % 20)} {passage} {make_text(-n - 999, 3)}"
        for n in range(200, 260)
    ]
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    result_df = deduplicate_passages(
        made_up.make_documents(spark, rows), MatchConfig(), "removed_spans", 8
    )
    assert_matches_brute_force(result_df.collect(), rows)


def test_matches_hand_computed_cases(spark):
    passage = make_text(1, 50)
    short = make_text(2, 49)
    paragraph = made_up.words(3, 94)
    near_duplicate = " ".join(
        word + "x" * (n in (30, 60)) for n, word in enumerate(paragraph)
    )
    below_threshold = " ".join(
        word + "y" * (n in (20, 45, 70)) for n, word in enumerate(paragraph)
    )
    cases = [
        (f"{passage}\n{short}\n{' '.join(paragraph)}",) * 2,
        (f"é😀 {passage}  {make_text(5, 20)}", f"é😀 {make_text(5, 20)}"),
        (f"before {passage.replace(' ', chr(10), 20)}\n\nnext", "before\n\nnext"),
        (f" {passage}\n", ""),
        (f"a {short} b",) * 2,
        # Jaccard similarity of 80/100 just meets the threshold, though no 50-word window matches.
        (f"head\n{near_duplicate}\ntail", "head\ntail"),
        (below_threshold,) * 2,
        (
            f"{make_text(4, 50)}\nmiddle\n{make_text(4, 50)}",
            f"{make_text(4, 50)}\nmiddle",
        ),
    ]
    result_df = deduplicate_passages(
        made_up.make_documents(spark, [text for text, _ in cases])
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), enumerate(expected for _, expected in cases)
    )


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [*made_up.EDGE_CASE_ROWS, (None, f"{make_text(20, 30)} {make_text(7, 60)}")]
    df = made_up.with_clashing_columns(made_up.make_documents(spark, rows))
    *unchanged, last = df.collect()
    result_df = deduplicate_passages(df)
    assert result_df.columns == df.columns
    assert_rows_equal(result_df, [*unchanged, (None, make_text(20, 30), *last[2:])])


def test_handles_empty_input(no_documents):
    assert deduplicate_passages(no_documents).collect() == []


def test_lsh_bands_meet_target_recall_at_threshold():
    texts = []
    for seed in range(3000):
        words = made_up.words(seed, 94)
        texts += [
            " ".join(words),
            " ".join(w + "x" * (n in (30, 60)) for n, w in enumerate(words)),
        ]
    bands = (
        HashedWords(pa.array(texts))
        .paragraphs(MatchConfig())
        .flatten()
        .field("bands")
        .to_pylist()
    )
    assert (
        sum(bool(set(a) & set(b)) for a, b in zip(bands[::2], bands[1::2]))
        >= 0.997 * 3000
    )
    assert not any(set(a) & set(b) for a, b in zip(bands, bands[2:]))
    with pytest.raises(ValueError, match="recall"):
        MatchConfig(max_hashes=2).banding()


@pytest.mark.parametrize("texts", [[], [None], ["", "one"], ["a " * 49, "b " * 3]])
def test_short_texts_produce_empty_sketches(texts):
    words = HashedWords(pa.array(texts, pa.string()))
    for sketch in (words.runs(50), words.paragraphs(MatchConfig())):
        assert sketch.to_pylist() == [[]] * len(texts)
