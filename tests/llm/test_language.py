"""Test code lengths against a reference PPM coder and predictions against held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixelframe.llm import language
from pixelframe.llm.queries import identify_languages
from pixelframe.llm.tables import is_held_out, read_text_table
from tests.llm import made_up
from tests.support.compare import assert_rows_equal

TRAINING_ROWS = [
    (n, made_up.make_text(n, 40, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "aa"), (91, "", "dd"), (92, "zzz", None)]
    return language.fit_language_model(
        made_up.make_documents(spark, TRAINING_ROWS + invalid_rows), order=3
    )


def char_ngrams(text, order):
    padded = b"\xff" * order + text.encode()
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def reference_bits(training_texts, text, order):
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for sample in training_texts for pair in char_ngrams(sample, order)
    ):
        for skip in range(order + 1):
            context_counts[context[skip:]][byte] += 1
    for context, byte in char_ngrams(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[skip:]] for skip in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_slices(model, monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 64)
    texts = [made_up.make_text(77, 30, lang) for lang in model.trees] + [
        "",
        "q",
        "😀 kaqke \x00",
    ]
    expected = [
        [
            reference_bits(
                [sample for _, sample, label in TRAINING_ROWS if label == lang], text, 3
            )
            for lang in model.trees
        ]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "bb", "cc"]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_pruned_model_is_bounded_and_probabilities_sum_to_one(spark):
    pruned_model = language.fit_language_model(
        made_up.make_documents(spark, TRAINING_ROWS), 3, max_grams=900
    )
    for tree in pruned_model.trees.values():
        assert 100 < sum(len(level.grams) for level in tree.levels) <= 300
        for context in (b" ka", b"sch", b"qqq", b"\xff\xff\xff"):
            probabilities = 2 ** -tree.code_lengths(
                int.from_bytes(context, "big") << 8 | np.arange(255)
            )
            # Byte 255 is never encoded. Byte 254 is also unseen, so it has the same probability.
            assert probabilities.sum() + probabilities[254] == pytest.approx(1)


def test_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    documents_df = read_text_table(spark, corpus, "documents")
    masked_df = documents_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = (
        identify_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    rows = result_df.select("lang", "lang_pred", "score").collect()
    assert len(rows) > 150 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98


def test_handles_edge_case_rows(odd_documents, model):
    rows = odd_documents.select(
        "text", language.predicted_language("text", model)
    ).collect()
    for text, prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang_pred in model.trees and 1 / 3 <= prediction.score <= 1
            )
        else:
            assert tuple(prediction) == ("und", 0.0, None)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    texts = [made_up.make_text(50, 30, lang) for lang in ("aa", "bb", "aa")]
    texts += [None, "12 34", "これは学んでいない言語です。"]
    df = made_up.with_clashing_columns(made_up.make_documents(spark, texts, lang=None))
    rows = df.collect()
    assert_rows_equal(language.filter_by_language(df, model), rows[:3])
    assert_rows_equal(language.filter_by_language(df, model, ["bb"]), [rows[1]])


def test_ties_break_alphabetically_with_low_confidence(spark):
    duplicates_df = made_up.make_documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")]
    )
    tied_model = language.fit_language_model(duplicates_df)
    assert tied_model.predict(pa.array(["same"]))[0]["lang_pred"].as_py() == "yy"
    assert language.filter_by_language(duplicates_df, tied_model).isEmpty()


def test_handles_empty_training_set(no_documents, odd_documents):
    empty_model = language.fit_language_model(no_documents)
    assert empty_model.predict(pa.array(["words"]))[0]["lang_pred"].as_py() == "und"
    assert language.filter_by_language(odd_documents, empty_model).count() == 7
