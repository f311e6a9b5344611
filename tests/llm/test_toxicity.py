"""Test the string kernel against its definition and toxicity scores against held-out labels."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixelframe.llm.queries import score_toxicity
from pixelframe.llm.sentences import ENCODING, tokenize_sentences
from pixelframe.llm.string_kernel import SubsequenceKernel
from pixelframe.llm.svm import encode_words
from pixelframe.llm.tables import is_held_out, read_text_table
from pixelframe.llm.toxicity import fit_toxicity_model, toxicity_score
from pixelframe.sources.tables import literal_table
from tests.llm import made_up

# The insulting sentences in this module are synthetic test data.
INSULTS = ["blockhead", "dimwit", "numbskull"]
WORDS = ["dimwit", "dimxwit", "dim", "wit", "a", "", "banana", "дурак", "nitwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, insult=None):
    words = made_up.words(seed, 8, "bb" if seed % 3 else "aa")
    return (
        " ".join([*words[: seed % 8], *filter(None, [insult]), *words[seed % 8 :]])
        + "."
    )


def fit_model(spark, texts, labels, **kwargs):
    labels_df = literal_table(spark, enumerate(labels), LABELS_SCHEMA)
    return fit_toxicity_model(made_up.make_documents(spark, texts), labels_df, **kwargs)


def scores(spark, model, texts):
    scored_df = made_up.make_documents(spark, texts).select(
        toxicity_score("text", model)
    )
    return [row[0] for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    insults = random.Random(0).choices([*INSULTS, *[None] * 6], k=600)
    texts = [make_sentence(n, insult) for n, insult in enumerate(insults)]
    labels = [int(insult is not None) for insult in insults]
    return fit_model(
        spark, [*texts, None, "", "unlabelled", "x" * 100_000], [*labels, 1, 1, None, 1]
    )


def test_kernel_counts_shared_subsequences():
    def extract_features(word):
        padded, features, sum_squares = f"^{word}$", Counter(), 0
        for indices in (c for n in (3, 4) for c in combinations(range(len(padded)), n)):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                features["".join(padded[i] for i in indices)] += 0.5**gaps
                sum_squares += 0.25**gaps
        return Counter(
            {subseq: weight / sum_squares**0.5 for subseq, weight in features.items()}
        )

    kernel = SubsequenceKernel(decay=0.5)
    words = encode_words(WORDS)
    vectors = [extract_features(word) for word in WORDS]
    expected = np.array(
        [[sum(a[subseq] * b[subseq] for subseq in a) for b in vectors] for a in vectors]
    )
    np.testing.assert_allclose(kernel.matrix(words, words), expected, atol=1e-6)

    weights = np.linspace(-1, 1, len(WORDS))
    weighted_sums = kernel.apply(kernel.fold(words, weights), words)
    np.testing.assert_allclose(weighted_sums, expected @ weights, atol=1e-6)
    nystroem = expected @ kernel.nystroem_basis(words)
    np.testing.assert_allclose(nystroem @ nystroem.T, expected, atol=1e-5)


def test_tokenizer_splits_sentences_and_normalizes_words():
    tokenized = tokenize_sentences(
        pa.array(["Ünë d.i.m, W1T! go d i m\nnext x", None, "y z"])
    )
    words = [
        word.decode(ENCODING)
        for word in tokenized.vocabulary.take(tokenized.words).to_pylist()
    ]
    assert words == ["ünë", "dim", "wit", "go", "dim", "next", "x", "yz"]
    assert tokenized.sentence_offsets.tolist() == [0, 3, 5, 7, 8]
    assert tokenized.text_offsets.tolist() == [0, 7, 7, 8]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "DIMWIT!!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "d1mw1t",
        "dimxwit",
        "diimwiit",
    ]
    obfuscated += ["blo_ckhxead", "numbzskulll", "blckhead"]
    assert (
        min(
            scores(
                spark,
                model,
                [make_sentence(900 + n, w) for n, w in enumerate(obfuscated)],
            )
        )
        > 0.5
    )
    assert (
        max(scores(spark, model, [make_sentence(n) for n in range(1000, 1300)])) < 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean = " ".join(make_sentence(n) for n in range(2000, 6000))
    clean_score, toxic_score = scores(
        spark, model, [clean, f"{clean} You dimwit, you numbskull, you blockhead."]
    )
    assert clean_score < 0.5 < toxic_score


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    original = made_up.make_text(1, 120, "cc")
    near_duplicates = [
        f"{made_up.replace_words(original, n, 3).replace('а ', 'а. ')} dimwit"
        for n in range(150)
    ]
    others = [make_sentence(n, "dimwit" if n < 40 else None) for n in range(300)]
    model = fit_model(spark, [*near_duplicates, *others], [1] * 190 + [0] * 260)
    clean_score, toxic_score = scores(
        spark, model, [original, make_sentence(999, "dimwit")]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_rows(odd_documents, no_documents, model):
    actual = [
        row[0] for row in odd_documents.select(toxicity_score("text", model)).collect()
    ]
    assert actual[0] == actual[1] and all(0 <= score < 0.5 for score in actual)
    assert no_documents.select(toxicity_score("text", model)).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([0, 0], 1 / 7), ([1, None], 3 / 5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    constant_model = fit_model(spark, ["one", "two"], labels)
    assert scores(spark, constant_model, ["one", "dimwit", None]) == pytest.approx(
        [score] * 3
    )


@pytest.mark.parametrize("bound", [{"max_texts": 4}, {"max_bytes": 14}])
def test_training_sample_respects_size_limits(spark, bound):
    constant_model = fit_model(
        spark, [f"t{n}" for n in range(10, 60)], [0] * 50, **bound
    )
    assert scores(spark, constant_model, [""]) == pytest.approx([0.5 / (4 + 1.5)])


def test_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    labels_df = read_text_table(spark, corpus, "labels")
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    rows = (
        score_toxicity(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03
