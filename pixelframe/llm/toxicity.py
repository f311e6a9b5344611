"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

The SVM is trained on a bounded sample of labelled texts, using Nyström features of landmark words.
Each task precomputes a single lookup table from the landmarks, so scoring cost is independent of
the number of landmarks. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from pixelframe.llm.buffers import text_slices
from pixelframe.llm.minhash import HashedWords
from pixelframe.llm.sentences import tokenize_sentences
from pixelframe.llm.string_kernel import SubsequenceKernel
from pixelframe.llm.svm import KernelSvm, fit_svm

_SHORT_TEXT_WORDS = 40
_SHINGLE_WORDS = 5
_MARKS = 16
_SVM_SCHEMA = (
    StructType()
    .add("landmarks", ArrayType(StringType()))
    .add("coefficients", ArrayType(DoubleType()))
    .add("bias", DoubleType())
    .add("calibration", ArrayType(DoubleType()))
    .add("most_words", LongType())
)


@dataclass(frozen=True)
class ToxicityModel:
    """A string kernel and the SVM trained with it."""

    kernel: SubsequenceKernel
    machine: KernelSvm


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 8_000_000,
    max_text_bytes: int = 200_000,
    n_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a model on ``documents(doc_id, text)`` with 0/1 ``labels(doc_id, toxic)``.

    A text may contain one or more sentences. Sampling is hash-based and takes at most ``max_texts``
    whole texts per label, limited to ``max_text_bytes`` per text and ``max_bytes`` per label. Rows
    with a null id, label or text are dropped, a duplicate id keeps its lexicographically smallest
    text, and exact and near duplicates are removed within each label. If either label is missing
    from the sample, the model returns a constant score.
    """

    def sample_ids(label: int) -> DataFrame:
        ids = labels.where(F.col("toxic") == label).select("doc_id").dropna().distinct()
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_texts)
            .withColumn("toxic", F.lit(label))
        )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        svm = fit_svm(*_sample_within_budget(batches, max_bytes), kernel, n_landmarks)
        yield pa.RecordBatch.from_pylist([asdict(svm)], to_arrow_schema(_SVM_SCHEMA))

    sampled_ids = F.broadcast(sample_ids(0).union(sample_ids(1)))
    texts = documents.select("doc_id", "text").where(
        F.octet_length("text") <= max_text_bytes
    )
    by_id = texts.join(sampled_ids, "doc_id").groupBy("doc_id", "toxic")
    sample = by_id.agg(F.min("text").alias("text"))
    sorted_sample = sample.repartition(1).sortWithinPartitions(
        F.xxhash64("text"), "toxic"
    )
    svm_rows = sorted_sample.mapInArrow(fit, _SVM_SCHEMA).collect()
    return ToxicityModel(
        kernel, KernelSvm(*svm_rows[0]) if svm_rows else KernelSvm.constant()
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Nulls are scored as empty strings."""
    kernel, svm = model.kernel, model.machine

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = svm.table(kernel)
        for texts in batches:
            for text_slice in text_slices(texts):
                sentences = tokenize_sentences(texts[text_slice])
                margins = kernel.apply(lookup_table, sentences.vocabulary) + svm.bias
                yield pa.array(svm.scores(sentences, margins))

    return F.arrow_udf(score, "double")(text)


def _sample_within_budget(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``max_bytes`` of text per label, skipping near duplicates.

    Without deduplication, every word in a repeated text would appear correlated with its label.
    """
    texts = []
    labels = []
    n_bytes = [0, 0]
    seen_keys = [set(), set()]
    for batch in batches:
        for row_idx, label in enumerate(batch["toxic"].to_pylist()):
            text = batch["text"].slice(row_idx, 1)
            size = text[0].as_buffer().size
            keys = _near_duplicate_keys(text)
            if n_bytes[label] + size <= max_bytes and 4 * len(
                keys & seen_keys[label]
            ) < len(keys):
                texts.append(text[0].as_py())
                labels.append(label == 1)
                n_bytes[label] += size
            seen_keys[label] |= keys
    return pa.array(texts, pa.string()), np.array(labels, bool)


def _near_duplicate_keys(text: pa.Array) -> set[int | str]:
    """Return a text's smallest shingle hashes as deduplication keys.

    Every word matters in a short text, so the text itself is used as its only key.
    """
    words = HashedWords(text)
    if words.offsets[-1] < _SHORT_TEXT_WORDS:
        return {text[0].as_py()}
    starts = np.arange(words.offsets[-1] - _SHINGLE_WORDS + 1)
    return set(
        np.unique(words.stretches(starts, starts + _SHINGLE_WORDS))[:_MARKS].tolist()
    )
