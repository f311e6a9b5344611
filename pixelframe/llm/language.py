"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a maximum order. A byte is encoded in the longest
context in which it was observed; longer contexts incur an escape cost, using method C with
exclusions (Moffat, 1990). Counts are not updated during scoring, and the language with the shortest
code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.llm.buffers import (
    SLICE_BYTES,
    as_bytes,
    flatten_bytes,
    partial_counts,
    struct_column,
    sum_rows,
)
from pixelframe.llm.columns import evaluate_once, unique_column_name
from pixelframe.llm.staging import staging
from pixelframe.partitioning import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# This byte never occurs in UTF-8. It pads contexts at the start of a text and is never scored.
_PAD = 0xFF
_ALPHABET = 256
_HIGHEST_ORDER = 6
_BANDS_PER_DOUBLING = 8
_PREDICTION = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class _ContextLevel:
    """Context statistics for one order. Each n-gram packs a context and next byte in an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    # Total count of this context's symbols in the next shorter context, excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """Static n-gram counts for one language. Every suffix of an n-gram must also be present."""

    def __init__(
        self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        self.levels: list[_ContextLevel] = []
        for order in range(orders.max(initial=-1) + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            self.levels.append(self._level(order, ngrams[indices], counts[indices]))

    def _level(
        self, order: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> _ContextLevel:
        contexts, starts, escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        suffix_counts = np.ones_like(counts)
        if order:
            parent = self.levels[order - 1]
            suffix_counts = parent.counts[
                np.searchsorted(parent.grams, ngrams & _mask(order - 1))
            ]
        totals = np.add.reduceat(counts, starts) + escapes
        return _ContextLevel(
            ngrams,
            counts,
            contexts,
            escapes,
            totals,
            np.add.reduceat(suffix_counts, starts),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.flatnonzero(ngrams & 0xFF != _PAD)
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & _mask(order)
            context_idx, has_context = _lookup_sorted(level.contexts, suffixes >> 8)
            rows = pending[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_byte = _lookup_sorted(level.grams, suffixes[has_context])
            weight = np.where(
                has_byte, level.counts[ngram_idx], level.escapes[context_idx]
            )
            probs[rows] *= weight / (level.totals[context_idx] - excluded[rows])
            excluded[rows] = level.excluded[context_idx]
            pending = np.concatenate([pending[~has_context], rows[~has_byte]])
        probs[pending] /= _ALPHABET - excluded[pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total bits per text and language, scoring each distinct n-gram once per slice."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_slices(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += sum_rows(
                    tree.code_lengths(distinct).take(indices), offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text in a batch. See ``predicted_language``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        scorable = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        scorable = scorable.to_numpy(zero_copy_only=False) & bool(self.trees)
        if scorable.any():
            bits = self.code_lengths(texts)[scorable]
            labels[scorable] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            min_bits[scorable] = bits.min(axis=1)
            scores[scorable] = 1 / np.exp2(min_bits[scorable, None] - bits).sum(axis=1)
        return struct_column(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            code_bits=pa.array(min_bits, mask=~scorable),
        )


def fit_language_model(
    documents: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``.

    ``max_grams`` caps the model size and is split equally between languages. A tree over its limit
    has its rarest n-grams pruned, and those are then encoded through escapes. Duplicate rows are
    each counted, and null or empty texts contribute nothing. Without labelled text, the model has
    no languages.
    """
    if not 0 <= order <= _HIGHEST_ORDER:
        raise ValueError(f"the order must be 0 to {_HIGHEST_ORDER}")
    labelled = repartition_small_input(
        documents.filter(F.col("lang").isNotNull()).select("lang", "text")
    )
    partial = labelled.mapInArrow(
        lambda batches: partial_counts(_count_ngrams(batches, order)),
        "lang string, gram bigint, n bigint",
    )
    suffixes = F.array(*(F.col("gram").bitwiseAND(_mask(k)) for k in range(order + 1)))
    highest_order = partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    all_orders = highest_order.select(
        "lang", F.posexplode(suffixes).alias("order", "gram"), "n"
    )
    with staging(documents.sparkSession, "language-counts") as stage:
        counts = stage(
            all_orders.groupBy("lang", "order", "gram").agg(F.sum("n").alias("n"))
        )
        ngrams = _select_top_ngrams(counts, max_grams).toArrow()
    trees = {}
    for language in sorted(ngrams["lang"].unique().to_pylist()):
        rows = ngrams.filter(pc.equal(ngrams["lang"], language))
        trees[language] = ContextTree(
            *(rows[name].to_numpy() for name in ("order", "gram", "n"))
        )
    return LanguageModel(order, trees)


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, its posterior ``score`` and the text's total ``code_bits``.

    Ties go to the first language by name. Returns ``und`` with score 0 and null bits if the text is
    null or contains no letters, or if the model has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return F.arrow_udf(predict, _PREDICTION)(text)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: all in the model).

    Texts are dropped if their best code length exceeds ``max_bits_per_byte``, or if they are null
    or contain no letters. A model with no languages cannot score texts, so it keeps all that
    contain a letter. Rows are returned unchanged, and duplicates are treated identically.
    """
    if not model.trees:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(documents, "language")
    prediction = F.col(temp_col)
    allowed = list(model.trees) if languages is None else languages
    scored = documents.withColumn(
        temp_col, evaluate_once(predicted_language("text", model))
    )
    within_bit_limit = prediction.code_bits <= max_bits_per_byte * F.octet_length(
        "text"
    )
    is_confident = within_bit_limit & (prediction.score >= min_score)
    return scored.filter(is_confident & prediction.lang_pred.isin(allowed)).drop(
        temp_col
    )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, using a histogram threshold to avoid a sort.

    A suffix is at least as frequent as its n-gram, so the pruned result is still a valid tree.
    """
    n_languages = counts.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    banded = counts.withColumn("band", F.floor(F.log2("n") * _BANDS_PER_DOUBLING))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    histogram = banded.groupBy("lang", "band").count().withColumn("size", running_total)
    within_budget = histogram.filter(F.col("size") * n_languages <= max_grams)
    thresholds = F.broadcast(
        within_budget.groupBy("lang").agg(F.min("band").alias("lowest"))
    )
    return (
        banded.join(thresholds, "lang").filter("band >= lowest").select(*counts.columns)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.Table]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams, _ in _iter_ngram_slices(texts, order):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                columns = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
                yield pa.table(columns).filter(ngrams & 0xFF != _PAD)


def _iter_ngram_slices(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, along with text offsets, in slices of bounded size."""
    pad, separator = (pa.scalar(bytes([_PAD]) * n, pa.large_binary()) for n in (7, 0))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pad, as_bytes(texts), separator)
    )
    for start in range(7, len(data), SLICE_BYTES):
        size = min(SLICE_BYTES, len(data) - start)
        byte_windows = np.ndarray(size, ">i8", data, offset=start - 7, strides=1)
        yield byte_windows & _mask(order), np.clip(offsets - start, 0, size)


def _mask(order: int) -> int:
    return _ALPHABET ** (order + 1) - 1


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
