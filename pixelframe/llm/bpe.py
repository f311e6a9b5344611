"""Exact byte-level BPE encoding and decoding, using a precomputed lexicon of frequent words.

Spark counts words across the corpus. The most frequent are BPE-encoded once and compiled into a
minimal transducer, which each machine fetches once and its workers memory-map. Other words are
encoded on the fly, so token ids never depend on the contents of the lexicon.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.buffers import (
    SLICE_BYTES,
    split_bytes,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    partial_counts,
    row_slices,
    struct_column,
    sum_rows,
    text_slices,
)
from pixelframe.llm.staging import staging
from pixelframe.llm.transducer import Transducer, compile_transducer
from pixelframe.llm.vocabulary import Vocabulary
from pixelframe.partitioning import repartition_small_input
from pixelframe.sources.filesystem import hadoop_path, make_folder
from pixelframe.sources.workspace import run_folder

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 48
TOKEN_ID_BYTES = 4


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary and the ``SparkFiles`` name of its transducer file."""

    vocabulary: Vocabulary
    file_name: str

    def open(self) -> Transducer:
        return Transducer(np.memmap(SparkFiles.get(self.file_name), mode="r"))


def build_lexicon(
    documents: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> Lexicon:
    """Build a lexicon of the ``max_words`` most frequent short words in ``text``.

    Ties are broken by ascending byte order. Only the selected words are collected to the driver.
    Empty input produces a lexicon containing only the special tokens.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                words, counts = (
                    vocabulary.split(batch["text"][chunk])[0].value_counts().flatten()
                )
                is_short = np.diff(flatten_bytes(words)[1]) <= MAX_LEXICON_WORD_BYTES
                yield pa.table({"word": words.cast(pa.binary()), "n": counts}).filter(
                    is_short
                )

    partial = repartition_small_input(documents.select("text")).mapInArrow(
        lambda batches: partial_counts(count_words(batches)), "word binary, n bigint"
    )
    with staging(documents.sparkSession, "word-counts") as stage:
        counts = stage(partial.groupBy("word").agg(F.sum("n").alias("n")))
        words = _select_top_words(counts, max_words).toArrow()["word"].combine_chunks()
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    entries |= {token: [token_id] for token, token_id in vocabulary.special_ids.items()}
    contents = compile_transducer(entries.items())
    return Lexicon(vocabulary, _distribute_file(documents.sparkSession, contents))


def encode(text: Column | str, lexicon: Lexicon) -> Column:
    """Encode text as ``array<int>`` token ids, with no added tokens, truncation or padding.

    Null or empty text returns an empty array. A special token that appears literally in the text
    is mapped to its own id.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_texts(batches, lexicon)

    return F.arrow_udf(encode_texts, "array<int>")(text)


def token_lengths(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and encoded length ``n_tokens``, without building id arrays."""
    lexicon = build_lexicon(documents, vocabulary)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids_by_word, word_indices, offsets in _encode_words(batches, lexicon):
            lengths = ids_by_word.value_lengths().to_numpy().astype(np.int64)
            yield pa.array(sum_rows(lengths[word_indices], offsets))

    n_tokens = F.arrow_udf(count_tokens, "bigint")("text").alias("n_tokens")
    return repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id", n_tokens
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Invalid UTF-8 is replaced with U+FFFD. Null input returns an empty string.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for chunk in row_slices(lengths_to_offsets(lengths), SLICE_BYTES // 4):
                yield _decode_lists(id_lists[chunk], vocabulary)

    return F.arrow_udf(decode_ids, "string")(token_ids)


def round_trip(text: Column | str, lexicon: Lexicon) -> Column:
    """Encode and decode in one pass, to validate a corpus while building its training shards.

    Returns a struct of ``packed_ids`` (little-endian 32-bit integers) and the ``decoded``
    text.
    """

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_texts(batches, lexicon):
            ids = id_lists.values.to_numpy().astype("<u4")
            packed = split_bytes(
                ids, id_lists.offsets.to_numpy() * np.int64(TOKEN_ID_BYTES)
            ).cast(pa.binary())
            yield struct_column(
                packed_ids=packed, decoded=_decode_lists(id_lists, lexicon.vocabulary)
            )

    return F.arrow_udf(encode_and_decode, "packed_ids binary, decoded string")(text)


def _encode_texts(batches: Iterator[pa.Array], lexicon: Lexicon) -> Iterator[pa.Array]:
    for ids_by_word, word_indices, offsets in _encode_words(batches, lexicon):
        ids = ids_by_word.take(word_indices)
        yield list_column(ids.offsets.to_numpy()[offsets], ids.values)


def _decode_lists(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, token_offsets = flatten_bytes(vocabulary.spell(id_lists.flatten()))
    bounds = token_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = split_bytes(data, bounds).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_words(
    batches: Iterator[pa.Array], lexicon: Lexicon
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode the distinct words in each slice of texts.

    Yields the token ids per distinct word, each word occurrence's index into that array, and the
    offsets of each text's words.
    """
    transducer = lexicon.open()
    vocabulary = lexicon.vocabulary
    for texts in batches:
        for chunk in text_slices(texts):
            words, offsets = vocabulary.split(texts[chunk])
            words = words.dictionary_encode()
            known, known_ids = transducer.look_up(words.dictionary)
            merged_ids = vocabulary.merge(words.dictionary.filter(~known))
            indices = (
                np.where(known, np.cumsum(known), len(known_ids) + np.cumsum(~known))
                - 1
            )
            ids_by_word = pa.concat_arrays([known_ids, merged_ids])
            yield ids_by_word, indices[words.indices.to_numpy()], offsets


def _select_top_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select the ``max_words`` most frequent words.

    Prefilter on a minimum count derived from a histogram, so that tasks do not each send their
    own top ``max_words`` rows.
    """
    histogram = counts.groupBy(F.length(F.bin("n")).alias("n_digits")).count().collect()
    min_count = n_selected = 0
    for n_digits, n_words in sorted(histogram, reverse=True):
        if n_selected < max_words:
            min_count = 2 ** (n_digits - 1)
            n_selected = n_selected + n_words
    return (
        counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
    )


def _distribute_file(spark: SparkSession, contents: bytes) -> str:
    """Write a file to shared storage and register it for current and future executors."""
    name = f"lexicon-{uuid.uuid4().hex}.fst"
    location = f"{make_folder(spark, run_folder(spark, 'lexicon'))}/{name}"
    fs, path = hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    spark.sparkContext.addFile(location)
    return name
