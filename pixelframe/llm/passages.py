"""Deduplicate passages across a corpus using MinHash LSH on paragraphs.

Exact duplicate paragraphs are merged first. Distinct paragraphs are bucketed by band key, candidate
pairs are verified by exact Jaccard similarity, and only the earliest paragraph in each connected
component is kept.

This misses a passage copied into paragraphs that are otherwise dissimilar. Every sliding window of
``min_words`` words is therefore also sketched, like a paragraph with a single band, and colliding
windows are checked for equality. Texts are never copied into buckets: only those with a collision
are read again, to hash just the candidate spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.buckets import find_bucket_components, with_component_min
from pixelframe.llm.buffers import (
    SPANS,
    ARROW_SPANS,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from pixelframe.llm.columns import WORD, evaluate_once, unique_column_name
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.minhash import (
    PARAGRAPHS,
    RUNS,
    HashedWords,
    MatchConfig,
    jaccard_links,
)
from pixelframe.llm.staging import Stage, persist_result, staging
from pixelframe.partitioning import repartition_small_input

BLOCK_SIZE = 512

_TEXT_KEY = ["doc", "variant"]
_SPAN_KEY = [*_TEXT_KEY, "start", "end"]
_MAX_ID = 2**63 - 1
_SKETCH_BYTES = 1 << 19
_EXCERPT_SCHEMA = (
    "doc bigint, variant int, start int, width int, owner bigint, hashes array<bigint>"
)
_SKETCH_SCHEMA = f"doc bigint, variant int, paragraphs {PARAGRAPHS}, runs {RUNS}"


def deduplicate_passages(
    documents: DataFrame,
    matching: MatchConfig = MatchConfig(),
    spans_column: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all rows and columns.

    A paragraph (one line) is removed if its component has an earlier one, ordered by id and then
    position. A window is removed if it occurs in a document with a lower id. ``spans_column`` adds
    or replaces a column with the removed spans, as code point offsets into the original text.

    Fully removed texts become empty strings, and null texts stay null. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result. Empty input
    produces empty output.
    """
    duplicate_spans = find_duplicate_spans(documents, matching, block_size)
    word_spans_column, result_column = (
        unique_column_name(documents, name) for name in ("stretches", "result")
    )
    join_keys = {
        unique_column_name(documents, name): value
        for name, value in _text_key().items()
    }
    joined = documents.withColumns(join_keys).join(
        duplicate_spans.toDF(*join_keys, word_spans_column), list(join_keys), "left"
    )
    affected_text = F.when(F.col(word_spans_column).isNotNull(), F.col("text"))
    removal_result = F.arrow_udf(
        _remove_spans_from_batches, f"text string, spans {SPANS}"
    )(affected_text, word_spans_column)
    deduped = joined.withColumn(result_column, evaluate_once(removal_result))
    deduped = deduped.drop(*join_keys, word_spans_column).withColumn(
        "text", F.coalesce(F.col(result_column).text, "text")
    )
    if spans_column:
        deduped = deduped.withColumn(spans_column, F.col(result_column).spans)
    return deduped.drop(result_column)


def find_duplicate_spans(
    documents: DataFrame, matching: MatchConfig, block_size: int
) -> DataFrame:
    """Return a persisted row per text with duplicates: its key and the word spans to remove."""
    key_columns = [value.alias(name) for name, value in _text_key().items()]
    texts = documents.filter(F.col("text").isNotNull()).select(*key_columns, "text")
    with staging(documents.sparkSession, "passage-search") as stage:
        sketches = stage(
            repartition_small_input(texts).mapInArrow(
                partial(_sketch_batches, matching=matching), _SKETCH_SCHEMA
            )
        )
        paragraphs = sketches.select(*_TEXT_KEY, F.inline("paragraphs"))
        unique_paragraphs = stage(_distinct_paragraphs(paragraphs))
        candidates = stage(_find_candidate_paragraphs(unique_paragraphs, stage))
        runs = stage(
            _find_candidate_runs(sketches.select(*_TEXT_KEY, F.inline("runs")), stage)
        )

        candidate_spans = unique_paragraphs.join(candidates, "node", "semi").select(
            "first.*", "node"
        )
        shingles, windows = _compute_excerpt_hashes(
            texts, candidate_spans, runs.filter("NOT is_copy"), matching, stage
        )
        clusters = _cluster_paragraphs(
            unique_paragraphs, candidates, shingles, matching, stage, block_size
        )

        clustered = join_lookup(paragraphs, clusters, ["digest"], salt_by=_SPAN_KEY)
        duplicate_spans = (
            clustered.filter(F.struct(*_SPAN_KEY) > F.col("group_first"))
            .select(_SPAN_KEY)
            .union(runs.filter("is_copy").select(_SPAN_KEY))
            .union(_find_duplicate_windows(windows, stage))
        )
        word_spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias(
            "stretches"
        )
        return persist_result(
            duplicate_spans.groupBy(_TEXT_KEY).agg(word_spans), "repeated-stretches"
        )


def _text_key() -> dict[str, Column]:
    """Return the key columns: an id for ordering and a text hash for duplicate or null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return {"doc": doc_id, "variant": F.hash("text")}


def _distinct_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Deduplicate identical paragraphs and assign each a ``node`` id.

    The ids are stable only once the rows are materialized, and their values never affect results.
    """
    deduped = paragraphs.groupBy("digest", "bands").agg(
        F.min(F.struct(*_SPAN_KEY)).alias("first"), F.count("*").alias("n_rows")
    )
    return deduped.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_paragraphs(unique_paragraphs: DataFrame, stage: Stage) -> DataFrame:
    """Return LSH buckets with two or more members. Bands with the same members share a bucket."""
    banded = unique_paragraphs.select("node", F.explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(
        F.count("*").alias("n_rows"), F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    members = join_lookup(
        banded, stage(bands.filter("n_rows > 1")), ["band"], salt_by=["node"]
    )
    return members.select("bucket", "node").distinct()


def _cluster_paragraphs(
    unique_paragraphs: DataFrame,
    candidates: DataFrame,
    excerpts: DataFrame,
    matching: MatchConfig,
    stage: Stage,
    block_size: int,
) -> DataFrame:
    """Map each digest with occurrences to remove to the earliest span in its component."""
    shingle_sets = excerpts.select("owner", F.array_distinct("hashes")).toDF(
        "node", "shingles"
    )
    components = find_bucket_components(
        candidates.join(shingle_sets.distinct(), "node"),
        partial(jaccard_links, threshold=matching.threshold),
        stage,
        block_size,
        hopeless=partial(_find_unmatchable_members, threshold=matching.threshold),
    )
    candidate_nodes = candidates.select("node", F.lit(True).alias("met")).distinct()
    possible_duplicates = unique_paragraphs.join(candidate_nodes, "node", "left")
    possible_duplicates = possible_duplicates.filter("n_rows > 1 OR met").drop(
        "bands", "met"
    )
    clusters = with_component_min(possible_duplicates, components, stage).filter(
        "n_rows > 1 OR first > group_first"
    )
    return stage(clusters.select("digest", "group_first", "n_rows"))


def _find_unmatchable_members(crowd: DataFrame, threshold: float) -> DataFrame:
    """Return members with too many shingles unique within their bucket to reach the threshold."""
    by_shingle = crowd.select(
        "bucket",
        "node",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    ).groupBy("bucket", "shingle")
    shingle_counts = by_shingle.agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("node", "size"))
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("bucket", "node", "size").count()
    )
    return unique_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < threshold
    )


def _find_candidate_runs(runs: DataFrame, stage: Stage) -> DataFrame:
    """Return candidate duplicates among the runs whose anchor occurs in multiple documents.

    Runs that occur verbatim in an earlier document are flagged ``is_copy``. The rest are kept, for
    window-by-window comparison, only if they share their anchor with a run of different content.
    """
    anchors = runs.groupBy("anchor").agg(
        *_occurrence_aggregates(), (F.min("content") < F.max("content")).alias("varies")
    )
    anchors = stage(anchors.filter("in_several").drop("in_several", "first_doc"))
    colliding_runs = stage(join_lookup(runs, anchors, ["anchor"], salt_by=_SPAN_KEY))
    exact_matches = colliding_runs.groupBy("anchor", "content").agg(
        *_occurrence_aggregates()
    )
    exact_matches = stage(exact_matches.filter("in_several").drop("in_several"))
    joined = join_lookup(
        colliding_runs,
        exact_matches,
        ["anchor", "content"],
        salt_by=_SPAN_KEY,
        how="left",
    )
    is_copy = (F.col("doc") > F.col("first_doc")).eqNullSafe(True)
    return joined.withColumn("is_copy", is_copy).filter("is_copy OR varies")


def _find_duplicate_windows(excerpts: DataFrame, stage: Stage) -> DataFrame:
    start = F.col("start") + F.col("step")
    windows = excerpts.select("*", F.posexplode("hashes").alias("step", "hash")).select(
        *_TEXT_KEY,
        start.alias("start"),
        (start + F.col("width")).alias("end"),
        "owner",
        "hash",
    )
    occurrences = windows.groupBy("owner", "hash").agg(*_occurrence_aggregates())
    shared_hashes = stage(occurrences.filter("in_several").drop("in_several"))
    matches = join_lookup(windows, shared_hashes, ["owner", "hash"], salt_by=_SPAN_KEY)
    return matches.filter(F.col("doc") > F.col("first_doc")).select(_SPAN_KEY)


def _occurrence_aggregates() -> list[Column]:
    in_multiple_docs = (F.min("doc") < F.max("doc")).alias("in_several")
    return [
        F.min("doc").alias("first_doc"),
        in_multiple_docs,
        F.count("*").alias("n_rows"),
    ]


def _compute_excerpt_hashes(
    texts: DataFrame,
    paragraphs: DataFrame,
    runs: DataFrame,
    matching: MatchConfig,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Compute shingle hashes for ``paragraphs`` and window hashes for ``runs`` in one pass."""

    def build_requests(spans: DataFrame, width: int, owner_column: str) -> DataFrame:
        request = F.struct(
            "start",
            "end",
            F.lit(width).alias("width"),
            F.col(owner_column).alias("owner"),
        )
        return spans.select(*_TEXT_KEY, request.alias("request"))

    shingle_size = matching.shingle_words
    window_size = matching.min_words
    requests = build_requests(paragraphs, shingle_size, "node").union(
        build_requests(runs, window_size, "anchor")
    )
    requests = requests.groupBy(_TEXT_KEY).agg(
        F.collect_set("request").alias("requests")
    )
    excerpts = stage(
        texts.join(requests, _TEXT_KEY).mapInArrow(_extract_excerpts, _EXCERPT_SCHEMA)
    )
    return excerpts.filter(F.col("width") == shingle_size), excerpts.filter(
        F.col("width") == window_size
    )


def _iter_hashed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashedWords]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SKETCH_BYTES):
            yield batch[row_slice], HashedWords(batch["text"][row_slice])


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch, words in _iter_hashed_slices(batches):
        sketches = batch.select(_TEXT_KEY).append_column(
            "paragraphs", words.paragraphs(matching)
        )
        yield sketches.append_column("runs", words.runs(matching.min_words))


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words in _iter_hashed_slices(batches):
        starts, ends, widths, owners = (
            f.to_numpy() for f in batch["requests"].flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(len(batch)), batch["requests"].value_lengths()
        )
        n_hashes = ends - starts - widths + 1
        positions = concat_ranges(words.offsets[row_indices] + starts, n_hashes)
        hashes = words.stretches(positions, positions + np.repeat(widths, n_hashes))
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _TEXT_KEY}
            | {"start": starts, "width": widths, "owner": owners}
            | {"hashes": list_column(lengths_to_offsets(n_hashes), hashes)}
        )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct({"text": pa.string(), "spans": ARROW_SPANS})
    for texts, word_spans in batches:
        for row_slice in text_slices(texts):
            yield pa.array(
                list(
                    map(
                        _remove_spans,
                        texts[row_slice].to_pylist(),
                        word_spans[row_slice],
                    )
                ),
                result_type,
            )


def _remove_spans(
    text: str | None, stretches: pa.ListScalar
) -> tuple[str | None, list[tuple]]:
    """Remove word spans from the text, keeping whichever adjacent separator has more newlines."""
    if text is None:
        return None, []
    starts, ends = stretches.values.flatten().to_numpy().reshape(-1, 2).T
    ends = np.maximum.accumulate(ends)
    is_boundary = np.r_[True, starts[1:] > ends[:-1], True]
    # Tokens alternate between separators and words; the first and last are possibly empty separators.
    tokens = re.split(f"({WORD})", text)
    offsets = lengths_to_offsets(list(map(len, tokens)))
    spans = []
    for left_sep, right_sep in zip(
        2 * starts[is_boundary[:-1]], 2 * ends[is_boundary[1:]]
    ):
        if left_sep == 0 or right_sep == len(tokens) - 1:
            spans.append((offsets[left_sep], offsets[right_sep + 1]))
        elif tokens[right_sep].count("\n") > tokens[left_sep].count("\n"):
            spans.append((offsets[left_sep], offsets[right_sep]))
        else:
            spans.append((offsets[left_sep + 1], offsets[right_sep + 1]))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        spans,
    )
