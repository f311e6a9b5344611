"""Jobs that run the text operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import (
    bpe,
    extraction,
    language,
    packing,
    passages,
    quality,
    simhash,
    toxicity,
)
from pixelframe.llm.tables import is_held_out, read_text_table
from pixelframe.llm.vocabulary import Vocabulary
from pixelframe.partitioning import repartition_small_input


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and evaluate the base and current policies."""
    metrics_df = quality.build_quality_metrics(
        read_text_table(spark, data_dir, "documents")
    )
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    flagged_df = quality.apply_policy(metrics_df).withColumn("base_failed", base_failed)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return flagged_df.select(*leading_cols, *flagged_df.drop(*leading_cols).columns)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding held-out documents from training."""
    documents = read_text_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(~is_held_out()))
    prediction = language.predicted_language("text", model).alias("found")
    predictions_df = repartition_small_input(documents).select(
        "doc_id", is_held_out().alias("held_out"), prediction
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_text_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), simhash.BITS // 4, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    documents = read_text_table(spark, data_dir, "documents")
    labels = read_text_table(spark, data_dir, "labels").filter(~is_held_out())
    score = toxicity.toxicity_score(
        "text", toxicity.fit_toxicity_model(documents, labels)
    )
    held_out = is_held_out().alias("held_out")
    scored_df = repartition_small_input(documents).select(
        "doc_id", held_out, score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report the removed spans."""
    documents = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = passages.deduplicate_passages(documents, spans_column="removed_spans")
    span_lengths = F.transform("removed_spans", lambda span: span.end - span.start)
    n_removed = F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return deduped_df.withColumn("n_removed_chars", n_removed)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through BPE, returning token counts and digests of the ids and text."""
    documents = read_text_table(spark, data_dir, "documents")
    lexicon = bpe.build_lexicon(documents, Vocabulary())
    round_trip_df = repartition_small_input(documents).select(
        "doc_id", bpe.round_trip("text", lexicon).alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("coded.packed_ids") / bpe.TOKEN_ID_BYTES)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("coded.packed_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of every document into training sequences of 512 to 8,192 tokens."""
    documents = read_text_table(spark, data_dir, "documents")
    return packing.pack(bpe.token_lengths(documents, Vocabulary()))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extraction.extract_main_text(read_text_table(spark, data_dir, "pages"))
