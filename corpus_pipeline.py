"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including any extras. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import bpe, language, packing, passages, quality, simhash
from pixelframe.llm.columns import WORD
from pixelframe.llm.tables import is_held_out, read_text_table
from pixelframe.llm.vocabulary import Vocabulary
from pixelframe.partitioning import repartition_small_input
from pixelframe.sources.filesystem import escape_glob
from pixelframe.sources.workspace import run_folder, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy or have null or empty text."""
    return quality.filter_by_quality(repartition_small_input(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as a language seen in the labelled training data.

    ``lang`` may be null. If no document is labelled, only texts with no letters are dropped.
    """
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping one lowest-id row per group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier, drop documents with no words left and update ``n_chars``."""
    deduped_df = passages.deduplicate_passages(docs).filter(F.col("text").rlike(WORD))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's BPE tokens into a sequence. Null or empty text yields an unassigned row."""
    return packing.pack(bpe.token_lengths(docs, Vocabulary()))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet as the next one's input."""
    run_dir = run_folder(spark, "corpus-pipeline", output)
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.data_dir, options.output)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(escape_glob(f'{options.output}/{name}')).count()} rows"
        )


if __name__ == "__main__":
    main()
