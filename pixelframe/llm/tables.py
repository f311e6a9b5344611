"""Schemas and reader for the text tables in a data directory, plus the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.sources.filesystem import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
FOLDS = 5


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a fifth of the ids as held out, by CRC-32 of the id string. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS).eqNullSafe(0)
