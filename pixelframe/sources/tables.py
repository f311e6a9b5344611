"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelframe.functions.scores import is_valid_class
from pixelframe.sources.filesystem import escape_glob

SCHEMAS = {
    "batch_files": (
        "file_id bigint, file_path string, collection string, modified_at timestamp_ntz, "
        "file_data binary"
    ),
    "planar_images": (
        "image_id bigint, collection string, height int, width int, channels int, "
        "pixels binary, label bigint"
    ),
    "png_images": (
        "image_id bigint, collection string, captured_at timestamp_ntz, image_data binary, "
        "label bigint"
    ),
    "predictions": (
        "prediction_id bigint, scenario_id bigint, image_id bigint, label bigint, "
        "prediction double, probability array<double>, scored_at timestamp_ntz"
    ),
    "scenarios": (
        "scenario_id bigint, scenario_name string, model_family string, feature_kind string, "
        "num_trees int, max_depth int"
    ),
    "class_names": "label bigint, class_name string",
    "forest_nodes": (
        "model_name string, feature_kind string, tree_no int, node_no int, feature_no int, "
        "threshold double, left_no int, right_no int, class_counts array<bigint>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def class_lookup(class_names: DataFrame) -> DataFrame:
    """Return one name per class, with a broadcast hint since there are at most ten rows."""
    valid_classes = class_names.where(is_valid_class("label"))
    return F.broadcast(
        valid_classes.groupBy("label").agg(F.min("class_name").alias("class_name"))
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters.

    The rows are embedded in the query plan, so no Python task runs.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
