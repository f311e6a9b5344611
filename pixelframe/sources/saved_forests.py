"""Save MLlib random forests and read them as tables with one row per node."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.sources.filesystem import escape_glob


def save_forest(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    path: str,
    model_name: str,
    feature_kind: str,
) -> DataFrame:
    """Save a forest in MLlib's native format and return its nodes."""
    model.save(path)
    return read_forest_nodes(spark, path, model_name, feature_kind)


def read_forest_nodes(
    spark: SparkSession, path: str, model_name: str, feature_kind: str
) -> DataFrame:
    """Read a saved ten-class forest into the ``forest_nodes`` schema."""
    nodes = spark.read.parquet(f"{escape_glob(path)}/data").select(
        "treeID", "nodeData.*"
    )
    return nodes.select(
        F.lit(model_name).alias("model_name"),
        F.lit(feature_kind).alias("feature_kind"),
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        F.col("split.featureIndex").alias("feature_no"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
            "threshold"
        ),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        F.col("impurityStats").cast("array<bigint>").alias("class_counts"),
    )
