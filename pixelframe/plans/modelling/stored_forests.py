"""Inference and evaluation jobs for the pretrained forests in the ``forest_nodes`` table."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.scores import class_probabilities
from pixelframe.functions.trees import ForestLimits
from pixelframe.operators import forests
from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.partitioning import repartition_small_input
from pixelframe.settings import small_arrow_batches
from pixelframe.sources.batch_files import balanced_records, select_images
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import materialize


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted class and class probabilities for every uploaded image.

    One row per model and distinct upload. Scores are null unless the image is readable, 32 x 32
    and, for a colour model, in colour. Ties are broken by the lowest class label.
    """
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    images = uploads.select("image_id", "label", F.col("image_data").alias("image"))
    probability_cols = [
        col.alias(f"p{label}") for label, col in enumerate(class_probabilities())
    ]
    return (
        forests.score(images, _read_nodes(spark, data_dir)).select(
            "model_name", "image_id", "label", "prediction", *probability_cols
        )
        # Deduplicate retried uploads after scoring, once the image bytes have been dropped.
        .dropDuplicates(["model_name", "image_id"])
    )


def evaluate_stored_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy on the labelled images in the delivered batch files.

    One row per model, including the mean probability it assigns to the true label.
    """
    files = read_table(spark, data_dir, "batch_files").select("file_id", "file_data")
    report = forests.evaluate(
        select_images(balanced_records(files)), _read_nodes(spark, data_dir)
    )
    with small_arrow_batches(spark):
        return materialize(report, "evaluation")


def forest_size_curve(
    spark: SparkSession,
    data_dir: str,
    tree_counts: Sequence[int] = (1, 2, 5, 10, 20),
    depths: Sequence[int] = (1, 3, 5, 7, 9),
) -> DataFrame:
    """Measure accuracy by tree count and depth, using truncated versions of each model.

    One row per model, tree count and depth. Limits that exceed a model's size have no effect.
    """
    limits = [ForestLimits(count, depth) for count in tree_counts for depth in depths]
    curve = forests.evaluate(
        _read_labelled_images(spark, data_dir), _read_nodes(spark, data_dir), limits
    )
    return curve.drop("mean_label_probability")


def pixel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-pixel feature importance on the labelled images.

    1,024 rows per model, with zeros for pixels that no node splits on.
    """
    return forests.pixel_contributions(
        _read_labelled_images(spark, data_dir), _read_nodes(spark, data_dir)
    )


def sampled_forest_accuracy(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Estimate each model's accuracy from a stratified sample, by default 10% of each class.

    All models score the same sample, and each class's accuracy is weighted by its population size.
    """
    images = _read_labelled_images(spark, data_dir)
    return forests.estimate_accuracy(
        images, ["image_id"], _read_nodes(spark, data_dir), share
    )


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_nodes")


def _read_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_images(read_table(spark, data_dir, "planar_images"))
