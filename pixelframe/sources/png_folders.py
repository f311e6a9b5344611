"""Read and write labelled images in a ``<class name>/<image_id>.png`` directory layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.images import to_image
from pixelframe.sources.files import read_files, write_files
from pixelframe.sources.filesystem import escape_glob
from pixelframe.sources.tables import class_lookup

NO_CLASS = "no_class"


def write_png_folders(uploads: DataFrame, class_names: DataFrame, folder: str) -> int:
    """Write the raw bytes of non-empty uploads, deduplicated by id, and return the file count."""
    class_folder = F.coalesce("class_name", F.lit(NO_CLASS))
    files = (
        uploads.filter(F.length("image_data") > 0)
        .dropDuplicates(["image_id"])
        .join(class_lookup(class_names), "label", "left")
        .select(
            F.concat(class_folder, F.lit("/"), "image_id", F.lit(".png")).alias(
                "file_path"
            ),
            F.col("image_data").alias("file_data"),
        )
    )
    return write_files(files, folder)


def read_png_folders(
    spark: SparkSession, folder: str, class_names: DataFrame
) -> DataFrame:
    """Read PNGs as ``image_id``, ``file_path``, ``folder``, ``label``, ``n_bytes`` and ``image``.

    The label is looked up by folder name and is null for an unknown class. The id is parsed from
    the file name and is null if parsing fails. The image is null if the file cannot be decoded.
    """
    file_name = F.substring_index("file_path", "/", -1)
    return (
        read_files(spark, [escape_glob(folder)])
        .withColumn("folder", F.split_part("file_path", F.lit("/"), F.lit(-2)))
        .join(class_lookup(class_names), F.col("folder") == F.col("class_name"), "left")
        .select(
            F.substring_index(file_name, ".", 1).try_cast("long").alias("image_id"),
            "file_path",
            "folder",
            "label",
            "n_bytes",
            to_image("file_data").alias("image"),
        )
    )
