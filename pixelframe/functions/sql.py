"""Register the image functions as Spark SQL UDFs."""

from pyspark.sql import SparkSession

from pixelframe.functions import features, images

SQL_FUNCTIONS = {
    "decode_png": images.decode_png,
    "inspect_png": images.inspect_png,
    "encode_png": images.encode_png,
    "to_image": images.to_image,
    "to_gray": images.to_gray,
    "gray_png": images.gray_png,
    "sample_sum": images.sample_sum,
    "flat_samples": features.flat_samples,
    "normalized_samples": features.normalized_samples,
    "channel_means": features.channel_means,
    "feature_vector": features.feature_vector,
    "gray_vector": features.gray_vector,
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the functions in the session under their Python names."""
    for name, function in SQL_FUNCTIONS.items():
        spark.udf.register(name, function.udf())
