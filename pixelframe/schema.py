"""Dimensions, defaults and schemas shared across the library."""

from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

IMAGE_SIZE = 32
"""Height and width of batch file images and model inputs."""

NUM_CLASSES = 10
MAX_SAMPLE = 255
SEED = 42

GRAY, RGB = "gray", "rgb"
CHANNELS = {GRAY: 1, RGB: 3}
NUM_FEATURES = {
    kind: IMAGE_SIZE * IMAGE_SIZE * channels for kind, channels in CHANNELS.items()
}

TRAIN, TEST = "train", "test"

IMAGES = "images"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
"""Values of ``part``, the partition column that separates valid and invalid rows in one write."""

IMAGE_SCHEMA = StructType(
    [
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("pixels", BinaryType()),
    ]
)
"""A decoded image: one byte per sample, in row-major order, channels interleaved as R, G, B."""
