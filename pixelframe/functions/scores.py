"""Native expressions over labels, predicted classes and class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelframe.schema import NUM_CLASSES

TIE_TOLERANCE = 1e-9
"""Probabilities this close count as equal, so the order of summation cannot decide a tie."""


def is_valid_class(name: str) -> Column:
    """Whether a column holds a whole number that names a class. Never true for null or NaN."""
    return F.col(name).isin(*range(NUM_CLASSES))


def is_evaluable() -> Column:
    """Whether ``label`` and ``prediction`` both name a class, making the row right or wrong."""
    return is_valid_class("label") & is_valid_class("prediction")


def is_correct() -> Column:
    """Whether ``prediction`` equals ``label``."""
    return F.col("prediction") == F.col("label")


def has_probabilities() -> Column:
    """Whether ``probability`` has one value from 0 to 1 per class, none of them null or NaN."""
    valid = F.array_size("probability") == NUM_CLASSES
    for probability in class_probabilities():
        valid &= probability.between(0.0, 1.0)
    return valid


def class_probabilities() -> list[Column]:
    """The elements of ``probability``, one column per class."""
    return [F.get("probability", label) for label in range(NUM_CLASSES)]


def probability_of(name: str) -> Column:
    """The element of ``probability`` for the class that a column names."""
    return F.get("probability", F.col(name).try_cast("int"))


def all_classes() -> Column:
    """The array of all class labels."""
    return F.sequence(F.lit(0).cast("long"), F.lit(NUM_CLASSES - 1))


def argmax_class(scores: Column, tolerance: float = TIE_TOLERANCE) -> Column:
    """The lowest class whose score is within the tolerance of the highest, as a double."""
    floor = F.array_max(scores) - tolerance
    return F.coalesce(
        *(
            F.when(F.get(scores, label) >= floor, float(label))
            for label in range(NUM_CLASSES)
        )
    )


def format_accuracy(accuracy: Column) -> Column:
    """The line ``Accuracy: <value>``, or null without a value."""
    return F.concat(F.lit("Accuracy: "), accuracy.cast("string"))
