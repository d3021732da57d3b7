"""Column expressions for labels, train/test splits and predicted classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

# Minimum risk for classifying a stored prediction as positive. Reports use each task's clinical threshold instead.
DECISION_THRESHOLD = 0.5


def is_positive() -> Column:
    """Return whether the label is 1. All other values, including null, are negative."""
    return F.col("label").eqNullSafe(1)


def binary_label() -> Column:
    """Return the label as 1 or 0, never null."""
    return is_positive().cast("int")


def in_split(split: str) -> Column:
    """Return whether the row belongs to ``split``."""
    return F.col("split") == split


def predicted_class() -> Column:
    """Return 1 if ``y_prob`` is at or above the decision threshold, or 0 if it is below."""
    return (F.col("y_prob") >= DECISION_THRESHOLD).cast("int")
