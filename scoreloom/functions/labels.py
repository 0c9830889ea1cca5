"""Expressions for converting scores to labels and cleaning raw labels for evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, nanvl, rint

# A score strictly above this threshold is a positive prediction.
SCORE_CUTOFF = 0.1


def predicted_label(score: Column, cutoff: float = SCORE_CUTOFF) -> Column:
    """Return 1.0 for scores above the cutoff, 0.0 at or below it, and null for null or NaN scores."""
    return (nan_to_null(score) > cutoff).cast("double")


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply this before comparisons, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a value is finite: false for NaN and +/-infinity, null for null."""
    return F.abs(value) < float("inf")


def is_binary(label: Column) -> Column:
    """Return whether a label is 0 or 1. The result is never null."""
    return coalesce((label == 0) | (label == 1), lit(False))


def is_integer(label: Column) -> Column:
    """Return whether a label is an integer, and therefore a class label. The result is never null."""
    return coalesce(is_finite(label) & (label == rint(label)), lit(False))


def fill_missing_labels(label: Column) -> Column:
    """Replace null and NaN labels with 0, treating a missing outcome as a negative."""
    return coalesce(nan_to_null(label), lit(0.0))
