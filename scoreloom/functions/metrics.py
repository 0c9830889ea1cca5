"""Classification metrics as expressions over confusion matrix counts. The positive class is 1."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bround,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from scoreloom.errors import UnknownMetricError
from scoreloom.functions.json_values import json_value
from scoreloom.functions.labels import nan_to_null

# Supported metrics, the sentinel stored in the history for undefined metrics, and baseline rounding precision.
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")
UNDEFINED = -1.0
BASELINE_DECIMALS = 4

# Confusion matrix cell -> (predicted label, true label).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def confusion_sums(predicted: Column, actual: Column, weight: Column) -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn, counting each row as `weight` examples."""
    return [
        coalesce(
            F.sum(when((predicted == y_pred) & (actual == y_true), weight)), lit(0)
        ).alias(name)
        for name, (y_pred, y_true) in CONFUSION_CELLS.items()
    ]


def metric_fractions(tp, fp, fn, tn) -> dict[str, tuple]:
    """Return the (numerator, denominator) of each metric. The counts may be columns or arrays."""
    return {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }


def metric_columns(names: Iterable[str] = METRIC_NAMES) -> dict[str, Column]:
    """Compute the requested metrics, unrounded, from the tp, fp, fn and tn columns. 0/0 evaluates to 0."""
    names = list(names)
    unknown = [name for name in names if name not in METRIC_NAMES]
    if unknown:
        raise UnknownMetricError(
            f"unknown metrics {unknown}; choose from {METRIC_NAMES}"
        )
    fractions = metric_fractions(*map(col, CONFUSION_CELLS))
    return {name: coalesce(try_divide(*fractions[name]), lit(0.0)) for name in names}


def example_count() -> Column:
    """Return the total number of examples: tp + fp + fn + tn."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def baseline_metric_columns() -> dict[str, Column]:
    """Return training baseline metrics, rounded to four decimals. Accuracy is undefined (-1) with no examples."""
    metrics = metric_columns()
    metrics["accuracy"] = when(example_count() > 0, metrics["accuracy"])
    return {
        name: round_baseline_metric(fill_undefined(value))
        for name, value in metrics.items()
    }


def round_baseline_metric(value: Column) -> Column:
    """Round to four decimal places using half-even rounding."""
    return bround(value, BASELINE_DECIMALS)


def fill_undefined(value: Column) -> Column:
    """Replace null and NaN with -1."""
    return coalesce(nan_to_null(value), lit(UNDEFINED))


def metric_by_name(name: Column) -> Column:
    """Select the metric column given by each row's `name`, or null if the name is unknown."""
    return coalesce(*(when(name == metric, col(metric)) for metric in METRIC_NAMES))


def metrics_json(names: Column | None = None) -> Column:
    """Serialize all metric columns, or only those in each row's `names` array, to a JSON object.

    JSON does not support NaN, so undefined metrics are written as -1.
    """
    names = lit(list(METRIC_NAMES)) if names is None else names
    fields = (
        when(array_contains(names, name), fill_undefined(col(name))).alias(name)
        for name in METRIC_NAMES
    )
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def parse_metric(metrics_map: Column, name: Column) -> Column:
    """Extract a metric from a parsed JSON map: its numeric value, -1 for the string "NaN", otherwise null."""
    value = metrics_map[name]
    return when(json_value(value, "string") == "NaN", UNDEFINED).otherwise(
        json_value(value, "double")
    )


def meets_threshold(value: Column, threshold: Column) -> Column:
    """Return whether a metric is at or above its threshold, or null if either is null."""
    return value >= threshold
