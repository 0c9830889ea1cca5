"""Transformations of the online serving request/response log. Rows with the same request_id are duplicates."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    timestamp_add,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.labels import nan_to_null, predicted_label
from scoreloom.functions.sampling import hash_fraction
from scoreloom.functions.text import resource_id, resource_path
from scoreloom.functions.times import add_seconds, window_start
from scoreloom.operators.distributions import value_counts
from scoreloom.settings import DEFAULT_INTERVAL_HOURS

WINDOW_KEYS = ("model_name", "window_date", "window_start")


def instance_count() -> Column:
    """Return the number of instances in a request, or 0 if the array is null."""
    return coalesce(array_size("instances"), lit(0)).cast("bigint")


def explode_instances(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per instance, adding its fields, instance_no (1-based), served_score and y_pred.

    Scores are matched to instances by position. They are null if the request and response lengths differ.
    """
    aligned_scores = when(
        array_size("predictions") == array_size("instances"), col("predictions")
    )
    score = nan_to_null(get(aligned_scores, "position"))
    passthrough_columns = [
        name for name in requests.columns if name not in ("instances", "predictions")
    ]
    return requests.select(
        "*", posexplode("instances").alias("position", "instance")
    ).select(
        *passthrough_columns,
        (col("position") + 1).alias("instance_no"),
        "instance.*",
        score.alias("served_score"),
        predicted_label(score).alias("y_pred"),
    )


def traffic_by_endpoint(requests: DataFrame) -> DataFrame:
    """Aggregate request, instance and failure counts and the time range per endpoint and model version."""
    keys = ["endpoint_path", "model_name", "model_version_id"]
    calls = requests.withColumn("endpoint_path", resource_path(col("endpoint"))).select(
        *keys,
        "request_id",
        "logging_time",
        instance_count().alias("size"),
        isnull("predictions").alias("failed"),
    )
    return (
        calls.distinct()
        .groupBy(*keys)
        .agg(
            resource_id(col("endpoint_path")).alias("endpoint_id"),
            count("*").alias("n_requests"),
            F.sum("size").alias("n_instances"),
            count_if("failed").alias("n_failed"),
            F.min("logging_time").alias("first_time"),
            F.max("logging_time").alias("last_time"),
        )
    )


def sample_requests(
    requests: DataFrame, rates: Mapping[str, float], default_rate: float = 1.0
) -> DataFrame:
    """Sample whole requests deterministically by request_id hash at each model's rate, added as sample_rate."""
    rate = _lookup_by_model(rates, "double", default_rate)
    is_sampled = (col("sample_rate") >= 1) | (
        hash_fraction(col("request_id")) < col("sample_rate")
    )
    return requests.withColumn("sample_rate", rate).filter(is_sampled)


def with_monitoring_window(
    requests: DataFrame, interval_hours: Mapping[str, int] | None = None
) -> DataFrame:
    """Add window_start, based on each model's interval (daily by default), and its date as window_date."""
    start = window_start(
        col("logging_time"),
        _lookup_by_model(interval_hours or {}, "int", DEFAULT_INTERVAL_HOURS),
    )
    return requests.withColumn("window_start", start).withColumn(
        "window_date", col("window_start").cast("date")
    )


def next_window_start(interval_hours: Mapping[str, int]) -> Column:
    """Return the start of each row's next monitoring window."""
    return timestamp_add(
        "HOUR",
        _lookup_by_model(interval_hours, "int", DEFAULT_INTERVAL_HOURS),
        "window_start",
    )


def arrived_late(grace_period: timedelta) -> Column:
    """Return whether a request was received at or after its daily window's cutoff: end of day plus `grace_period`."""
    cutoff_seconds = (timedelta(days=1) + grace_period) // timedelta(seconds=1)
    return col("received_at") >= add_seconds(col("window_start"), cutoff_seconds)


def window_statistics(
    requests: DataFrame, features: Features, keys: Sequence[str] = WINDOW_KEYS
) -> DataFrame:
    """Count instance feature values grouped by `keys`, which default to model and monitoring window.

    An extra row per window, with a null feature, holds the request count, including requests without instances.
    """
    instances = requests.select(*keys, explode("instances").alias("instance"))
    counts = value_counts(instances.select(*keys, "instance.*"), features, keys)
    request_counts = requests.groupBy(*keys).agg(count("*").alias("n"))
    return counts.unionByName(request_counts, allowMissingColumns=True)


def window_traffic(statistics: DataFrame) -> DataFrame:
    """Derive n_requests and n_instances from `window_statistics` output for each window that has requests."""
    per_feature = statistics.groupBy(*WINDOW_KEYS, "feature").agg(F.sum("n").alias("n"))
    is_request_count = col("feature").isNull()
    return per_feature.groupBy(*WINDOW_KEYS).agg(
        F.max(when(is_request_count, col("n"))).alias("n_requests"),
        F.max(when(is_request_count, 0).otherwise(col("n"))).alias("n_instances"),
    )


def instance_counts(statistics: DataFrame) -> DataFrame:
    """Extract n_instances per model, window_start and feature value from `window_statistics` output."""
    counts = statistics.filter(col("feature").isNotNull())
    return counts.select(
        "model_name",
        "window_start",
        "feature",
        "feature_value",
        col("n").alias("n_instances"),
    )


def _lookup_by_model(
    values: Mapping[str, float], sql_type: str, default: float
) -> Column:
    lookup = nested_literal(values, f"map<string, {sql_type}>")
    return coalesce(lookup[col("model_name")], lit(default).cast(sql_type))
