"""Queries over metric history: baselines, deployment gates and degradation over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from scoreloom.functions.json_values import parse_json_map, json_value
from scoreloom.functions.metrics import (
    METRIC_NAMES,
    UNDEFINED,
    meets_threshold,
    parse_metric,
)
from scoreloom.operators.frames import with_column_no_pushdown

BASELINE_KEYS = ["model_id", "model_version_id"]


def latest_baselines(train_metrics: DataFrame) -> DataFrame:
    """Return each version's latest baseline and its n_baselines. Break ties by the greatest metrics string."""
    latest = F.max(struct("written_at", "metrics")).alias("latest")
    per_version = train_metrics.groupBy(*BASELINE_KEYS).agg(
        count("*").alias("n_baselines"), latest
    )
    return per_version.select(*BASELINE_KEYS, "n_baselines", "latest.*")


def with_baseline(evaluations: DataFrame, train_metrics: DataFrame) -> DataFrame:
    """Add each version's latest baseline as train_metrics (null if it has none), along with n_baselines."""
    joined = evaluations.join(
        latest_baselines(train_metrics), BASELINE_KEYS, "left"
    ).fillna(0, "n_baselines")
    return joined.select(
        *evaluations.columns, col("metrics").alias("train_metrics"), "n_baselines"
    )


def audit_baselines(log: DataFrame, train_metrics: DataFrame) -> DataFrame:
    """Report the baseline status (missing, ok or duplicate) of every version with predictions or training metrics."""
    prediction_counts = log.groupBy(*BASELINE_KEYS).agg(
        count("*").alias("n_predictions")
    )
    n_baselines = col("n_baselines")
    status = (
        when(n_baselines == 0, "missing")
        .when(n_baselines == 1, "ok")
        .otherwise("duplicate")
    )
    return (
        prediction_counts.join(latest_baselines(train_metrics), BASELINE_KEYS, "full")
        .fillna(0)
        .select(
            *BASELINE_KEYS,
            "n_predictions",
            n_baselines,
            status.alias("status"),
            "written_at",
            "metrics"
        )
    )


def unpivot_metrics(history: DataFrame, json_columns: Sequence[str]) -> DataFrame:
    """Unpivot each history row into four rows, one per `metric`, replacing each JSON column with that metric's value."""
    for name in json_columns:
        history = with_column_no_pushdown(history, name, parse_json_map(col(name)))
    per_metric = history.withColumn("metric", explode(lit(list(METRIC_NAMES))))
    return per_metric.withColumns(
        {name: parse_metric(col(name), col("metric")) for name in json_columns}
    )


def gate_history(train_metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """Apply each configured model's deployment gate to all of its training runs. A missing metric fails the gate."""
    value = parse_metric(col("entries"), col("target_metric"))
    threshold = col("target_metric_threshold")
    return with_column_no_pushdown(
        train_metrics.join(configs, "model_name"),
        "entries",
        parse_json_map(col("metrics")),
    ).select(
        "model_name",
        "model_version_id",
        "written_at",
        "target_metric",
        value.alias("metric_value"),
        threshold.alias("threshold"),
        coalesce(meets_threshold(value, threshold), lit(False)).alias("gate_passed"),
    )


def select_promotions(
    configs: DataFrame, versions: DataFrame, train_metrics: DataFrame
) -> DataFrame:
    """For each configured model, select the newest version whose latest baseline passes the deployment gate.

    If no version passes, the default version is unchanged.
    """
    value = json_value(parse_json_map(col("metrics"))[col("target_metric")], "double")
    passing = (
        versions.join(latest_baselines(train_metrics), BASELINE_KEYS)
        .join(configs, "model_name")
        .filter(meets_threshold(value, col("target_metric_threshold")))
        .groupBy("model_name")
        .agg(
            count("*").alias("n_passing"),
            max_by("model_version_id", struct("created_at", "resource_name")).alias(
                "newest_passing"
            ),
        )
    )
    old_version = col("default_version_id")
    new_version = coalesce("newest_passing", "default_version_id")
    return configs.join(passing, "model_name", "left").select(
        "model_name",
        old_version.alias("old_version_id"),
        coalesce("n_passing", lit(0)).alias("n_passing"),
        new_version.alias("new_version_id"),
        (~old_version.eqNullSafe(new_version)).alias("changed"),
    )


def metric_degradation(oos_history: DataFrame) -> DataFrame:
    """Compute the mean, maximum and latest drop from baseline to out-of-sample value per version and metric.

    Rows are deduplicated, and a run is skipped where either value is missing or undefined.
    """
    baseline = col("train_metrics")
    observed = col("oos_metrics")
    drops = (
        unpivot_metrics(oos_history.distinct(), ["train_metrics", "oos_metrics"])
        .filter((baseline != UNDEFINED) & (observed != UNDEFINED))
        .withColumn("drop", baseline - observed)
    )
    return drops.groupBy(*BASELINE_KEYS, "metric").agg(
        count("*").alias("n_runs"),
        avg("drop").alias("mean_drop"),
        F.max("drop").alias("max_drop"),
        F.max("written_at").alias("last_written_at"),
        F.max(struct("written_at", "drop"))["drop"].alias("last_drop"),
    )
