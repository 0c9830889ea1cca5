"""Streaming queries. Each reads a table as a stream, processes all available data and returns the persisted state."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from scoreloom.errors import ModelError
from scoreloom.features import Features
from scoreloom.functions.metrics import METRIC_NAMES
from scoreloom.functions.times import EPOCH, epoch_micros, timestamp_literal
from scoreloom.models import Deployment, ModelVersion
from scoreloom.operators.distributions import value_counts
from scoreloom.operators.frames import distinct_values, local_frame
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.requests import instance_count, instance_counts, window_traffic
from scoreloom.operators.shapley import DEFAULT_PATHS
from scoreloom.operators.skew import compute_baseline_skew
from scoreloom.queries.shop import (
    ENTITY,
    FEATURES,
    SCHEMAS,
    Shop,
    to_ground_truth,
    select_log_columns,
)
from scoreloom.settings import ModelSettings
from scoreloom.sources.baselines import (
    VERSION_KEY,
    VersionKey,
    json_checksum,
    cross_join_versions,
)
from scoreloom.sources.model_files import import_model, load_model
from scoreloom.sources.runs import JobResult, Run
from scoreloom.streaming.checks import (
    AttributionCheck,
    Check,
    DriftCheck,
    SkewCheck,
    training_baseline,
)
from scoreloom.streaming.closed_windows import ClosedWindowMonitor
from scoreloom.streaming.explained import ExplainedAttributionMonitor
from scoreloom.streaming.jobs import DAY_COLUMN, read_stream
from scoreloom.streaming.monitor import EndpointMonitor
from scoreloom.streaming.online_metrics import (
    OnlineMetrics,
    union_requests_and_outcomes,
)
from scoreloom.streaming.predictions import LabelStream, ScoringStream
from scoreloom.streaming.traffic import LateRequests, RequestSampler
from scoreloom.streaming.versions import VersionMonitor
from scoreloom.windows import DateWindow

# Each model version is trained on visits from this many days before its creation.
TRAINING_DAYS = 7

_REQUESTS = "endpoint_requests"
_VERDICT = ("distance", "threshold", "anomaly")


def endpoint_monitoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training-serving skew per model and monitoring interval."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    check = SkewCheck(
        shop.models,
        FEATURES,
        training_baseline(run, shop.table("training_rows"), FEATURES),
    )
    return _run_monitor(shop, run, shop.models, check).select(
        "model_name", "window_start", "feature", *_VERDICT
    )


def endpoint_monitoring_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily traffic counts and `os` skew, restarting the monitor halfway through the request log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    features = Features({"os": "string"})
    requests = shop.table(_REQUESTS)
    input_dir = run.path("inbox")
    arrival_micros = epoch_micros(col("received_at"))
    median_arrival = requests.agg(percentile_approx(arrival_micros, 0.5, 100)).first()[
        0
    ]

    for batch in (
        requests.filter(arrival_micros < median_arrival),
        requests.filter(arrival_micros >= median_arrival),
    ):
        batch.write.mode("append").parquet(input_dir)
        monitor = EndpointMonitor(run, features)
        monitor.catch_up(read_stream(spark, input_dir, SCHEMAS[_REQUESTS]))

    keys = ["model_name", DAY_COLUMN]
    statistics = monitor.statistics.read()
    baseline = training_baseline(run, shop.table("training_rows"), features)
    skew = compute_baseline_skew(baseline, statistics, features, keys).select(
        *keys, col("distance").alias("os_distance")
    )
    return (
        window_traffic(statistics)
        .select(*keys, "n_requests", "n_instances")
        .join(skew, keys, "left")
    )


def redeployment_monitoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily skew between each model version's traffic and its own training data.

    The monitor processes requests received before the latest version was created, stops for that version's
    deployment, then resumes with the remaining requests.
    """
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    baselines = shop.stores(run).feature_baselines
    requests = shop.table(_REQUESTS)
    input_dir = run.path("inbox")
    versions = [
        version
        for version in shop.versions
        if version.model_name in {model.model_name for model in shop.models}
    ]
    deployed_at = max((version.created_at for version in versions), default=EPOCH)
    previous_versions = [
        version for version in versions if version.created_at < deployed_at
    ]
    before_deployment = col("received_at") < timestamp_literal(deployed_at)

    for deployed_versions, arrival_filter in [
        (previous_versions, before_deployment),
        (versions, ~before_deployment),
    ]:
        baselines.ensure(
            [version.key for version in deployed_versions],
            FEATURES,
            partial(_training_counts, shop, run),
        )
        requests.filter(arrival_filter).write.mode("append").parquet(input_dir)
        monitor = VersionMonitor(
            run, FEATURES, shop.models, deployed_versions, baselines
        )
        monitor.catch_up(read_stream(spark, input_dir, SCHEMAS[_REQUESTS]))

    results = monitor.results.read().select(
        *VERSION_KEY, DAY_COLUMN, "feature", "n_training", "n_serving", *_VERDICT
    )
    return run.finish(
        JobResult(results, {"n_unregistered": monitor.n_unregistered()})
    ).rows


def stream_serving_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute value counts for every model feature in online traffic, per model and day."""
    monitor = EndpointMonitor(Run.scratch(spark, "monitor"), FEATURES)
    monitor.catch_up(Shop(spark, sf_dir).stream(_REQUESTS))
    return instance_counts(monitor.statistics.read())


def stream_drift_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-over-day drift in each model's online traffic and flag anomalies."""
    shop = Shop(spark, sf_dir)
    models = _with_daily_interval(
        [model for model in shop.models if model.drift_thresholds]
    )
    results = _run_monitor(
        shop, Run.scratch(spark, "monitor"), models, DriftCheck(models, FEATURES)
    )
    return results.select("model_name", DAY_COLUMN, "feature", *_VERDICT)


def stream_attribution_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily training-serving attribution skew from each feature's share of the deployed version's margin."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    deployments = [
        deployment
        for deployment in shop.deployments
        if deployment.settings.attrib_skew_thresholds
    ]
    check = AttributionCheck(
        deployments,
        FEATURES,
        training_baseline(run, shop.table("training_rows"), FEATURES),
    )
    results = _run_monitor(
        shop,
        run,
        _with_daily_interval([deployment.settings for deployment in deployments]),
        check,
    )
    return results.select(
        "model_name",
        DAY_COLUMN,
        "feature",
        "training_share",
        "serving_share",
        *_VERDICT,
    )


def stream_custom_attribution_skew(
    spark: SparkSession, sf_dir: str, paths: int = DEFAULT_PATHS
) -> DataFrame:
    """Compute daily training-serving attribution skew from each feature's share of a custom model's score."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    model_dirs = shop.write_model_files(run)
    deployments = []
    errors = []
    for model in _with_daily_interval(shop.models):
        name = model.model_name
        try:
            imported_dir = run.files(
                f"model_{json_checksum(name)}",
                partial(import_model, spark, model_dirs[name], FEATURES),
            )
        except ModelError as error:
            errors.append(f"{name}: no usable model, as {error}")
        else:
            unregistered_version = ModelVersion(
                name,
                "",
                "own",
                "",
                EPOCH,
                partial(load_model, spark, imported_dir, FEATURES),
            )
            deployments.append(Deployment(model, unregistered_version))
    monitor = ExplainedAttributionMonitor(
        run, FEATURES, deployments, shop.table("training_rows"), paths
    )
    monitor.catch_up(shop.stream(_REQUESTS))
    share_columns = "n_instances", "training_share", "serving_share"
    results = monitor.results.read().select(
        "model_name", DAY_COLUMN, "feature", *share_columns, *_VERDICT
    )
    return run.finish(JobResult(results, monitor.n_unexplained(), errors)).rows


def stream_closed_window_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily skew over requests received by 01:00 the next day, and count late arrivals."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "monitor")
    thresholds = {
        model.model_name: model.online_skew_thresholds(FEATURES)
        for model in shop.models
    }
    baseline = training_baseline(run, shop.table("training_rows"), FEATURES)
    monitor = ClosedWindowMonitor(
        run, FEATURES, baseline, thresholds, grace=timedelta(hours=1)
    )
    monitor.catch_up(shop.stream(_REQUESTS))
    return monitor.results.read().drop(DAY_COLUMN)


def stream_late_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time and late requests per model and day, using a cutoff of 01:00 the next day."""
    job = LateRequests(Run.scratch(spark, "lateness"), SCHEMAS[_REQUESTS])
    job.catch_up(Shop(spark, sf_dir).stream(_REQUESTS))
    return job.counts.read().select(
        "model_name", DAY_COLUMN, "n_on_time", "n_late", "n_late_instances"
    )


def stream_request_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample each model's request log at its configured rate."""
    shop = Shop(spark, sf_dir)
    sample_rates = {model.model_name: model.sample_rate for model in shop.models}
    job = RequestSampler(Run.scratch(spark, "sample"), SCHEMAS[_REQUESTS], sample_rates)
    job.catch_up(shop.stream(_REQUESTS))
    n_instances = instance_count().alias("n_instances")
    return job.kept.read().select(
        "request_id", "model_name", "logging_time", n_instances, "sample_rate"
    )


def stream_scoring_to_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the visit stream with the main model, writing one prediction per member and day to a new log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "scoring")
    log = shop.stores(run).predictions
    for deployment in shop.main_deployments:
        ScoringStream(run, log, deployment, ENTITY, "visit_id", "visit_time").catch_up(
            shop.stream("visits")
        )
    return select_log_columns(log.read()).drop(
        "y_actual", "explanation", "feature_skew"
    )


def stream_label_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill labels from the outcome stream onto predictions valid at the outcome time, and return the full log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "labels")
    log = shop.stores(run, "prediction_log").predictions
    LabelStream(run, log).catch_up(to_ground_truth(shop.stream("outcomes")))
    return select_log_columns(log.read())


def stream_online_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily metrics for online predictions, treating a purchase within 24 hours as a positive label."""
    shop = Shop(spark, sf_dir)
    job = OnlineMetrics(Run.scratch(spark, "quality"), ENTITY)
    job.catch_up(
        union_requests_and_outcomes(
            shop.stream(_REQUESTS), to_ground_truth(shop.stream("outcomes"))
        )
    )
    return job.metrics.read().select("model_name", DAY_COLUMN, "n_pairs", *METRIC_NAMES)


def _run_monitor(
    shop: Shop, run: Run, models: Sequence[ModelSettings], check: Check
) -> DataFrame:
    monitor = EndpointMonitor(run, FEATURES, models, [check])
    monitor.catch_up(shop.stream(_REQUESTS))
    return monitor.results(check)


def _training_counts(shop: Shop, run: Run, keys: list[VersionKey]) -> DataFrame:
    """Compute value counts over each version's training visits, falling back to `training_rows` if it has none."""
    periods = [
        (
            *version.key,
            day,
            version.created_at - timedelta(days=TRAINING_DAYS),
            version.created_at,
        )
        for version in shop.versions
        if version.key in keys
        for day in DateWindow.ending(version.created_at.date(), TRAINING_DAYS).days()
    ]
    schema = "model_name string, model_version_id string, day date, start timestamp_ntz, end timestamp_ntz"
    training_dates = broadcast_if_small(local_frame(run.spark, periods, schema))
    visit_time = col("visit_time")
    visits = (
        shop.table("visits")
        .withColumn("day", visit_time.cast("date"))
        .join(training_dates, "day")
    )
    training_visits = visits.filter(
        (visit_time >= col("start")) & (visit_time < col("end"))
    )
    counts = run.table(
        f"visit_counts_{json_checksum(keys)}",
        lambda: value_counts(training_visits, FEATURES, VERSION_KEY),
    )
    missing_keys = set(keys).difference(distinct_values(counts, *VERSION_KEY))
    return counts.unionByName(
        cross_join_versions(
            value_counts(shop.table("training_rows"), FEATURES), missing_keys
        )
    )


def _with_daily_interval(models: Sequence[ModelSettings]) -> list[ModelSettings]:
    return [replace(model, monitor_interval_hrs=24) for model in models]
