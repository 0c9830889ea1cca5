"""Streaming jobs must produce exact results despite out-of-order batches and a crash between commits."""

import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.models import LinearModel
from scoreloom.operators.frames import local_frame
from scoreloom.operators.requests import instance_counts, window_traffic
from scoreloom.queries import streams_sql
from scoreloom.queries.shop import (
    ENTITY,
    FEATURES,
    SCHEMAS,
    Shop,
    to_ground_truth,
    select_log_columns,
)
from scoreloom.settings import ModelSettings
from scoreloom.sources.prediction_log import PredictionLog
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.checks import DriftCheck, SkewCheck, training_baseline
from scoreloom.streaming.closed_windows import ClosedWindowMonitor
from scoreloom.streaming.jobs import read_stream
from scoreloom.streaming.monitor import EndpointMonitor
from scoreloom.streaming.online_metrics import (
    OnlineMetrics,
    union_requests_and_outcomes,
)
from scoreloom.streaming.predictions import LabelStream, ScoringStream
from scoreloom.streaming.traffic import LateRequests, RequestSampler
from tests.helpers import (
    assert_matches_sql,
    make_deployment,
    make_prediction_log_df,
    collect_sorted_rows,
)

REQUESTS = "endpoint_requests"
N_DELIVERIES = 2


@contextmanager
def track_rewritten_partitions(table):
    """Yield a list that is populated on exit with the partitions rewritten inside the block."""
    before, partitions = table.folders(), []
    yield partitions
    partitions += sorted(
        {before[folder] for folder in before.keys() - table.folders().keys()}
    )


@pytest.fixture
def shop(spark, odd_dir):
    return Shop(spark, odd_dir)


@pytest.fixture
def feed(spark, shop, tmp_path):
    """Run a job over shuffled input batches. The last batch crashes once, just before `failing_table` commits."""

    def crash(_):
        raise RuntimeError("simulated crash")

    def stage_batch(name, batch_index):
        arrow_table = pq.read_table(shop.path(name))
        indices = random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(indices[batch_index::N_DELIVERIES]),
            tmp_path / name / f"{batch_index}.parquet",
        )
        stream = read_stream(spark, str(tmp_path / name), SCHEMAS[name])
        return to_ground_truth(stream) if name == "outcomes" else stream

    def run_batches(job, failing_table, *table_names, combine=lambda stream: stream):
        for batch_index in range(N_DELIVERIES):
            stream = combine(*(stage_batch(name, batch_index) for name in table_names))
            if batch_index == N_DELIVERIES - 1:
                failing_table.before_commit = crash
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    job.catch_up(stream)
                failing_table.before_commit = None
            job.catch_up(stream)

    return run_batches


@pytest.fixture
def matches(odd_db):
    return lambda df, sql: assert_matches_sql(
        df.select(*odd_db.sql(sql).columns), odd_db, sql
    )


def test_statistics_drift_and_alerts_are_updated_across_batches(
    run, shop, feed, matches
):
    names = [
        name
        for (name,) in collect_sorted_rows(
            shop.table(REQUESTS).select("model_name").distinct()
        )
    ]
    settings_by_name = {
        model.model_name: replace(model, monitor_interval_hrs=24)
        for model in shop.models
    }
    models = [settings_by_name.get(name, ModelSettings(name)) for name in names]
    check = DriftCheck(models, FEATURES)
    monitor = EndpointMonitor(run, FEATURES, models, [check])
    feed(monitor, monitor.seen, REQUESTS)
    matches(
        instance_counts(monitor.statistics.read()),
        streams_sql.STREAM_SERVING_WINDOW_STATS,
    )
    matches(monitor.results(check), streams_sql.STREAM_DRIFT_MONITOR)
    matches(
        monitor.alerts(check),
        f"SELECT * FROM ({streams_sql.STREAM_DRIFT_MONITOR}) WHERE anomaly",
    )


def test_skew_per_model_window_is_correct_after_replay(run, shop, feed, matches):
    check = SkewCheck(
        shop.models,
        FEATURES,
        training_baseline(run, shop.table("training_rows"), FEATURES),
    )
    monitor = EndpointMonitor(run, FEATURES, shop.models, [check])
    feed(monitor, monitor.statistics, REQUESTS)
    matches(monitor.results(check), streams_sql.ENDPOINT_MONITORING_JOB)


def test_late_requests_are_counted_and_quarantined_exactly_once(run, feed, matches):
    job = LateRequests(run, SCHEMAS[REQUESTS])
    feed(job, job.counts, REQUESTS)
    matches(job.counts.read(), streams_sql.STREAM_LATE_REQUESTS)
    is_late = "received_at >= logging_time::DATE + INTERVAL 25 HOUR"
    matches(
        job.late.read(),
        f"SELECT DISTINCT request_id, endpoint FROM endpoint_requests WHERE {is_late}",
    )


def test_sampled_requests_are_deduplicated(run, shop, feed, matches):
    job = RequestSampler(
        run,
        SCHEMAS[REQUESTS],
        {model.model_name: model.sample_rate for model in shop.models},
    )
    feed(job, job.kept, REQUESTS)
    matches(
        job.kept.read(),
        f"SELECT request_id, sample_rate FROM ({streams_sql.STREAM_REQUEST_SAMPLE})",
    )


def test_running_monitor_uses_per_model_sample_rates(run, shop, matches):
    monitor = EndpointMonitor(run, FEATURES, shop.models, sample_rate=None)
    query = monitor.start(shop.stream(REQUESTS), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    traffic_df = window_traffic(monitor.statistics.read()).selectExpr(
        "sum(n_requests) AS n"
    )
    sampled_sql = (
        f"({streams_sql.STREAM_REQUEST_SAMPLE}) JOIN model_configs USING (model_name)"
    )
    matches(traffic_df, f"SELECT count(*) AS n FROM {sampled_sql}")


def test_late_arriving_earlier_visit_replaces_prediction(run, shop, feed, matches):
    log = shop.stores(run).predictions
    job = ScoringStream(
        run, log, shop.main_deployments[0], ENTITY, "visit_id", "visit_time"
    )
    feed(job, job.rejections, "visits")
    matches(log.read(), streams_sql.STREAM_SCORING_TO_LOG)
    rejected_count_df = job.rejections.read().selectExpr("sum(n_rejected) AS n")
    matches(
        rejected_count_df,
        "SELECT count(*) AS n FROM visits WHERE member_id IS NULL OR visit_time IS NULL",
    )


def test_late_arriving_earlier_outcome_replaces_label(run, shop, feed, matches):
    log = shop.stores(run, "prediction_log").predictions
    job = LabelStream(run, log)
    feed(job, job.applied, "outcomes")
    matches(select_log_columns(log.read()), streams_sql.STREAM_LABEL_BACKFILL)


def test_label_backfill_prunes_expired_partitions_and_rewrites_only_matched_partition(
    spark, run, tmp_path
):
    log = PredictionLog(spark, str(tmp_path / "log"))
    evening = datetime(2020, 1, 1, 23)
    rows = (
        {"at": evening},
        {"at": evening, "model_name": "n", "entity_id": "b"},
        {"at": datetime(2019, 1, 1)},
    )
    log.append(make_prediction_log_df(spark, *rows), ChangeId("import"))
    schema = "entity_id string, outcome_id bigint, outcome_time timestamp_ntz, y_actual double"
    outcome_df = local_frame(
        spark, [("a", 1, evening + timedelta(days=1), 1.0)], schema
    )
    with track_rewritten_partitions(log.table) as partitions:
        LabelStream(run, log).process(outcome_df, ChangeId("batch"))
    assert partitions == [("2020-01-01", "m")]
    assert collect_sorted_rows(log.read(), "y_actual") == [(1.0,), (None,), (None,)]

    for expired_file in tmp_path.glob("log/data/*/execution_dt=2019-01-01/*/*.parquet"):
        expired_file.write_text("corrupted by the test, so that reading it would fail")
    LabelStream(run, log).process(outcome_df, ChangeId("batch", 1))


def test_late_visit_rewrites_partition_only_when_replacing_prediction(
    spark, run, tmp_path
):
    log = PredictionLog(spark, str(tmp_path / "log"))
    noon = datetime(2020, 1, 1, 12)
    job = ScoringStream(
        run, log, make_deployment(LinearModel(0.0, {"x": 1.0})), "who", "arrival", "at"
    )
    batches = [
        [("a", 5, noon), ("a", 6, datetime(2020, 1, 2))],
        [("a", 7, noon), ("b", 8, noon)],
        [("a", 4, noon)],
    ]
    for batch_id, expected in enumerate([[], [], [("2020-01-01", "m")]]):
        visits_df = local_frame(
            spark, batches[batch_id], "who string, arrival int, at timestamp_ntz"
        )
        with track_rewritten_partitions(log.table) as partitions:
            job.process(
                job.prepare(visits_df.selectExpr("*", "1.0D AS x")),
                ChangeId("batch", batch_id),
            )
        assert partitions == expected
    assert collect_sorted_rows(log.read(), "entity_id", "input_id") == [
        ("a", 4),
        ("a", 6),
        ("b", 8),
    ]


def test_late_outcome_rewrites_only_affected_metric_partitions(spark, run):
    job = OnlineMetrics(run, ENTITY)
    days = [datetime(2020, 1, day, 12) for day in (1, 2)]
    request_rows = [
        (n, ts, ts, None, "m", None, [{"member_id": "a"}], [0.9])
        for n, ts in enumerate(days)
    ]
    batches = [
        (request_rows, []),
        ([], [(1, "a", None, datetime(2020, 1, 2, 11), days[1], 1.0)]),
    ]
    for batch_id, (requests, outcomes) in enumerate(batches):
        truth_df = to_ground_truth(spark.createDataFrame(outcomes, SCHEMAS["outcomes"]))
        batch_df = union_requests_and_outcomes(
            spark.createDataFrame(requests, SCHEMAS[REQUESTS]), truth_df
        )
        with track_rewritten_partitions(job.metrics) as partitions:
            job.process(job.prepare(batch_df), ChangeId("batch", batch_id))
    assert partitions == [("2020-01-01",)]
    assert collect_sorted_rows(job.metrics.read(), "window_date", "tp", "fp") == [
        (days[0].date(), 1, 0),
        (days[1].date(), 0, 1),
    ]


def test_online_metrics_include_late_rows_from_both_streams(run, feed, matches):
    job = OnlineMetrics(run, ENTITY)
    feed(job, job.positives, REQUESTS, "outcomes", combine=union_requests_and_outcomes)
    matches(job.metrics.read(), streams_sql.STREAM_ONLINE_METRICS)


@pytest.fixture
def send(spark, tmp_path):
    """Append single-instance requests, given as (id, timestamp, OS), and run a job on the available input."""

    def send_requests(job, *requests):
        rows = [
            (request_id, ts, ts, None, "m", None, [{"os": os_name}], None)
            for request_id, ts, os_name in requests
        ]
        spark.createDataFrame(rows, SCHEMAS[REQUESTS]).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        job.catch_up(read_stream(spark, str(tmp_path / "inbox"), SCHEMAS[REQUESTS]))

    return send_requests


def test_late_request_updates_next_window_drift_and_retracts_alert(run, send):
    models = [
        ModelSettings("m", monitor_interval_hrs=168, drift_thresholds={"os": 0.6})
    ]
    check = DriftCheck(models, FEATURES)
    monitor = EndpointMonitor(run, FEATURES, models, [check])
    send(monitor, (1, datetime(2020, 1, 3), "old"), (2, datetime(2020, 1, 10), "new"))
    assert collect_sorted_rows(monitor.alerts(check), "window_start", "distance") == [
        (datetime(2020, 1, 9), 1.0)
    ]
    send(monitor, (3, datetime(2020, 1, 4), "new"), (1, datetime(2020, 1, 3), "old"))
    assert collect_sorted_rows(monitor.results(check), "distance") == [(0.5,)]
    assert monitor.alerts(check).isEmpty()
    with pytest.raises(ConfigError, match="another interval"):
        send(EndpointMonitor(run, FEATURES, [ModelSettings("m")]))


def test_closed_window_results_match_with_one_shuffled_file_per_batch(
    spark, run, shop, matches, tmp_path
):
    thresholds = {
        model.model_name: model.online_skew_thresholds(FEATURES)
        for model in shop.models
    }
    baseline = training_baseline(run, shop.table("training_rows"), FEATURES)
    monitor = ClosedWindowMonitor(
        run, FEATURES, baseline, thresholds, timedelta(hours=1)
    )
    shop.table(REQUESTS).repartition(3).write.parquet(str(tmp_path / "inbox"))
    monitor.catch_up(
        read_stream(spark, str(tmp_path / "inbox"), SCHEMAS[REQUESTS], max_bytes=1)
    )
    assert monitor.seen.has(run.change("batch", 2))
    matches(monitor.results.read(), streams_sql.STREAM_CLOSED_WINDOW_SKEW)


def test_daily_window_is_evaluated_when_grace_period_ends_in_event_time(
    spark, run, send
):
    monitored_features = Features({"os": "string"})
    baseline = training_baseline(
        run, local_frame(spark, [("a",)], "os string"), monitored_features
    )
    monitor = ClosedWindowMonitor(
        run, monitored_features, baseline, {"m": {"os": 0.1}}, timedelta(hours=1)
    )
    noon = datetime(2020, 1, 1, 12)
    send(
        monitor,
        (1, noon, "a"),
        (2, noon, "b"),
        (2, noon, "b"),
        (3, datetime(2020, 1, 2, 0, 59), "a"),
    )
    assert monitor.results.read().isEmpty()
    send(monitor, (4, datetime(2020, 1, 2, 1), "b"))
    assert collect_sorted_rows(monitor.results.read(), "window_start", "distance") == [
        (datetime(2020, 1, 1), 0.5)
    ]
