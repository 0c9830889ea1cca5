"""Tests for batch job side effects and failure recovery."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from scoreloom.errors import ConflictingLabelsError, SchemaError
from scoreloom.features import Features
from scoreloom.models import LinearModel, PythonModel
from scoreloom.operators.fitting import fit_logistic
from scoreloom.operators.frames import local_frame
from scoreloom.plans.batch_monitoring import BatchMonitor
from scoreloom.plans.batch_prediction import run_batch_prediction
from scoreloom.plans.drills import simulate_crash_before_commit
from scoreloom.plans.gating import gate_candidates, record_missing_baselines
from scoreloom.plans.log_updates import backfill_labels, import_log, merge_deliveries
from scoreloom.plans.oos_evaluation import run_oos_evaluation
from scoreloom.plans.training import TrainingSpec, run_training
from scoreloom.queries.shop import SCHEMAS
from scoreloom.schemas import TRAIN_METRICS
from scoreloom.settings import ModelSettings
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.sources.stores import Stores
from scoreloom.sources.tables import ChangeId
from tests.helpers import (
    assert_same_rows,
    make_deployment,
    make_prediction_log_df,
    collect_sorted_rows,
)

DAY, NEXT_DAY = date(2020, 1, 1), date(2020, 1, 2)
FEATURES = Features({"x": "bigint"})
# Predicts 1 if and only if x is positive.
MODEL = LinearModel(-5.0, {"x": 10.0})
# Predicts correctly when x is 1 and returns NaN otherwise.
PARTIAL_MODEL = PythonModel.of(
    lambda pdf: [1.0 if x == 1 else float("nan") for x in pdf["x"]], FEATURES
)
EVENTS = WindowedQuery(
    "SELECT * FROM events WHERE day BETWEEN '{min_date}' AND '{max_date}'",
    "who",
    "arrival",
)


@pytest.fixture
def stores(spark, tmp_path):
    return Stores(spark, str(tmp_path / "stores"))


def set_events(spark, *rows):
    """Register the `events` temp view from (entity, x, label) rows, given in arrival order and all dated DAY."""
    indexed_rows = [(i, DAY, *row) for i, row in enumerate(rows)]
    schema = "arrival int, day date, who string, x bigint, y_actual double"
    local_frame(spark, indexed_rows, schema).createOrReplaceTempView("events")


def test_interrupted_batch_commits_nothing_and_resumes_from_snapshot(
    spark, run, stores
):
    log = stores.predictions
    log.append(
        make_prediction_log_df(spark, {"y_pred": 0.5, "explanation": "older"}),
        ChangeId("import"),
    )
    deployments = [make_deployment(MODEL, enable_explanation=True)]
    set_events(spark, ("a", 1, None), ("a", 0, None), ("b", 0, None), (None, 1, None))
    with simulate_crash_before_commit(log.table):
        run_batch_prediction(run, log, deployments, FEATURES, EVENTS, DAY)
    assert log.read().count() == 1

    set_events(spark, ("changed since", 1, None))
    for _ in range(2):
        result = run_batch_prediction(run, log, deployments, FEATURES, EVENTS, DAY)
        assert collect_sorted_rows(
            result.rows.filter("explanation IS NOT NULL"), "entity_id", "y_pred"
        ) == [("a", 1.0), ("b", 0.0)]
        assert collect_sorted_rows(
            log.read().filter("run_id IS NULL"), "y_pred", "explanation"
        ) == [(0.5, "older")]
    assert result.counts == {
        "m": {
            "n_input": 4,
            "n_rejected": 1,
            "n_duplicates": 1,
            "n_logged": 2,
            "n_unscored": 0,
        }
    }


def test_failed_rerun_preserves_previous_predictions(spark, run, stores):
    log = stores.predictions
    log.append(
        make_prediction_log_df(
            spark, {"entity_id": "old"}, {"entity_id": "other", "model_name": "n"}
        ),
        ChangeId("import"),
    )
    set_events(spark, ("new", 1, None))
    with simulate_crash_before_commit(log.table):
        run_batch_prediction(
            run, log, [make_deployment(MODEL)], FEATURES, EVENTS, DAY, replace=True
        )
    assert collect_sorted_rows(log.read(), "entity_id") == [("old",), ("other",)]
    run_batch_prediction(
        run, log, [make_deployment(MODEL)], FEATURES, EVENTS, DAY, replace=True
    )
    assert collect_sorted_rows(log.read(), "entity_id") == [("new",), ("other",)]


def test_monitoring_failure_does_not_block_predictions(spark, run, stores):
    set_events(spark, ("a", 1, None))
    log = stores.predictions
    deployments = [make_deployment(MODEL, enable_drift_monitoring=True)]
    with pytest.raises(AnalysisException):
        run_batch_prediction(
            run, log, deployments, FEATURES, EVENTS, DAY, training=spark.range(1)
        )
    assert collect_sorted_rows(log.read(), "y_pred", "feature_skew") == [(1.0, None)]
    run_batch_prediction(
        run, log, deployments, FEATURES, EVENTS, DAY, training=spark.table("events")
    )
    assert [
        json.loads(skew_json)["x"]["distance"]
        for (skew_json,) in collect_sorted_rows(log.read(), "feature_skew")
    ] == [0.0]


def test_missing_feature_fails_before_snapshot(spark, run, stores):
    set_events(spark)
    with pytest.raises(SchemaError, match="age"):
        run_batch_prediction(
            run,
            stores.predictions,
            [make_deployment(MODEL)],
            Features({"age": "double"}),
            EVENTS,
            DAY,
        )
    assert not run.folder.exists("input_snapshot")


def test_resumed_evaluation_records_metrics_once_and_reports_issues(spark, run, stores):
    log_rows = [
        {},
        {"entity_id": "b", "y_pred": 2.0},
        {"entity_id": None},
        {"entity_id": "c", "model_version_id": "2"},
    ]
    stores.predictions.append(
        make_prediction_log_df(spark, *log_rows), ChangeId("import")
    )
    baselines = [
        ("id", "1", "m", datetime(2019, 1, day), f'{{"f1": 0.{day}}}') for day in (2, 1)
    ]
    stores.train_metrics.append(
        local_frame(spark, baselines, TRAIN_METRICS), ChangeId("import")
    )
    models = [ModelSettings("m"), ModelSettings("idle")]
    set_events(spark, ("a", 0, 1.0), ("a", 0, 0.0), (None, 0, 1.0))
    with simulate_crash_before_commit(stores.predictions.table):
        run_oos_evaluation(run, stores, models, EVENTS, NEXT_DAY)
    assert stores.oos_metrics.read().count() == 1
    assert collect_sorted_rows(stores.predictions.read(), "y_actual") == [(None,)] * 4
    assert run.folder.glob("staging*") == []

    set_events(spark)
    result = run_oos_evaluation(run, stores, models, EVENTS, NEXT_DAY)
    ((baseline, observed),) = collect_sorted_rows(
        stores.oos_metrics.read(), "train_metrics", "oos_metrics"
    )
    assert (baseline, json.loads(observed)["f1"]) == ('{"f1": 0.2}', 1.0)
    assert collect_sorted_rows(stores.predictions.read(), "entity_id", "y_actual") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
        (None, None),
    ]
    assert len(spark.read.parquet(run.path("pairs")).columns) == 5
    assert result.counts == {
        "n_pairs": {"m": 3},
        "n_unusable_labels": 1,
        "n_duplicate_truths": 1,
        "n_truths_without_id": 1,
        "n_predictions_without_id": 1,
        "n_backfilled": 3,
    }
    assert [error.split(":")[0] for error in result.errors] == ["idle", "m version 2"]
    assert any("2 training baselines" in warning for warning in result.warnings)
    assert run.folder.read_json("report.json")["errors"] == result.errors


@pytest.mark.parametrize("other_label", [0.0, None])
def test_backfill_rejects_conflicting_labels(spark, run, stores, other_label):
    with pytest.raises(ConflictingLabelsError):
        backfill_labels(
            run,
            stores.predictions,
            make_prediction_log_df(spark, {"y_actual": 1.0}, {"y_actual": other_label}),
        )
    assert run.folder.glob("staging*") == []


def test_backfill_writes_null_labels_and_rewrites_only_affected_partitions(
    spark, run, stores
):
    log = stores.predictions
    rows = [{}, {"entity_id": "b"}, {"at": datetime(2020, 1, 2)}]
    log.append(
        make_prediction_log_df(spark, *(row | {"y_actual": 1.0} for row in rows)),
        ChangeId("import"),
    )
    files_before = log.read([(NEXT_DAY, "m")]).inputFiles()
    assert backfill_labels(run, log, make_prediction_log_df(spark, {}, {})) == 1
    actual = collect_sorted_rows(log.read(), "entity_id", "execution_dt", "y_actual")
    assert_same_rows(actual, [("a", DAY, None), ("b", DAY, 1.0), ("a", NEXT_DAY, 1.0)])
    assert log.read([(NEXT_DAY, "m")]).inputFiles() == files_before


def test_merge_skips_disabled_models_and_reports_missing_files(spark, run, stores):
    log = stores.predictions
    log.append(
        make_prediction_log_df(spark, {}, {"model_name": "off"}), ChangeId("import")
    )
    files_before = log.read([(DAY, "off")]).inputFiles()
    models = [
        ModelSettings("m", enable_explanation=True, enable_drift_monitoring=True),
        ModelSettings("off"),
    ]
    explanations_df = local_frame(
        spark,
        [("a", "m", DAY, "why"), ("a", "off", DAY, "why")],
        SCHEMAS["explanations"],
    )
    empty_reports_df = local_frame(spark, [], SCHEMAS["anomaly_files"])
    result = merge_deliveries(
        run, log, models, DAY, explanations_df, "member_id", empty_reports_df
    )
    assert (result.counts, result.warnings) == (
        {"n_matched": 1},
        ["m: no skew report for 2020-01-01"],
    )
    assert log.read([(DAY, "off")]).inputFiles() == files_before


def test_import_validates_schema_and_reports_quarantine_reasons(spark, run, stores):
    raw_df = make_prediction_log_df(
        spark, {}, {"entity_id": None}, {"y_pred": None}, {"y_pred": float("nan")}
    )
    with pytest.raises(SchemaError, match="model_id"):
        import_log(run, stores.predictions, raw_df.drop("model_id"))
    assert import_log(run, stores.predictions, raw_df).counts == {
        "quarantined": {"null_entity_id": 1, "no_label": 2}
    }


def test_gating_records_all_versions_and_deploys_only_passing_candidates(
    run, stores, tmp_path
):
    (tmp_path / "held").mkdir()
    # The malformed last line is synthetic test data.
    (tmp_path / "held" / "test_1").write_text(
        '{"X": [1], "y": 1}\n{"X": [0], "y": 1}\nbroken\n'
    )
    criteria = {
        "passes": ("recall", 0.5),
        "fails": ("recall", 0.51),
        "unknown": ("auc", 0.0),
    }
    candidates = [
        make_deployment(
            MODEL, name, target_metric=metric, target_metric_threshold=threshold
        )
        for name, (metric, threshold) in criteria.items()
    ]
    stores.registry.configure(
        [ModelSettings(name, "0") for name in criteria], ChangeId("configure")
    )
    result = gate_candidates(run, stores, candidates, FEATURES, str(tmp_path / "held"))
    default_versions = {
        model.model_name: model.default_version_id
        for model in stores.registry.settings()
    }
    assert default_versions == {"passes": "1", "fails": "0", "unknown": "0"}
    assert [
        json.loads(metrics_json)["f1"]
        for (metrics_json,) in collect_sorted_rows(
            stores.train_metrics.read(), "metrics"
        )
    ] == [0.6667] * 3
    assert (result.counts["n_malformed_lines"], result.errors) == (
        1,
        ["unknown: unknown metrics ['auc']"],
    )


def test_model_with_unscored_test_rows_is_not_evaluated_or_deployed(
    spark, run, stores, tmp_path
):
    (tmp_path / "held").mkdir()
    (tmp_path / "held" / "test_1").write_text(
        '{"X": [1], "y": 1}\n' + '{"X": [0], "y": 1}\n' * 2
    )
    candidate = make_deployment(
        PARTIAL_MODEL, target_metric="accuracy", target_metric_threshold=0.1
    )
    result = gate_candidates(run, stores, [candidate], FEATURES, str(tmp_path / "held"))
    assert collect_sorted_rows(
        result.rows, "status", "n_test", "accuracy", "deploy"
    ) == [("unscored", 3, None, False)]
    assert result.errors == ["m: gave 2 of 3 test lines no score, so it was not gated"]

    examples_df = local_frame(spark, [(1, 1), (0, 1)], "x bigint, y int")
    baseline_result = record_missing_baselines(
        run.child("later"), stores.train_metrics, [candidate.version], examples_df, DAY
    )
    assert (
        baseline_result.errors == ["m version 1: gave 1 test lines no score"]
        and stores.train_metrics.read().isEmpty()
    )


def test_batch_warns_about_unscored_entities(spark, run, stores):
    set_events(spark, ("a", 1, None), ("b", 0, None))
    result = run_batch_prediction(
        run, stores.predictions, [make_deployment(PARTIAL_MODEL)], FEATURES, EVENTS, DAY
    )
    assert (
        result.counts["m"]["n_unscored"] == 1
        and "1 entities without a label" in result.warnings[0]
    )


def test_training_reports_convergence_warning(spark, run, stores):
    set_events(spark, *((str(i), i % 3, float(i % 3 > 0)) for i in range(30)))
    spec = TrainingSpec(
        "SELECT * FROM events",
        "hasty_export",
        "y_actual",
        trainer=partial(fit_logistic, max_passes=1),
    )
    run_training(run, stores, ModelSettings("m", target_metric="f1"), spec, FEATURES)
    assert run.folder.read_json("report.json")["warnings"] == [
        "m: the logistic fit did not converge in 1 passes"
    ]


def test_record_missing_baselines_is_idempotent(spark, run, stores):
    examples_df = local_frame(spark, [], "x bigint, y int")
    versions = [make_deployment(MODEL).version]
    for run_name in ("first", "second"):
        record_missing_baselines(
            run.child(run_name),
            stores.train_metrics,
            versions,
            examples_df,
            datetime(2020, 1, 1),
        )
    ((metrics_json,),) = collect_sorted_rows(stores.train_metrics.read(), "metrics")
    assert json.loads(metrics_json) == {
        "accuracy": -1,
        "precision": 0,
        "recall": 0,
        "f1": 0,
    }


def test_restarted_training_job_trains_and_registers_once(spark, run, stores):
    train_row_counts = []

    def trainer(examples, features, target):
        train_row_counts.append(examples.count())
        return MODEL

    set_events(spark, *((str(i), i % 2, float(i % 2)) for i in range(100)))
    spec = TrainingSpec(
        "SELECT * FROM events", "events_export", "y_actual", "csv", trainer
    )
    model = ModelSettings("m", target_metric="f1", target_metric_threshold=1.0)
    stores.registry.configure([model], ChangeId("configure"))
    with simulate_crash_before_commit(stores.train_metrics):
        run_training(run, stores, model, spec, FEATURES)
    assert stores.registry.settings()[0].default_version_id is None

    (row,) = run_training(run, stores, model, spec, FEATURES).rows.collect()
    assert train_row_counts == [row.n_train] and row.n_train + row.n_test == 100
    assert len(stores.registry.versions()) == stores.train_metrics.read().count() == 1
    assert stores.registry.settings()[0].default_version_id == "1"


def test_batch_monitor_writes_statistics_and_alerts_for_feature_columns_only(
    spark, run
):
    set_events(spark, ("a", 9, None))
    training_df = local_frame(spark, [("b", 0, 1.0)], "who string, x bigint, y double")
    BatchMonitor(
        run,
        [ModelSettings("m", default_skew_threshold=0.5)],
        FEATURES,
        EVENTS,
        training_df,
        DAY,
    ).skew()
    assert collect_sorted_rows(spark.read.parquet(run.path("training_statistics"))) == [
        ("x", "0", 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(run.path("batch_statistics"))) == [
        ("m", "x", "9", 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(run.path("skew_alerts"))) == [
        ("m", "x", 1.0, 0.5, True)
    ]
