"""End-to-end CLI tests that run every task on a project unrelated to the shop dataset."""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle

from scoreloom import cli
from scoreloom.config import TASK_REQUIREMENTS, parse_config
from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.operators.frames import local_frame
from scoreloom.schemas import request_log_schema
from scoreloom.sources.stores import Stores
from scoreloom.tasks import run_task
from tests.helpers import collect_sorted_rows

FEATURES = {"plan": "string", "calls": "double"}


def train_by_calls(examples, features, target):
    """Example user-defined trainer: fit a threshold on `calls` and return the model as a plain function."""
    threshold = examples.filter(f"{target} = 1").agg({"calls": "min"}).first()[0]
    return lambda rows: (rows["calls"] >= threshold).astype(float)


@pytest.fixture
def config(tmp_path):
    date_filter = "WHERE day BETWEEN '{min_date}' AND '{max_date}'"
    column_roles = {"entity_column": "customer", "order_column": "row_no"}
    return {
        "store_folder": str(tmp_path / "stores"),
        "runs_folder": str(tmp_path / "runs"),
        "views": {"accounts": str(tmp_path / "accounts")},
        "features": FEATURES,
        "destination_table": "churn_scores",
        "explanation_baseline": {"calls": 0},
        "training": {
            "sql": "SELECT * FROM accounts",
            "table": "churn_training",
            "target_column": "churned",
            "trainer": f"{__name__}:train_by_calls",
        },
        "scoring_input": {
            "sql": f"SELECT * FROM accounts {date_filter}",
            **column_roles,
        },
        "ground_truth": {
            "sql": f"SELECT *, churned AS y_actual FROM accounts {date_filter}",
            **column_roles,
        },
        "request_log": {
            "folder": str(tmp_path / "requests"),
            "entity_column": "customer",
        },
        "models": [
            {
                "model_name": "churn",
                "eval_metrics": ["f1"],
                "target_metric": "f1",
                "target_metric_threshold": 0.9,
                "window_len_day": 1,
                "schedule_frequency_day": 1,
                "prediction_window_sec": 86_400,
                "prediction_type": "batch",
                "enable_explanation": True,
                "default_skew_threshold": 0.1,
                "attrib_skew_thresholds": {"calls": 0.1},
            }
        ],
    }


def test_model_lifecycle_end_to_end(spark, tmp_path, config, capsys, monkeypatch):
    rng = random.Random(8)
    accounts = [
        (n, n, date(2020, 1, 1), rng.choice("ab"), float(n % 5), int(n % 5 > 2))
        for n in range(200)
    ]
    schema = (
        "row_no int, customer int, day date, plan string, calls double, churned int"
    )
    local_frame(spark, accounts, schema).write.parquet(config["views"]["accounts"])
    request = (
        1,
        datetime(2020, 1, 1),
        datetime(2020, 1, 1),
        None,
        "churn",
        "1",
        [("7", "unseen", 1.0)],
        [0.0],
    )
    requests_df = spark.createDataFrame(
        [request], request_log_schema("customer", Features(FEATURES))
    )
    requests_df.write.parquet(config["request_log"]["folder"])
    (tmp_path / "config.json").write_text(json.dumps(config))
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(task_type, base_date="2020-01-01", *options):
        exit_code = cli.main(
            [
                str(tmp_path / "config.json"),
                task_type,
                "--base-date",
                base_date,
                *options,
            ]
        )
        stdout, stderr = capsys.readouterr()
        return exit_code, (
            json.loads(stdout) if stdout else stderr.split("error: ")[-1].strip()
        )

    assert run_cli("batch_prediction", "2020-01-01", "--run-id", "nightly") == (
        2,
        "churn: not started, no_model",
    )
    assert run_cli("training")[1]["counts"]["churn"]["n_deployed"] == 1
    for _ in range(2):
        assert run_cli("batch_prediction", "2020-01-01", "--run-id", "nightly")[0] == 0
    assert (
        "choose another run id"
        in run_cli("batch_prediction", "2020-01-02", "--run-id", "nightly")[1]
    )
    assert run_cli("batch_prediction", "2020-01-01", "--replace")[0] == 0
    assert run_cli("oos_evaluation", "2020-01-02")[1]["counts"]["n_backfilled"] == 200
    assert run_cli("batch_monitoring")[1]["counts"] == {"n_anomalies": 0}
    all_explained = {"n_unexplained_training": 0, "n_unexplained_serving": 0}
    assert run_cli("endpoint_monitoring")[1]["counts"] == {
        "n_anomalies": 2,
        **all_explained,
    }

    assert (
        spark.table("churn_scores")
        .filter("score = churned AND model_name = 'churn'")
        .count()
        == 200
    )
    stores = Stores(spark, config["store_folder"])
    predictions_df = stores.predictions.read()
    assert (
        predictions_df.count()
        == predictions_df.filter(
            "y_pred = y_actual AND explanation IS NOT NULL"
        ).count()
        == 200
    )
    assert [
        json.loads(text)["f1"]
        for (text,) in collect_sorted_rows(stores.oos_metrics.read(), "oos_metrics")
    ] == [1.0]


def test_new_windows_use_new_training_baseline_after_deployment(spark, config):
    def train(plan):
        rows = [(n, plan, float(n % 5), int(n % 5 > 2)) for n in range(60)]
        local_frame(
            spark, rows, "id int, plan string, calls double, churned int"
        ).createOrReplaceTempView("accounts")
        assert run_task(
            spark, parse_config(json.dumps(config), "training"), "training"
        ).counts["churn"]["n_deployed"]

    def monitor(*requests):
        rows = [
            (request_id, ts, ts, None, "churn", None, [("7", plan, 4.0)], None)
            for request_id, ts, plan in requests
        ]
        requests_df = spark.createDataFrame(
            rows, request_log_schema("customer", Features(FEATURES))
        )
        requests_df.coalesce(1).write.mode("append").parquet(
            config["request_log"]["folder"]
        )
        result = run_task(
            spark,
            parse_config(json.dumps(config), "endpoint_monitoring"),
            "endpoint_monitoring",
        )
        return collect_sorted_rows(result.rows, "check", "window_start", "distance")

    del config["views"], config["models"][0]["default_skew_threshold"]
    config["models"][0]["skew_thresholds"] = {"plan": 0.1}
    day1 = datetime(2020, 1, 1)
    day2 = datetime(2020, 1, 2)
    train("old")
    assert monitor((1, day1, "old"), (2, day1, "other")) == [
        ("attribution", day1, 0),
        ("skew", day1, 0.5),
    ]
    train("new")
    results = monitor((3, day2, "new"), (1, day1, "old"))
    assert results == [
        ("attribution", day1, 0),
        ("attribution", day2, 0),
        ("skew", day1, 0.5),
        ("skew", day2, 0),
    ]


def test_releases_user_supplied_pickled_model(spark, tmp_path, config):
    (tmp_path / "given").mkdir()
    (tmp_path / "given" / "final_model.bin").write_bytes(
        cloudpickle.dumps(lambda rows: rows["calls"] > 2)
    )
    (tmp_path / "given" / "test_1").write_text(
        '{"X": ["a", 3.0], "y": 1}\n{"X": ["a", 1.0], "y": 0}'
    )
    config["release"] = {
        "model_folders": {"churn": str(tmp_path / "given")},
        "test_folder": str(tmp_path / "given"),
    }
    run_task(
        spark, parse_config(json.dumps(config | {"views": {}}), "release"), "release"
    )
    stores = Stores(spark, config["store_folder"])
    assert collect_sorted_rows(stores.train_metrics.read(), "metrics") == [
        ('{"f1":1.0}',)
    ]
    assert stores.registry.settings()[0].default_version_id == "1"


def test_optional_keys_have_defaults(config):
    (model,) = parse_config(json.dumps(config), "training").models
    assert (model.sample_rate, model.monitor_interval_hrs, model.drift_thresholds) == (
        1.0,
        24,
        {},
    )


def test_reports_all_missing_and_unknown_keys_in_one_error(config):
    del (
        config["store_folder"],
        config["scoring_input"]["sql"],
        config["models"][0]["window_len_day"],
    )
    config["models"][0]["windw"] = 1
    with pytest.raises(ConfigError) as exc_info:
        parse_config(json.dumps(config), "batch_prediction")
    for key in (
        "store_folder",
        "scoring_input.sql",
        "models[0].window_len_day",
        "unknown key models[0].windw",
    ):
        assert key in str(exc_info.value)


def test_reports_values_with_wrong_type(config):
    config["models"][0] |= {
        "window_len_day": "7",
        "eval_metrics": "f1",
        "sample_rate": 1,
    }
    with pytest.raises(ConfigError) as exc_info:
        parse_config(json.dumps(config | {"request_log": []}), "training")
    assert str(exc_info.value).split(": ")[1].split("; ") == [
        "request_log cannot be []",
        'models[0].window_len_day cannot be "7"',
        'models[0].eval_metrics cannot be "f1"',
    ]


@pytest.mark.parametrize(
    "features", [{}, {"plan": "text"}, {"score": "double"}, {"a.b": "double"}]
)
def test_rejects_invalid_features(config, features):
    with pytest.raises(ConfigError, match="feature"):
        parse_config(
            json.dumps(config | {"features": features, "explanation_baseline": None}),
            "training",
        )


def test_readme_example_config_is_valid_for_every_task():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = readme.split("```json")[1].split("```")[0]
    assert all(
        parse_config(example, task_type).models for task_type in TASK_REQUIREMENTS
    )


def test_task_requires_only_its_own_config_sections(config):
    del config["training"]
    assert parse_config(json.dumps(config), "oos_evaluation").training is None
    with pytest.raises(ConfigError, match="missing key training"):
        parse_config(json.dumps(config), "training")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["deploy"], "unknown task type 'deploy'"),
        (["training", "--base-date", "x"], "date"),
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(
    tmp_path, config, capsys, monkeypatch, arguments, complaint
):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    (tmp_path / "config.json").write_text(json.dumps(config))
    assert cli.main([str(tmp_path / "config.json"), *arguments]) == 2
    assert complaint in capsys.readouterr().err
