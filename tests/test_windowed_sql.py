"""User-supplied SQL is applied as written to each model's date window, independently of other models in the run."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from scoreloom.features import Features
from scoreloom.models import LinearModel
from scoreloom.operators.frames import local_frame
from scoreloom.operators.matching import deduplicate_truth, ground_truth
from scoreloom.operators.scoring import predict_entities
from scoreloom.plans.batch_prediction import run_batch_prediction
from scoreloom.plans.oos_evaluation import run_oos_evaluation
from scoreloom.schemas import TRAIN_METRICS
from scoreloom.settings import ModelSettings
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.sources.stores import Stores
from scoreloom.sources.tables import ChangeId
from scoreloom.windows import DateWindow
from tests.helpers import make_deployment, make_prediction_log_df, collect_sorted_rows

BASE_DATE = date(2020, 1, 8)
# Predicts 1 if and only if x >= 2.
MODEL = LinearModel(-15.0, {"x": 10.0})
BOUNDS = "BETWEEN '{min_date}' AND '{max_date}'"
COMPACT_BOUNDS = (
    "BETWEEN to_date('{min_date}', 'yyyyMMdd') AND to_date('{max_date}', 'yyyyMMdd')"
)
LABELLED_SELECT = "SELECT *, double(x >= 2) AS y_actual FROM"
ROW_FILTERS = {
    "timestamp": (
        f"{LABELLED_SELECT} clicks WHERE to_date(at) {BOUNDS}",
        "who",
        "at",
        "at",
    ),
    "compact_date": (
        f"{LABELLED_SELECT} clicks WHERE day {COMPACT_BOUNDS}",
        "who",
        "at",
        "day",
        "%Y%m%d",
    ),
}
SUMS_QUERY = WindowedQuery(
    f"{LABELLED_SELECT} (SELECT who, sum(x) AS x FROM clicks WHERE day {BOUNDS} GROUP BY who)",
    "who",
)
CASES = [
    *(
        pytest.param(WindowedQuery(*args, shared_scan=True), 0, id=name)
        for name, args in ROW_FILTERS.items()
    ),
    pytest.param(SUMS_QUERY, 1, id="aggregating"),
]


@pytest.fixture(autouse=True)
def clicks(spark):
    rows = [
        ("a", datetime(2020, 1, 2, 9), 1),
        ("a", datetime(2020, 1, 7), 1),
        ("b", datetime(2020, 1, 8, 23, 59), 2),
    ]
    df = local_frame(
        spark,
        [*rows, ("c", datetime(2020, 1, 9), 2)],
        "who string, at timestamp_ntz, x bigint",
    )
    df.withColumn("day", col("at").cast("date")).createOrReplaceTempView("clicks")


@pytest.fixture
def stores(spark, tmp_path):
    return Stores(spark, str(tmp_path / "stores"))


@pytest.mark.parametrize("shared_scan", [False, True])
@pytest.mark.parametrize("roles", ROW_FILTERS.values(), ids=ROW_FILTERS)
def test_multi_window_select_matches_single_window_results(spark, roles, shared_scan):
    query = WindowedQuery(*roles, shared_scan=shared_scan)
    windows = [DateWindow.ending(BASE_DATE, n) for n in (1, 7)]
    combined = query.select(spark, windows)
    assert all(
        collect_sorted_rows(combined.of(window))
        == collect_sorted_rows(query.result(spark, window))
        for window in windows
    )


@pytest.mark.parametrize(("query", "weekly_label"), CASES)
def test_scoring_uses_per_model_windows(spark, run, stores, query, weekly_label):
    deployments = [
        make_deployment(MODEL, "day", window_len_day=1),
        make_deployment(MODEL, "week", window_len_day=7),
    ]
    result = run_batch_prediction(
        run,
        stores.predictions,
        deployments,
        Features({"x": "bigint"}),
        query,
        BASE_DATE,
    )
    expected = [
        ("day", "a", 0),
        ("day", "b", 1),
        ("week", "a", weekly_label),
        ("week", "b", 1),
    ]
    assert (
        collect_sorted_rows(result.rows, "model_name", "entity_id", "y_pred")
        == expected
    )


@pytest.mark.parametrize(("query", "weekly_label"), CASES)
def test_ground_truth_uses_per_model_windows(spark, run, stores, query, weekly_label):
    expected = [
        ("day", "a", 0),
        ("day", "b", 1),
        ("week", "a", weekly_label),
        ("week", "b", 1),
    ]
    log_rows = (
        {"model_name": name, "entity_id": entity, "at": datetime(2020, 1, 7)}
        for name, entity, _ in expected
    )
    stores.predictions.append(
        make_prediction_log_df(spark, *log_rows), ChangeId("import")
    )
    models = [ModelSettings("day"), ModelSettings("week", schedule_frequency_day=7)]
    result = run_oos_evaluation(run, stores, models, query, BASE_DATE)
    assert (
        collect_sorted_rows(
            stores.predictions.read(), "model_name", "entity_id", "y_actual"
        )
        == expected
    )
    assert result.counts["n_duplicate_truths"] == 1 - weekly_label


def test_records_only_configured_metrics_and_supports_multiclass_accuracy(
    spark, run, stores
):
    log_rows = [
        {"y_pred": 2.0},
        {"entity_id": "b", "y_pred": 3.0},
        {"entity_id": "c", "y_pred": 0.5},
    ]
    stores.predictions.append(
        make_prediction_log_df(spark, *log_rows), ChangeId("import")
    )
    baseline_df = local_frame(
        spark, [("id", "1", "m", datetime(2019, 1, 1), "{}")], TRAIN_METRICS
    )
    stores.train_metrics.append(baseline_df, ChangeId("import"))
    query = WindowedQuery(
        f"SELECT who, sum(x) AS y_actual FROM clicks WHERE day {BOUNDS} GROUP BY who",
        "who",
    )
    models = [
        ModelSettings("m", None, 1, 7, eval_metrics=("accuracy",)),
        ModelSettings("n", eval_metrics=("auc",)),
    ]
    result = run_oos_evaluation(
        run, stores, models, query, BASE_DATE, only_eval_metrics=True
    )
    assert collect_sorted_rows(stores.oos_metrics.read(), "oos_metrics") == [
        ('{"accuracy":0.5}',)
    ]
    assert result.errors == ["n: unknown metrics ['auc']"]


@pytest.mark.parametrize(("order_column", "x"), [("at", 1), (None, 3)])
def test_deduplication_without_integer_order_keeps_earliest_and_breaks_ties_by_max(
    spark, order_column, x
):
    early = datetime(2020, 1, 1)
    late = datetime(2020, 1, 2)
    rows = [
        ("a", early, 0),
        ("a", early, 1),
        ("a", early, None),
        ("a", late, 2),
        ("a", None, 3),
    ]
    df = local_frame(spark, rows, "who string, at timestamp_ntz, x bigint").repartition(
        3
    )
    (prediction,) = predict_entities(
        df, MODEL, "who", order_column, detailed=True
    ).collect()
    (truth,) = deduplicate_truth(
        ground_truth(df.withColumnRenamed("x", "y_actual"), "who", order_column)
    ).collect()
    assert prediction.x == truth.y_actual == x
