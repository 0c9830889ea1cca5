import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from scoreloom.errors import EmptySelectionError, SchemaError, UnknownMetricError
from scoreloom.operators.evaluation import (
    compute_pair_metrics,
    compute_selected_metrics,
)
from scoreloom.operators.frames import local_frame
from scoreloom.operators.matching import (
    ground_truth,
    match_truth,
    select_predictions,
    filter_by_window,
)
from scoreloom.operators.validity import match_within_validity
from scoreloom.schemas import EXECUTION
from scoreloom.windows import DateWindow
from tests.helpers import assert_same_rows, make_prediction_log_df, collect_sorted_rows

WINDOW = DateWindow(date(2020, 1, 1), date(2020, 1, 3))
START = datetime(2020, 1, 1)


def make_pairs_df(spark, *pairs):
    return local_frame(spark, pairs, "y_pred double, y_actual double")


def test_window_bounds_are_inclusive(spark):
    log_df = make_prediction_log_df(
        spark,
        {"entity_id": "spans it", "seconds": 172_800},
        {"entity_id": "starts early", "at": START - timedelta(seconds=1)},
        {"entity_id": "ends late", "seconds": 172_801},
    )
    assert collect_sorted_rows(filter_by_window(log_df, WINDOW), "entity_id") == [
        ("spans it",)
    ]


def test_empty_prediction_selection_raises(spark):
    with pytest.raises(EmptySelectionError, match="M has no predictions"):
        select_predictions(make_prediction_log_df(spark, {}), "M", WINDOW)


def test_integer_ground_truth_ids_match_string_ids(spark):
    outcomes_df = local_frame(
        spark,
        [(12, 2, 0), (12, 1, 1), (13, 3, None)],
        "customer int, arrival int, y_actual int",
    )
    log_df = make_prediction_log_df(
        spark, *({"entity_id": entity_id} for entity_id in ("12", "012", "13", None))
    )
    pairs_df = match_truth(log_df, ground_truth(outcomes_df, "customer", "arrival"))
    assert collect_sorted_rows(pairs_df, "entity_id", "y_actual", "labelled") == [
        ("012", 0, False),
        ("12", 1, True),
        ("13", 0, False),
    ]


def test_ground_truth_schema_is_validated_eagerly(spark):
    outcomes_df = local_frame(spark, [], "customer double, arrival int, y_actual int")
    with pytest.raises(SchemaError, match=r"\['member', 'y_actual'\]"):
        ground_truth(outcomes_df.drop("y_actual"), "member", "arrival")
    with pytest.raises(SchemaError, match="integer or text"):
        ground_truth(outcomes_df, "customer", "arrival")


def test_metrics_match_hand_computed_values(spark):
    pairs_df = make_pairs_df(
        spark,
        (1, 1),
        (1, 1),
        (1, 0),
        (0, 1),
        (0, 1),
        (0, 0),
        (0.5, 1),
        (math.nan, 0),
        (1, 2),
        (None, 1),
    )
    assert_same_rows(
        collect_sorted_rows(compute_pair_metrics(pairs_df)),
        [(6, 0.5, 2 / 3, 0.5, 4 / 7)],
    )


def test_only_accuracy_is_nonzero_without_positives(spark):
    assert collect_sorted_rows(compute_pair_metrics(make_pairs_df(spark, (0, 0)))) == [
        (1, 1.0, 0.0, 0.0, 0.0)
    ]


def test_only_accuracy_accepts_non_binary_labels(spark):
    pairs_df = make_pairs_df(spark, (2, 2), (1, 1), (0, 1), (math.nan, math.nan))
    assert collect_sorted_rows(compute_selected_metrics(pairs_df, ["accuracy"])) == [
        (4, 0.5)
    ]
    with pytest.raises(PySparkException, match="recall needs labels"):
        compute_selected_metrics(pairs_df, ["recall"]).collect()
    with pytest.raises(UnknownMetricError, match="auc"):
        compute_selected_metrics(pairs_df, ["f1", "auc"])


def test_validity_range_join_matches_brute_force(spark):
    rng = random.Random(11)

    def random_timestamp():
        return datetime(1969, 12, 25) + timedelta(
            microseconds=rng.randrange(10 ** rng.randint(1, 13))
        )

    intervals = [
        (
            random_timestamp(),
            rng.choice([-1, 0, rng.randrange(10 ** rng.randint(1, 10))]),
        )
        for _ in range(150)
    ]
    bounds = [
        bound
        for start, seconds in intervals
        for bound in (start, start + timedelta(seconds=seconds))
    ]
    timestamps = [
        bound + timedelta(microseconds=offset)
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    outcomes = [
        ("a", i, float(i), ts)
        for i, ts in enumerate(rng.sample(timestamps, len(timestamps)))
    ]

    def compute_expected_row(start, seconds):
        window_labels = [
            label
            for _, _, label, ts in outcomes
            if start <= ts <= start + timedelta(seconds=seconds)
        ]
        return start, seconds, len(window_labels), min(window_labels, default=0.0)

    schema = "entity_id string, outcome_id bigint, y_actual double, outcome_time timestamp_ntz"
    log_df = make_prediction_log_df(
        spark, *({"at": start, "seconds": seconds} for start, seconds in intervals)
    )
    matched_df = match_within_validity(
        log_df, local_frame(spark, outcomes + outcomes[:50], schema)
    )
    actual = collect_sorted_rows(
        matched_df, EXECUTION, "prediction_window_sec", "n_outcomes", "y_actual"
    )
    assert_same_rows(
        actual, [compute_expected_row(*interval) for interval in intervals]
    )
