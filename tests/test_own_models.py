"""Tests for releasing and monitoring user-supplied models, validated against a reference tree traversal."""

import json
import math
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from scoreloom.errors import ModelError
from scoreloom.models.trees import TreeEnsemble
from scoreloom.queries import streams, training
from scoreloom.queries.shop import FEATURES
from scoreloom.queries.shop_sql import HELD_OUT, INSTANCES
from scoreloom.sources.stores import Stores
from tests.helpers import collect_sorted_rows
from tests.odd_shop import MODEL_FILES, EDGE_CASE_MODEL_NAME

MAIN_MODEL = json.loads(MODEL_FILES[1][2])
COLUMNS = ", ".join(FEATURES)


def evaluate_tree(node, row):
    if not isinstance(node, dict):
        return node
    value = row.get(node["feature"])
    if value is None:
        return evaluate_tree(node[node["if_null"]], row)
    matches_split = (
        value in node["among"]
        if "among" in node
        else value <= node["at_most"] if "at_most" in node else value
    )
    return evaluate_tree(node["yes" if matches_split else "no"], row)


def score(row):
    return 1 / (
        1
        + math.exp(
            -MAIN_MODEL["bias"]
            - sum(evaluate_tree(tree, row) for tree in MAIN_MODEL["trees"])
        )
    )


@cache
def shapley_values(values):
    row = dict(zip(FEATURES, values))
    attributions = dict.fromkeys(FEATURES, 0.0)
    for permutation in permutations(FEATURES):
        coalition_scores = [
            score({name: row[name] for name in permutation[:size]}) for size in range(5)
        ]
        for name, contribution in zip(permutation, np.diff(coalition_scores)):
            attributions[name] += contribution
    return list(attributions.values())


def exact_attribution_share(rows, feature):
    magnitudes = np.abs(list(map(shapley_values, rows))).sum(axis=0)
    return (
        magnitudes[list(FEATURES).index(feature)] / magnitudes.sum()
        if magnitudes.sum()
        else None
    )


@pytest.mark.parametrize(
    "text",
    [
        "[]",
        '{"bias": true, "trees": []}',
        '{"bias": NaN, "trees": []}',
        '{"bias": 0, "trees": [null]}',
        '{"bias": 0, "trees": [{"feature": "is_mobile", "yes": 1}]}',
        '{"bias": 0, "trees": [{"feature": "os", "among": [1], "yes": 1, "no": 0}]}',
        '{"bias": 0, "trees": [{"feature": "pageviews", "at_most": "7", "yes": 1, "no": 0}]}',
    ],
)
def test_malformed_trees_are_rejected(text):
    with pytest.raises(ModelError):
        TreeEnsemble.from_json(text).check(FEATURES)


def test_release_job_evaluates_registers_records_metrics_and_deploys(
    spark, odd_dir, odd_db, query_run
):
    rows_by_model = {
        row.model_name: row
        for row in training.custom_model_release_job(spark, odd_dir).collect()
    }
    assert {
        name: (row.status, row.model_version_id) for name, row in rows_by_model.items()
    } == {
        "buyer_core": ("ok", "11"),
        "no versions": ("unscored", "1"),
        **dict.fromkeys(["buyer_promo", EDGE_CASE_MODEL_NAME], ("bad_metric", "11")),
        **dict.fromkeys(["", "007", "backwards"], ("no_model", None)),
    }
    test_rows = odd_db.sql(f"SELECT {COLUMNS}, y FROM {HELD_OUT}").fetchall()
    accuracy = round(
        np.mean(
            [(score(dict(zip(FEATURES, row))) > 0.1) == row[-1] for row in test_rows]
        ),
        4,
    )
    main_row = rows_by_model["buyer_core"]
    assert (main_row.n_test, main_row.accuracy, main_row.deploy) == (
        len(test_rows),
        accuracy,
        accuracy >= 0.5,
    )
    assert rows_by_model["no versions"].n_unscored == sum(
        row[2] is None for row in test_rows
    )

    stores = Stores(spark, query_run.path("stores"))
    assert collect_sorted_rows(
        stores.train_metrics.read().filter("year(written_at) > 2016"), "model_name"
    ) == [("buyer_core",)]
    assert (
        sum(version.model_folder is not None for version in stores.registry.versions())
        == 4
    )
    promoted_models = [
        model.model_name
        for model in stores.registry.settings()
        if model.default_version_id == "11"
    ]
    assert promoted_models == ["buyer_core"] * main_row.deploy
    assert {
        error.split(":")[0]
        for error in query_run.folder.read_json("report.json")["errors"]
    } == {*rows_by_model} - {main_row[0]}


def test_online_attribution_shares_approximate_exact_values(
    spark, odd_dir, odd_db, query_run
):
    rows = streams.stream_custom_attribution_skew(spark, odd_dir).collect()
    serving_source = f"{INSTANCES} WHERE model_name = 'buyer_core'"
    training_rows = odd_db.sql(f"SELECT {COLUMNS} FROM training_rows").fetchall()
    main_rows = [row for row in rows if row.model_name == "buyer_core"]
    assert len(main_rows) == 4 * len(
        odd_db.sql(f"SELECT DISTINCT window_date FROM {serving_source}").fetchall()
    )
    for row in main_rows:
        instances = odd_db.sql(
            f"SELECT {COLUMNS} FROM {serving_source} AND window_date = '{row.window_date}'"
        ).fetchall()
        assert row.n_instances == len(instances)
        for share, dataset in [
            (row.training_share, training_rows),
            (row.serving_share, instances),
        ]:
            assert share == pytest.approx(
                exact_attribution_share(dataset, row.feature),
                abs=0.01 + 0.1 / math.sqrt(len(dataset)),
            )
    constant_model_results = {
        row[4:] for row in rows if row.model_name == "buyer_promo"
    }
    assert constant_model_results == {(None, None, None, 0.01, False)}
    assert len(query_run.folder.glob("attribution_alerts/commits/*.json")) == 1
