"""Tests for training, sampling and approximate queries, validated against exact results or held-out data."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from scoreloom.functions.metrics import METRIC_NAMES
from scoreloom.queries import (
    explanations,
    explanations_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    training,
)
from scoreloom.queries.shop import FEATURES, Shop
from scoreloom.queries.shop_sql import (
    DEPLOYED,
    HELD_OUT,
    MAIN_MODEL,
    first_label,
    label,
    score,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import generate_edge_case_tables, write_tables

ATTRIBUTIONS = [f"attr_{name}" for name in FEATURES]


@pytest.fixture(params=["shop", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_db"
    )


def query_to_pandas(db, sql: str) -> pd.DataFrame:
    result = db.sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def scalar(db, sql: str):
    return db.sql(sql).fetchall()[0][0]


def log_loss(labels, scores) -> float:
    return float(-np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores)))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_training_job_registers_next_version_and_beats_all_positive_baseline(
    spark, shop_dir, shop_db
):
    (row,) = training.training_job(spark, shop_dir).collect()
    positive_rate = scalar(shop_db, f"SELECT avg(y) FROM {HELD_OUT}")
    assert (row.model_name, row.model_version_id) == ("buyer_core", "13")
    assert row.n_train == scalar(
        shop_db, "SELECT count(*) FROM training_rows WHERE y IN (0, 1)"
    )
    assert row.n_test == scalar(shop_db, f"SELECT count(*) FROM {HELD_OUT}")
    assert row.f1 >= 1.5 * 2 * positive_rate / (1 + positive_rate)
    assert row.deploy == (row.accuracy >= 0.75)


def test_gradient_is_near_zero_at_fitted_weights(spark, tables):
    data_dir, db = tables
    examples = query_to_pandas(
        db, "SELECT * FROM training_rows WHERE y IN (0, 1)"
    ).assign(intercept=1.0)
    features, categories, weights = map(
        np.array,
        zip(*collect_sorted_rows(training.logistic_model_fit(spark, data_dir))),
    )
    design_matrix = np.column_stack(
        [
            (
                examples[name] == category
                if name in ("os", "country")
                else examples[name].astype(float).fillna(0)
            )
            for name, category in zip(features, categories)
        ]
    ).astype(float)
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - examples["y"].to_numpy()
    gradient = design_matrix.T @ residuals / len(examples) + 0.001 * weights * (
        features != "intercept"
    )
    assert len(weights) == 3 + examples["os"].nunique() + examples["country"].nunique()
    assert np.abs(gradient).max() < 1e-3


def test_reloaded_model_scores_held_out_data(spark, shop_dir, shop_db):
    scored_df = training.learned_model_scoring(spark, shop_dir)
    assert_matches_sql(
        scored_df.drop("score", "y_pred"),
        shop_db,
        f"SELECT file_name, line_no, y FROM {HELD_OUT}",
    )
    scored_pdf = scored_df.toPandas()
    positive_rate = scalar(
        shop_db, "SELECT avg(y) FROM training_rows WHERE y IN (0, 1)"
    )
    assert log_loss(scored_pdf["y"], scored_pdf["score"]) <= 0.8 * log_loss(
        scored_pdf["y"], positive_rate
    )
    assert (scored_pdf["y_pred"] == (scored_pdf["score"] > 0.1)).all()


def test_retrained_model_auc_is_comparable_to_deployed_model(spark, shop_dir, shop_db):
    expected_sql = f"""
        SELECT * FROM (
            SELECT member_id AS entity_id,
                   coalesce({first_label("outcome_date BETWEEN '2016-07-28' AND '2016-08-10'", "r.member_id")}, 0)
                       AS y_actual,
                   {score("r", "m")} AS default_score
            FROM visits r, {MAIN_MODEL} m
            WHERE member_id IS NOT NULL AND visit_time::DATE BETWEEN '2016-07-28' AND '2016-08-10'
            QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY visit_id) = 1
        ) WHERE y_actual IN (0, 1)
    """
    scored_df = training.retrain_on_outcomes(spark, shop_dir)
    assert_matches_sql(scored_df.drop("new_score"), shop_db, expected_sql)
    scored_pdf = scored_df.toPandas()
    new_auc, deployed_auc = (
        area_under_curve(scored_pdf["y_actual"], scored_pdf[name])
        for name in ("new_score", "default_score")
    )
    assert new_auc >= deployed_auc - 0.05


def test_custom_trainer_generalises_to_test_split(spark, shop_dir, shop_db):
    test_pdf = training.custom_model_training(spark, shop_dir).toPandas()
    assert len(test_pdf) == pytest.approx(
        scalar(shop_db, "SELECT count(*) / 5 FROM training_rows"), rel=0.1
    )
    assert log_loss(test_pdf["y"], test_pdf["score"]) <= 0.8 * log_loss(
        test_pdf["y"], test_pdf["y"].mean()
    )


def test_bootstrap_intervals_match_row_level_resampling(spark, tables):
    data_dir, db = tables
    predictions = query_to_pandas(
        db,
        f"SELECT model_name, y, {label('r', 'm')} AS y_pred FROM {DEPLOYED} m, {HELD_OUT} r",
    )
    intervals = (
        training.metric_bootstrap_intervals(spark, data_dir)
        .toPandas()
        .set_index(["model_name", "metric"])
    )
    assert len(intervals) == predictions["model_name"].nunique() * len(METRIC_NAMES)
    for model_name, group in predictions.groupby("model_name"):
        sample_indices = np.random.default_rng(0).integers(
            len(group), size=(2_000, len(group))
        )
        actual, predicted = (
            group[column].to_numpy(bool)[sample_indices] for column in ("y", "y_pred")
        )
        true_pos = (actual & predicted).sum(axis=1)
        actual_pos = actual.sum(axis=1)
        predicted_pos = predicted.sum(axis=1)
        bootstrap_metrics = {
            "accuracy": (actual == predicted).mean(axis=1),
            "precision": true_pos / np.maximum(predicted_pos, 1),
            "recall": true_pos / np.maximum(actual_pos, 1),
            "f1": 2 * true_pos / np.maximum(actual_pos + predicted_pos, 1),
        }
        for metric, values in bootstrap_metrics.items():
            low, high = np.quantile(values, [0.025, 0.975])
            ci_bounds = intervals.loc[
                (model_name, metric), ["ci_low", "ci_high"]
            ].tolist()
            assert ci_bounds == pytest.approx(
                [low, high], abs=(high - low) / 4 + 1 / len(group)
            )


def test_batch_job_logs_labels_and_respects_config_flags(spark, odd_dir, odd_db):
    logged_df = scoring.batch_prediction_job(spark, odd_dir)
    labels_df = logged_df.drop("y_actual", "explanation", "feature_skew")
    assert_matches_sql(labels_df, odd_db, scoring_sql.BATCH_PREDICTION_LABELS)
    configs = query_to_pandas(odd_db, "SELECT * FROM model_configs").set_index(
        "model_name"
    )
    distances = query_to_pandas(odd_db, monitoring_sql.BATCH_MONITORING_JOB).dropna()
    for row in logged_df.collect():
        assert row.y_actual is None
        assert (row.explanation is not None) == configs.loc[
            row.model_name, "enable_explanation"
        ]
        assert (row.feature_skew is not None) == configs.loc[
            row.model_name, "enable_drift_monitoring"
        ]
        if row.explanation:
            assert list(json.loads(row.explanation)["attributions"]) == list(FEATURES)
        if row.feature_skew:
            for expected in distances[
                distances["model_name"] == row.model_name
            ].itertuples():
                assert json.loads(row.feature_skew)[expected.feature][
                    "distance"
                ] == pytest.approx(expected.distance)


def test_sampled_shapley_values_approximate_exact_values(spark, tables):
    data_dir, db = tables
    exact = (
        query_to_pandas(db, explanations_sql.SHAPLEY_EXACT)
        .set_index("visit_id")
        .sort_index()
    )
    sampled = (
        explanations.shapley_sampled(spark, data_dir)
        .toPandas()
        .set_index("visit_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        sampled[["score", "base_score"]], exact[["score", "base_score"]], rtol=1e-12
    )
    np.testing.assert_allclose(
        sampled[ATTRIBUTIONS].sum(axis=1),
        exact["score"] - exact["base_score"],
        atol=1e-12,
    )
    error = (sampled[ATTRIBUTIONS] - exact[ATTRIBUTIONS]).abs().to_numpy().sum()
    assert 0 < error <= 0.05 * exact[ATTRIBUTIONS].abs().to_numpy().sum()


def test_custom_model_explanations_are_additive_and_report_attribution_shares(
    spark, odd_dir, odd_db
):
    explanations_pdf = explanations.custom_model_explanations(spark, odd_dir).toPandas()
    assert len(explanations_pdf) == scalar(
        odd_db, "SELECT count(DISTINCT visit_id) FROM visits"
    )
    score_delta = explanations_pdf["score"] - explanations_pdf["base_score"]
    np.testing.assert_allclose(
        explanations_pdf[ATTRIBUTIONS].sum(axis=1), score_delta, atol=1e-12
    )
    (report,) = map(json.loads, explanations_pdf["attribution_skew"].unique())
    magnitudes = explanations_pdf[ATTRIBUTIONS].abs().sum()
    assert [report[name]["serving_share"] for name in FEATURES] == (
        magnitudes / magnitudes.sum()
    ).round(6).tolist()


def test_top_value_frequency_difference_equals_categorical_distance(spark, tables):
    data_dir, db = tables
    skew_df = monitoring.skew_categorical(spark, data_dir)
    assert_matches_sql(skew_df.drop("top_value"), db, monitoring_sql.CATEGORY_DISTANCES)
    frequencies = query_to_pandas(db, monitoring_sql.CATEGORY_FREQUENCIES).set_index(
        ["feature", "feature_value"]
    )
    for row in skew_df.collect():
        top_category = frequencies.loc[(row.feature, row.top_value)]
        assert abs(
            top_category["training_share"] - top_category["serving_share"]
        ) == pytest.approx(row.distance)


def test_sampled_skew_approximates_exact_skew_and_is_partition_invariant(
    spark, shop_dir, shop_db, monkeypatch
):
    exact = query_to_pandas(shop_db, monitoring_sql.CATEGORY_DISTANCES).set_index(
        "feature"
    )
    estimates = collect_sorted_rows(monitoring.sampled_skew_estimate(spark, shop_dir))
    original_table = Shop.table
    monkeypatch.setattr(
        Shop, "table", lambda shop, name: original_table(shop, name).repartition(5)
    )
    assert estimates == collect_sorted_rows(
        monitoring.sampled_skew_estimate(spark, shop_dir)
    )
    assert len(estimates) == 3
    for feature, n_training, n_sampled, distance in estimates:
        expected = exact.loc[feature]
        assert n_training == expected["n_training"]
        assert abs(n_sampled - expected["n_serving"] / 4) <= 2.5 * math.sqrt(
            expected["n_serving"]
        )
        assert abs(distance - expected["distance"]) <= 2.5 / math.sqrt(n_sampled)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    data_dir, db = tables
    estimates = collect_sorted_rows(
        monitoring.approx_feature_quantiles(spark, data_dir)
    )
    assert len(estimates) == 2 * 2 * len(monitoring.PERCENTILES)
    for dataset, feature, pct, n_values, quantile in estimates:
        table = "visits" if dataset == "serving" else "training_rows"
        values = query_to_pandas(
            db, f"SELECT {feature}::DOUBLE AS x FROM {table} WHERE isfinite(x)"
        )["x"]
        assert n_values == len(values)
        assert (values < quantile).sum() <= (pct / 100 + 0.002) * n_values + 1
        assert (values <= quantile).sum() >= (pct / 100 - 0.002) * n_values - 1


def test_frequent_paths_are_detected_and_counted_within_tolerance(spark, tables):
    data_dir, db = tables
    estimates = defaultdict(dict)
    for dataset, path, n_values, n_estimated in collect_sorted_rows(
        monitoring.approx_frequent_categories(spark, data_dir)
    ):
        estimates[dataset, n_values][path] = n_estimated
    for dataset, table in {"training": "training_rows", "serving": "visits"}.items():
        counts = Counter(
            query_to_pandas(db, f"SELECT landing_path FROM {table}")[
                "landing_path"
            ].dropna()
        )
        estimated_counts = estimates[dataset, counts.total()]
        assert {
            path for path, n in counts.items() if n >= 0.003 * counts.total()
        } <= estimated_counts.keys()
        assert all(counts[path] >= 0.002 * counts.total() for path in estimated_counts)
        assert all(
            abs(n - counts[path]) <= 0.0004 * counts.total()
            for path, n in estimated_counts.items()
        )


def test_approx_distinct_entity_counts_are_within_five_percent(spark, tables):
    data_dir, db = tables
    log_pdf = query_to_pandas(
        db,
        "SELECT model_name, entity_id, prediction_execution_date::DATE AS day FROM prediction_log",
    )
    log_pdf = log_pdf.dropna()
    estimates = collect_sorted_rows(monitoring.approx_scored_entities(spark, data_dir))
    assert len(estimates) == log_pdf.groupby(["model_name", "day"]).ngroups
    for model_name, day, n_rows, *estimated_counts in estimates:
        model_log = log_pdf[log_pdf["model_name"] == model_name]
        age_days = model_log["day"].map(day.__sub__).map(lambda delta: delta.days)
        assert n_rows == (age_days == 0).sum()
        exact_counts = [
            model_log["entity_id"][age_days.between(0, max_age)].nunique()
            for max_age in (0, 6, math.inf)
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [
        scoring.batch_prediction_job,
        training.logistic_model_fit,
        training.metric_bootstrap_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        {
            name: generate_edge_case_tables()[name]
            for name in ("model_configs", "model_versions")
        },
    )
    assert query(spark, data_dir).count() == 0
