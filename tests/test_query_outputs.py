"""Tests for query side effects: persisted outputs and run reports."""

import json

import pytest

from scoreloom.queries import evaluation, explanations, streams, streams_sql, training
from scoreloom.queries.shop import FEATURES
from scoreloom.queries.shop_sql import REQUESTS
from scoreloom.sources.stores import Stores
from tests.helpers import assert_matches_sql, collect_sorted_rows


def test_ground_truth_dedup_reports_dropped_row_counts(
    spark, odd_dir, odd_db, query_run
):
    evaluation.ground_truth_dedup(spark, odd_dir)
    ((n_without_id, n_dropped),) = odd_db.sql("""
        SELECT count(*) - count(member_id), count(member_id) - count(DISTINCT member_id)
        FROM outcomes WHERE outcome_date BETWEEN '2016-08-03' AND '2016-08-10'
    """).fetchall()
    report = query_run.folder.read_json("report.json")
    assert report["counts"] == {"n_without_id": n_without_id, "n_dropped": n_dropped}
    assert report["warnings"] == [
        f"dropped {n_dropped} ground truth rows that repeat an entity"
    ]


def test_promotion_persists_new_default_versions(spark, shop_dir, query_run):
    decisions_df = training.default_version_promotion(spark, shop_dir)
    configs_df = Stores(spark, query_run.path("stores")).registry.config_table.read()
    assert collect_sorted_rows(
        configs_df, "model_name", "default_version_id"
    ) == collect_sorted_rows(decisions_df, "model_name", "new_version_id")
    assert not decisions_df.filter("changed").isEmpty()


def test_sampled_shapley_values_are_stored_as_json_with_entity_id(
    spark, odd_dir, odd_db, query_run
):
    rows_by_visit = {
        row.visit_id: row
        for row in explanations.shapley_sampled(spark, odd_dir).collect()
    }
    stored_df = spark.read.parquet(query_run.path("explanations"))
    expected_sql = "SELECT DISTINCT visit_id, member_id AS entity_id FROM visits"
    assert_matches_sql(stored_df.select("visit_id", "entity_id"), odd_db, expected_sql)
    for visit_id, explanation_json in collect_sorted_rows(
        stored_df, "visit_id", "explanation"
    ):
        attributions = {
            name: pytest.approx(rows_by_visit[visit_id][f"attr_{name}"])
            for name in FEATURES
        }
        assert json.loads(explanation_json) == {
            "attributions": attributions,
            "paths": 10,
        }


def test_redeployment_during_streaming_counts_each_request_exactly_once(
    spark, shop_dir, shop_db, query_run
):
    result_df = streams.redeployment_monitoring_job(spark, shop_dir)
    assert_matches_sql(result_df, shop_db, streams_sql.REDEPLOYMENT_MONITORING_JOB)
    ((n_unregistered,),) = shop_db.sql(f"""
        SELECT count(*) FROM (FROM {REQUESTS} SEMI JOIN model_configs USING (model_name))
        ANTI JOIN model_versions USING (model_name, model_version_id)
    """).fetchall()
    assert query_run.folder.read_json("report.json")["counts"] == {
        "n_unregistered": n_unregistered
    }
    baselines = Stores(spark, query_run.path("stores")).feature_baselines.table
    assert (
        len({folder.split("/")[0] for folder in baselines.folders()}) == 2
        and baselines.unused_folders() == []
    )


def test_oos_evaluation_stays_within_spark_job_limit(spark, shop_dir):
    sc = spark.sparkContext
    sc.setJobGroup("counted", "the evaluation, with the copying of its three stores")
    try:
        evaluation.oos_evaluation_job(spark, shop_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) <= 25
