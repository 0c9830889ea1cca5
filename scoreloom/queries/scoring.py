"""Visit scoring queries, from single-table scoring to end-to-end batch prediction jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from scoreloom.functions.labels import predicted_label
from scoreloom.functions.metrics import METRIC_NAMES
from scoreloom.models import Deployment, PythonModel
from scoreloom.models.versions import latest_candidates
from scoreloom.operators.frames import local_frame
from scoreloom.operators.scoring import score_table, compare_shadow_predictions
from scoreloom.plans.batch_prediction import (
    catch_up_predictions,
    run_batch_prediction,
    scored_rows,
)
from scoreloom.plans.drills import simulate_crash_before_commit
from scoreloom.plans.oos_evaluation import run_oos_evaluation
from scoreloom.queries.custom_models import EngagementRules
from scoreloom.queries.shop import (
    ENTITY,
    EVALUATION_DATE,
    FEATURES,
    SCORING_DATE,
    Shop,
    select_log_columns,
    date_window_predicate,
)
from scoreloom.schemas import EXECUTION, enforce_schema
from scoreloom.sources.model_files import load_model, save_model
from scoreloom.sources.runs import Run
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.windows import DateWindow

RERUN_DATE = date(2016, 8, 5)
MISSED_DAYS = DateWindow(date(2016, 7, 14), EVALUATION_DATE)

_LABELS = "visit_id bigint, entity_id string, y_pred double"
_FIRST_SEEN = f"""
    model_name string, entity_id string, model_version_id string, {EXECUTION} timestamp_ntz,
    first_seen timestamp_ntz, score double, y_pred double, n_dropped bigint
"""


def batch_predict_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all visits with the main model and write them to a table. The member ID is excluded from model input."""
    shop = Shop(spark, sf_dir)
    deployment, visits = shop.for_main_model(shop.table("visits"))
    return Run.scratch(spark, "scoring").table(
        "scored", lambda: score_table(visits, deployment.version, [ENTITY])
    )


def chunked_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict labels for all visits with a Python predictor, in batches of at most 500 feature rows."""
    shop = Shop(spark, sf_dir)
    deployment, visits = shop.for_main_model(shop.table("visits"))
    label = predicted_label(PythonModel.of(deployment.model.predict, FEATURES).score())
    predictions = visits.withColumns({"entity_id": col(ENTITY), "y_pred": label})
    return Run.scratch(spark, "scoring").table(
        "labels", lambda: enforce_schema(predictions, _LABELS, "the labels")
    )


def custom_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all visits with a pickled custom model loaded from its model directory."""
    model_dir = Run.scratch(spark, "scoring").path("model")
    save_model(spark, EngagementRules(), model_dir)
    score = load_model(spark, model_dir, FEATURES).score()
    visits = Shop(spark, sf_dir).table("visits")
    scored = visits.select(
        "visit_id", col(ENTITY).alias("entity_id"), score.alias("score")
    )
    return scored.withColumn("y_pred", predicted_label(col("score")))


def candidate_shadow_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shadow-score all visits with each model's latest version and compare against the deployed version."""
    shop = Shop(spark, sf_dir)
    latest_versions = {
        candidate.name: candidate.version
        for candidate in latest_candidates(shop.models, shop.versions)
    }
    version_pairs = [
        (deployment.version, latest_versions[deployment.name])
        for deployment in shop.deployments
    ]
    return compare_shadow_predictions(shop.table("visits"), version_pairs)


def batch_prediction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one daily batch for all deployed models, with explanations and monitoring, and return the new log rows."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "batch")
    log = shop.stores(run, "prediction_log").predictions
    training = shop.table("training_rows")
    result = run_batch_prediction(
        run,
        log,
        shop.deployments,
        FEATURES,
        shop.scoring_query(),
        SCORING_DATE,
        training,
    )
    return select_log_columns(result.rows)


def custom_sql_prediction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run batch prediction on custom SQL that sums page views by member, device and country over the model's window.

    The input has no integer ordering column, so each member's earliest group is kept, with ties broken by
    highest score.
    """
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "batch")
    template = f"""
        SELECT {ENTITY}, os, is_mobile, country, sum(pageviews) AS pageviews, min(visit_time) AS first_seen
        FROM {shop.view("visits")} WHERE {date_window_predicate("visit_time")} GROUP BY ALL
    """
    log = shop.stores(run, "prediction_log").predictions
    query = WindowedQuery(template, ENTITY, "first_seen")
    if not shop.deployments:
        return local_frame(spark, [], _FIRST_SEEN)
    run_batch_prediction(
        run, log, _without_monitoring(shop.deployments), FEATURES, query, SCORING_DATE
    )
    return enforce_schema(
        scored_rows(run).withColumnRenamed("input_time", "first_seen"),
        _FIRST_SEEN,
        "the scored rows",
    )


def batch_prediction_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash a batch job before its commit, resume it, rerun it, and return per-run counts from the prediction log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "batch")
    log = shop.stores(run, "prediction_log").predictions

    def run_job() -> None:
        run_batch_prediction(
            run,
            log,
            _with_daily_settings(shop.main_deployments),
            FEATURES,
            shop.scoring_query(),
            SCORING_DATE,
        )

    with simulate_crash_before_commit(
        log.table, expect_change=bool(shop.main_deployments)
    ):
        run_job()
    run_job()
    run_job()
    return (
        log.read()
        .groupBy("model_name", "model_version_id", EXECUTION)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("entity_id").alias("n_entities"),
            count_if(col("y_pred") == 1).alias("n_positive"),
        )
    )


def prediction_run_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore one past day with the main model, overwrite that run, and return the full prediction log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "rerun")
    log = shop.stores(run, "prediction_log").predictions
    deployments = _with_daily_settings(shop.main_deployments)
    run_batch_prediction(
        run, log, deployments, FEATURES, shop.scoring_query(), RERUN_DATE, replace=True
    )
    return select_log_columns(log.read())


def batch_prediction_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill four weeks of the main model's missed daily runs into a new prediction log in a single batch."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "catchup")
    log = shop.stores(run).predictions
    for deployment in _with_daily_settings(shop.main_deployments):
        catch_up_predictions(
            run, log, deployment, shop.scoring_query(), MISSED_DAYS.days()
        )
    return log.read().select(
        EXECUTION,
        "entity_id",
        col("input_id").alias("visit_id"),
        "y_pred",
        "model_version_id",
    )


def score_then_evaluate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score one day with all deployed models into a new log, then evaluate the predictions as of the next day."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "cycle")
    stores = shop.stores(run)
    deployments = _with_daily_settings(
        shop.deployments, prediction_window_sec=86_400, schedule_frequency_day=1
    )
    log = stores.predictions
    models = [deployment.settings for deployment in deployments]
    run_batch_prediction(
        run.child("batch"),
        log,
        deployments,
        FEATURES,
        shop.scoring_query(),
        SCORING_DATE,
    )
    metrics = run_oos_evaluation(
        run.child("evaluation"), stores, models, shop.truth_query(), EVALUATION_DATE
    ).rows
    summary = metrics.join(
        log.read().groupBy("model_name").agg(count("*").alias("n_logged")), "model_name"
    )
    return summary.select(
        "model_name", "model_version_id", "n_logged", "n_pairs", *METRIC_NAMES
    )


def _with_daily_settings(
    deployments: Sequence[Deployment], **overrides: int
) -> list[Deployment]:
    """Return the deployments with a one-day lookback (yesterday and today) and no explanations or drift monitoring."""
    return _without_monitoring(deployments, window_len_day=1, **overrides)


def _without_monitoring(
    deployments: Sequence[Deployment], **overrides: int
) -> list[Deployment]:
    settings = {
        "enable_explanation": False,
        "enable_drift_monitoring": False,
        **overrides,
    }
    return [
        Deployment(replace(deployment.settings, **settings), deployment.version)
        for deployment in deployments
    ]
