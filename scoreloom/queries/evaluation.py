"""Queries that evaluate logged predictions against ground truth."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from scoreloom.operators.evaluation import (
    compute_configured_metrics,
    confusion_table,
    compute_pair_metrics,
    metrics_by_policy,
    compute_selected_metrics,
)
from scoreloom.operators.history import audit_baselines, metric_degradation
from scoreloom.operators.matching import (
    deduplicate_truth,
    label_corrections,
    match_truth_by_window,
    filter_by_window,
)
from scoreloom.operators.validity import match_within_validity
from scoreloom.plans.drills import simulate_crash_before_commit
from scoreloom.plans.oos_evaluation import run_oos_evaluation
from scoreloom.queries.shop import (
    ENTITY,
    EVALUATION_DATE,
    LAST_WEEK,
    Shop,
    date_window_predicate,
)
from scoreloom.schemas import EXECUTION
from scoreloom.settings import ModelSettings
from scoreloom.sources.pairs import read_pairs, write_pairs
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.windows import DateWindow

# Base dates that have a full trailing week of live data.
FULL_WEEK_DATES = DateWindow(date(2016, 7, 20), EVALUATION_DATE)
EVALUATION_TIME = time(6)

_VERSION = ["model_name", "model_version_id"]
_EVALUATION_TABLES = ("prediction_log", "train_metrics", "oos_metric_history")


def oos_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model's recent predictions, record the metrics with their baseline and backfill labels."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "evaluation")
    stores = shop.stores(run, *_EVALUATION_TABLES)
    return run_oos_evaluation(
        run, stores, shop.models, shop.truth_query(), EVALUATION_DATE
    ).rows


def custom_sql_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an evaluation with ground truth ordered by time alone, recording only each model's configured metrics."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "evaluation")
    template = f"""
        SELECT {ENTITY}, outcome_time, y_actual FROM {shop.view("outcomes")} WHERE {date_window_predicate("outcome_time")}
    """
    stores = shop.stores(run, *_EVALUATION_TABLES)
    query = WindowedQuery(template, ENTITY, "outcome_time")
    return run_oos_evaluation(
        run, stores, shop.models, query, EVALUATION_DATE, only_eval_metrics=True
    ).rows


def oos_evaluation_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a crash during a weekly evaluation's backfill, resume it and summarise the log per model execution."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "evaluation")
    stores = shop.stores(run, *_EVALUATION_TABLES)
    model_names = sorted({name for _, name in stores.predictions.model_days()})
    models = [
        ModelSettings(name, schedule_frequency_day=LAST_WEEK.length_days)
        for name in model_names
    ]

    eligible_df = filter_by_window(stores.predictions.read(), LAST_WEEK).dropna(
        subset="entity_id"
    )
    with simulate_crash_before_commit(
        stores.predictions.table, expect_change=not eligible_df.isEmpty()
    ):
        run_oos_evaluation(run, stores, models, shop.truth_query(), EVALUATION_DATE)
    run_oos_evaluation(run, stores, models, shop.truth_query(), EVALUATION_DATE)
    return (
        stores.predictions.read()
        .groupBy("model_name", EXECUTION)
        .agg(
            count("*").alias("n_rows"),
            count("y_actual").alias("n_labelled"),
            count_if(col("y_actual") == 1).alias("n_positive"),
        )
    )


def oos_evaluation_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing seven-day metrics for each day of a three-week period in a single pass."""
    shop = Shop(spark, sf_dir)
    pairs_df = match_truth_by_window(
        shop.table("prediction_log"),
        shop.truth(),
        _weeks_ending(FULL_WEEK_DATES.days()),
    )
    return compute_pair_metrics(pairs_df, ["base_date", *_VERSION])


def ground_truth_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate last week's outcomes, keeping each member's first, and report the number of dropped rows."""
    truth_df = Shop(spark, sf_dir).truth(LAST_WEEK)
    run = Run.scratch(spark, "truth")
    deduplicated_df = run.table("first_outcomes", lambda: deduplicate_truth(truth_df))
    n_rows, n_with_id = truth_df.agg(count("*"), count("entity_id")).first()
    counts = {
        "n_without_id": n_rows - n_with_id,
        "n_dropped": n_with_id - deduplicated_df.count(),
    }
    warnings = (
        [f"dropped {counts['n_dropped']} ground truth rows that repeat an entity"]
        if counts["n_dropped"]
        else []
    )
    return run.finish(JobResult(deduplicated_df, counts, warnings=warnings)).rows


def prediction_truth_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write last week's prediction/ground truth pairs to files and read them back."""
    return read_pairs(
        spark,
        write_pairs(
            Run.scratch(spark, "pairs"), Shop(spark, sf_dir).last_weeks_pairs()
        ),
    )


def pair_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's configured metrics from last week's pairs files."""
    return compute_configured_metrics(
        prediction_truth_pairs(spark, sf_dir),
        Shop(spark, sf_dir).table("model_configs"),
    )


def raw_label_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute last week's accuracy per version over all pairs, counting missing or invalid labels as incorrect."""
    return compute_selected_metrics(
        Shop(spark, sf_dir).last_weeks_pairs(), ["accuracy"], _VERSION
    )


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute last week's confusion matrix per version, including non-binary labels."""
    return confusion_table(Shop(spark, sf_dir).last_weeks_pairs(), _VERSION)


def unlabelled_policy_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare last week's metrics per version with unlabelled predictions treated as negative versus excluded."""
    return metrics_by_policy(Shop(spark, sf_dir).last_weeks_pairs(), _VERSION)


def late_label_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find labels from four weekly evaluations that are contradicted by late-arriving ground truth."""
    shop = Shop(spark, sf_dir)
    windows = _weeks_ending(FULL_WEEK_DATES.days(step=7))
    return label_corrections(
        shop.table("prediction_log"), shop.truth(), windows, EVALUATION_TIME
    )


def validity_window_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each logged prediction using the outcomes within its validity period."""
    shop = Shop(spark, sf_dir)
    matched_df = match_within_validity(shop.table("prediction_log"), shop.truth())
    return matched_df.select(
        "entity_id", EXECUTION, *_VERSION, "y_pred", "n_outcomes", "y_actual"
    )


def baseline_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each version's training baseline is missing, duplicated or valid."""
    shop = Shop(spark, sf_dir)
    return audit_baselines(shop.table("prediction_log"), shop.table("train_metrics"))


def oos_metric_degradation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the degradation of each version's out-of-sample metrics from its training baseline."""
    return metric_degradation(Shop(spark, sf_dir).table("oos_metric_history"))


def _weeks_ending(base_dates: list[date]) -> list[DateWindow]:
    return [
        DateWindow.ending(base_date, LAST_WEEK.length_days) for base_date in base_dates
    ]
