"""Queries that read, validate and update the prediction log."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.errors import EmptySelectionError
from scoreloom.functions.times import timestamp_literal
from scoreloom.operators.audits import audit_runs, find_duplicate_update_keys
from scoreloom.operators.matching import (
    EVALUATED_COLUMNS,
    latest_valid_predictions,
    select_predictions,
)
from scoreloom.plans.log_updates import backfill_labels, import_log, merge_deliveries
from scoreloom.queries.shop import (
    ENTITY,
    EVALUATION_DATE,
    MAIN_MODEL,
    Shop,
    select_log_columns,
)
from scoreloom.schemas import EXECUTION
from scoreloom.settings import ModelSettings
from scoreloom.sources.runs import Run
from scoreloom.windows import DateWindow

logger = logging.getLogger(__name__)

DELIVERY_DATE = date(2016, 8, 8)
LOOKUP_TIME = datetime(2016, 8, 8, 12)
PROMOTION_MODEL = "buyer_promo"


def prediction_log_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the raw log, partitioned by day and model, adding expiry times and quarantining invalid rows."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "import")
    # Read without an explicit schema so that the import validates the files' actual schema.
    raw_df = spark.read.parquet(shop.path("prediction_log"))
    return import_log(run, shop.stores(run).predictions, raw_df).rows.drop(
        "run_id", "input_id"
    )


def prediction_log_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null IDs, invalid labels, duplicates and unregistered versions for each logged run."""
    shop = Shop(spark, sf_dir)
    return audit_runs(shop.table("prediction_log"), shop.table("model_versions"))


def backfill_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (entity, execution date, model) keys in the prediction log."""
    return find_duplicate_update_keys(Shop(spark, sf_dir).table("prediction_log"))


def prediction_window_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select one model's predictions that were made and expired in the last two weeks; log an error if none match."""
    log = Shop(spark, sf_dir).table("prediction_log")
    try:
        return select_predictions(
            log, PROMOTION_MODEL, DateWindow.ending(EVALUATION_DATE, 14)
        )
    except EmptySelectionError as error:
        logger.error("%s", error)
        return log.select(*EVALUATED_COLUMNS).filter("false")


def current_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid prediction per model and member as of the lookup time."""
    return latest_valid_predictions(
        Shop(spark, sf_dir).table("prediction_log"), LOOKUP_TIME
    )


def label_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill last week's ground truth labels and return the full prediction log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "backfill")
    log = shop.stores(run, "prediction_log").predictions
    backfill_labels(run, log, shop.last_weeks_pairs())
    return select_log_columns(log.read())


def explanation_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge external explanations for one run of the main model and return the full prediction log."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "merge")
    log = shop.stores(run, "prediction_log").predictions
    models = [ModelSettings(MAIN_MODEL, enable_explanation=True)]
    return select_log_columns(
        merge_deliveries(
            run, log, models, DELIVERY_DATE, shop.table("explanations"), ENTITY
        ).rows
    )


def monitor_result_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge one day's explanations and skew reports, where enabled per model, and return that run's log rows."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "merge")
    log = shop.stores(run, "prediction_log").predictions
    explanations = shop.table("explanations")
    reports = shop.table("anomaly_files")
    merged_df = merge_deliveries(
        run, log, shop.models, DELIVERY_DATE, explanations, ENTITY, reports
    ).rows
    is_target_run = (col("execution_dt") == DELIVERY_DATE) & (
        col(EXECUTION) == timestamp_literal(DELIVERY_DATE)
    )
    return merged_df.filter(is_target_run).select(
        "entity_id", "model_name", "model_version_id", "explanation", "feature_skew"
    )
