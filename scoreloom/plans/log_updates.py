"""Jobs that update logged predictions or import an existing prediction log."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from scoreloom.errors import ConflictingLabelsError
from scoreloom.functions.json_values import quote_json_string, nested_literal
from scoreloom.functions.text import last_anomaly
from scoreloom.functions.times import timestamp_literal
from scoreloom.operators.deliveries import deduplicate_explanations
from scoreloom.operators.frames import collect_bounded
from scoreloom.schemas import EXECUTION, PREDICTION_LOG, UPDATE_KEYS, enforce_schema
from scoreloom.settings import ModelSettings
from scoreloom.sources.prediction_log import PredictionLog, quarantine_reason
from scoreloom.sources.runs import JobResult, Run

LABELS_SCHEMA = (
    f"entity_id string, {EXECUTION} timestamp_ntz, model_name string, y_actual double"
)


def import_log(run: Run, log: PredictionLog, raw_df: DataFrame) -> JobResult:
    """Import an existing log, writing invalid rows to the run's `quarantine` table with a rejection reason."""
    validated_df = enforce_schema(raw_df, PREDICTION_LOG, "the raw log").withColumn(
        "reason", quarantine_reason()
    )
    quarantined_df = run.table(
        "quarantine", lambda: validated_df.filter(col("reason").isNotNull())
    )
    log.append(validated_df.filter(col("reason").isNull()), run.change("import"))
    counts_by_reason = dict(
        collect_bounded(quarantined_df.groupBy("reason").count(), "reasons")
    )
    return run.finish(JobResult(log.read(), {"quarantined": counts_by_reason}))


def backfill_labels(run: Run, log: PredictionLog, pairs_df: DataFrame) -> int:
    """Update y_actual in log rows that match a pair on entity, execution and model; return the matched row count.

    Pairs with the same keys are deduplicated and must have the same label. Only the (day, model) partitions
    that have pairs are rewritten.
    """
    change = run.change("backfill")
    if log.table.has(change):
        return 0
    label = col("y_actual")
    has_conflict = (F.min(label) != F.max(label)) | F.count(label).between(
        1, F.count("*") - 1
    )
    labels = enforce_schema(pairs_df, LABELS_SCHEMA, "the pairs").groupBy(*UPDATE_KEYS)
    labels = labels.agg(F.max(label).alias("truth"), has_conflict.alias("conflict"))

    with run.staging() as folder:
        labels.write.parquet(folder)
        staged_df = run.spark.read.schema(labels.schema).parquet(folder)
        conflict_counts_df = staged_df.groupBy(
            col(EXECUTION).cast("date"), "model_name"
        ).agg(count_if("conflict"))
        conflict_counts = collect_bounded(conflict_counts_df, "model days")
        if n_conflicts := sum(count for _, _, count in conflict_counts):
            raise ConflictingLabelsError(
                f"{n_conflicts} predictions would get more than one label"
            )
        partitions = [(day, model_name) for day, model_name, _ in conflict_counts]
        return log.update(
            staged_df, UPDATE_KEYS, {"y_actual": col("truth")}, partitions, change
        )


def merge_explanations_and_skew(
    run: Run,
    log: PredictionLog,
    models: Sequence[ModelSettings],
    run_date: date,
    explanations_df: DataFrame,
    skew_by_model: Mapping[str, str | None],
) -> int:
    """Merge explanations and skew reports into the log and return the matched row count.

    Only predictions executed at midnight on `run_date` are matched. `explanations_df` has one row per model_name
    and entity_id and determines which rows are updated; an optional run_id column restricts the update to one run.
    Each model's `enable_explanation` and `enable_drift_monitoring` flags control which of the two columns are set.
    """
    explained_models = [
        model.model_name for model in models if model.enable_explanation
    ]
    monitored_models = [
        model.model_name for model in models if model.enable_drift_monitoring
    ]
    skew_reports = {
        name: skew_by_model[name] for name in monitored_models if name in skew_by_model
    }
    name = col("model_name")
    skew_report = nested_literal(skew_reports, "map<string, string>")[name]
    assignments = {
        "explanation": when(
            name.isin(explained_models), col("new_explanation")
        ).otherwise(col("explanation")),
        "feature_skew": when(name.isin(list(skew_reports)), skew_report).otherwise(
            col("feature_skew")
        ),
    }
    target_models = sorted({*explained_models, *skew_reports})
    source_df = explanations_df.filter(name.isin(target_models)).withColumn(
        EXECUTION, timestamp_literal(run_date)
    )
    merge_keys = [column for column in source_df.columns if column != "explanation"]
    source_df = source_df.withColumnRenamed("explanation", "new_explanation")
    return log.update(
        source_df,
        merge_keys,
        assignments,
        [(run_date, model) for model in target_models],
        run.change("merge_insights"),
    )


def merge_deliveries(
    run: Run,
    log: PredictionLog,
    models: Sequence[ModelSettings],
    run_date: date,
    explanations_df: DataFrame,
    entity_column: str,
    reports_df: DataFrame | None = None,
) -> JobResult:
    """Merge the explanations and skew reports delivered by external services for `run_date` into the log.

    For each model, the last anomaly in the report with the greatest file_path is used.
    """
    is_run_date = col("run_date") == run_date
    monitored_models = [
        model.model_name for model in models if model.enable_drift_monitoring
    ]
    skew_by_model = {}
    if reports_df is not None:
        grouped_reports = reports_df.filter(
            is_run_date & col("model_name").isin(monitored_models)
        ).groupBy("model_name")
        latest_anomalies_df = grouped_reports.agg(
            max_by(quote_json_string(last_anomaly(col("file_text"))), "file_path")
        )
        skew_by_model = dict(collect_bounded(latest_anomalies_df, "models"))
    deduplicated_df = deduplicate_explanations(
        explanations_df.filter(is_run_date), entity_column
    )
    n_matched = merge_explanations_and_skew(
        run, log, models, run_date, deduplicated_df, skew_by_model
    )
    warnings = [
        f"{name}: no skew report for {run_date}"
        for name in monitored_models
        if name not in skew_by_model
    ]
    return run.finish(
        JobResult(log.read(), {"n_matched": n_matched}, warnings=warnings)
    )
