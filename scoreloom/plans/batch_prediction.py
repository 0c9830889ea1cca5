"""Batch prediction: score a date window of input and write the results to the prediction log."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.functions.times import timestamp_literal
from scoreloom.models import Deployment
from scoreloom.operators.frames import collect_bounded, union_with_label, union_all
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.scoring import (
    predict_entities,
    score_table,
    add_prediction_metadata,
)
from scoreloom.operators.shapley import explanation_json, sampled_shapley
from scoreloom.plans.batch_monitoring import BatchMonitor, scoring_windows
from scoreloom.plans.log_updates import merge_explanations_and_skew
from scoreloom.plans.parallel import run_in_parallel
from scoreloom.schemas import EXECUTION
from scoreloom.sources.exports import register_table
from scoreloom.sources.prediction_log import PredictionLog
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.sql_inputs import WindowedQuery, WindowedRows
from scoreloom.windows import DateWindow


def run_batch_prediction(
    run: Run,
    log: PredictionLog,
    deployments: Sequence[Deployment],
    features: Features,
    query: WindowedQuery,
    base_date: date,
    training: DataFrame | None = None,
    replace: bool = False,
    destination_table: str | None = None,
) -> JobResult:
    """Score each model's input window and log one prediction per entity, with `base_date` as the execution date.

    Each window's input is snapshotted once. Predictions are appended to the log atomically; with `replace`, they
    atomically overwrite these models' rows for that day. Explanations and skew against `training` are merged
    afterwards for the models that enable them, so a monitoring failure never blocks predictions.

    If `destination_table` is set, it receives every input row with all its columns and each model's score.
    The result contains the rows that this run added to the log.
    """
    models = [deployment.settings for deployment in deployments]
    monitored = [model for model in models if model.enable_drift_monitoring]
    if monitored and training is None:
        raise ConfigError("drift monitoring needs training data to compare with")
    if not deployments:
        return run.finish(
            JobResult(log.read([]), warnings=["no model has a default version"])
        )
    windows = scoring_windows(models, base_date)
    partitions = [(base_date, name) for name in windows]

    snapshot = query.snapshot(run, windows.values(), features)

    def score_all() -> DataFrame:
        scored_dfs = (
            _score(snapshot.of(windows[d.name]), query, features, d, base_date)
            for d in deployments
        )
        return union_all(scored_dfs).withColumn("run_id", lit(run.id))

    def score_and_log() -> tuple[DataFrame, dict]:
        scored_df = run.table("scored", score_all)
        if replace:
            log.replace(
                scored_df.drop("explanation"), partitions, run.change("predictions")
            )
        else:
            log.append(scored_df.drop("explanation"), run.change("predictions"))
        return scored_df, run.once(
            "counts", lambda: _collect_row_counts(snapshot, scored_df, query, windows)
        )

    def measure_skew() -> dict[str, str]:
        monitor = BatchMonitor(
            run, monitored, features, query, training, base_date, snapshot
        )
        return _skew_json(monitor.skew(every_feature=True)) if monitored else {}

    (scored_df, counts), skew = run_in_parallel(run.spark, score_and_log, measure_skew)
    merge_explanations_and_skew(
        run,
        log,
        models,
        base_date,
        scored_df.select("run_id", "model_name", "entity_id", "explanation"),
        skew,
    )
    if destination_table:
        _publish_all_scores(
            run, destination_table, snapshot, query, deployments, windows
        )

    warnings = [
        f"{name}: dropped {model_counts['n_duplicates']} rows of entities that occur more than once"
        for name, model_counts in counts.items()
        if model_counts["n_duplicates"]
    ] + [
        f"{name}: logged {model_counts['n_unscored']} entities without a label, as the model gave them no score"
        for name, model_counts in counts.items()
        if model_counts["n_unscored"]
    ]
    return run.finish(
        JobResult(
            log.read(partitions).filter(col("run_id") == run.id),
            counts,
            warnings=warnings,
        )
    )


def scored_rows(run: Run) -> DataFrame:
    """Read a completed run's predictions, including the columns the log omits: score, input_time and n_dropped."""
    return run.stored_table("scored")


def catch_up_predictions(
    run: Run,
    log: PredictionLog,
    deployment: Deployment,
    query: WindowedQuery,
    base_dates: Sequence[date],
) -> JobResult:
    """Backfill the prediction log for each base date, shuffling the input only once.

    The model's existing predictions for those dates are overwritten. No explanations or skew reports are generated.
    """
    if not base_dates:
        raise ConfigError("catching up needs at least one base date")
    windows = [
        DateWindow.ending(day, deployment.settings.window_len_day) for day in base_dates
    ]
    batch = query.select(run.spark, windows)
    execution_times = explode(
        batch.labels((timestamp_literal(window.max_date), window) for window in windows)
    )
    if marker_columns := list(batch.markers):
        # A row's execution times depend only on its marker columns, so compute them once per distinct combination.
        executions_df = (
            batch.rows.select(*marker_columns)
            .distinct()
            .withColumn(EXECUTION, execution_times)
        )
        expanded_df = batch.rows.join(broadcast_if_small(executions_df), marker_columns)
    else:
        expanded_df = batch.rows.withColumn(EXECUTION, execution_times)
    scored_df = predict_entities(
        expanded_df,
        deployment.model,
        query.entity_column,
        query.order_column,
        [EXECUTION],
    )

    partitions = [(day, deployment.name) for day in base_dates]
    output_df = add_prediction_metadata(
        scored_df, deployment, col(EXECUTION)
    ).withColumn("run_id", lit(run.id))
    log.replace(output_df, partitions, run.change("predictions"))
    return run.finish(JobResult(log.read(partitions), {"n_days": len(partitions)}))


def _score(
    df: DataFrame,
    query: WindowedQuery,
    features: Features,
    deployment: Deployment,
    day: date,
) -> DataFrame:
    model = deployment.model
    # Keeping the feature columns also lets models with the same window reuse one shuffle.
    scored_df = predict_entities(
        df, model, query.entity_column, query.order_column, detailed=True
    )
    columns = scored_df.drop(*model.features).columns
    explanation = lit(None).cast("string")
    if deployment.settings.enable_explanation:
        scored_df = sampled_shapley(
            scored_df, model, ["input_id", "entity_id"], baseline=features.baseline
        )
        explanation = explanation_json(model.features)
    return add_prediction_metadata(
        scored_df.select(*columns, explanation.alias("explanation")),
        deployment,
        timestamp_literal(day),
    )


def _publish_all_scores(
    run: Run,
    table_name: str,
    snapshot: WindowedRows,
    query: WindowedQuery,
    deployments: Sequence[Deployment],
    windows: Mapping[str, DateWindow],
) -> None:
    def score_input(deployment: Deployment) -> DataFrame:
        return score_table(
            snapshot.of(windows[deployment.name]),
            deployment.version,
            excluded=[query.entity_column],
        )

    scored_df = union_with_label(
        {deployment.name: score_input(deployment) for deployment in deployments},
        "model_name",
    )
    run.table("scored_input", lambda: scored_df)
    register_table(
        run.spark, table_name, run.path("scored_input"), "parquet", scored_df.schema
    )


def _collect_row_counts(
    snapshot: WindowedRows,
    scored_df: DataFrame,
    query: WindowedQuery,
    windows: Mapping[str, DateWindow],
) -> dict[str, dict[str, int]]:
    is_rejected = (
        col(query.entity_column).isNull()
        | col(query.order_column or query.entity_column).isNull()
    )
    window_filters = (snapshot.falls_in[window] for window in windows.values())
    input_counts = snapshot.rows.agg(
        *(
            array(count_if(cond), count_if(cond & is_rejected))
            for cond in window_filters
        )
    ).first()
    counts_df = scored_df.groupBy("model_name").agg(
        array(count("*"), count_if(col("y_pred").isNull()))
    )
    log_counts = dict.fromkeys(windows, (0, 0)) | dict(
        collect_bounded(counts_df, "models")
    )
    return {
        name: {
            "n_input": n_input,
            "n_rejected": n_rejected,
            "n_duplicates": n_input - n_rejected - n_logged,
            "n_logged": n_logged,
            "n_unscored": n_unscored,
        }
        for (name, (n_logged, n_unscored)), (n_input, n_rejected) in zip(
            log_counts.items(), input_counts, strict=True
        )
    }


def _skew_json(results_df: DataFrame) -> dict[str, str]:
    """Return a JSON report per model that maps each feature to its distance, threshold and anomaly flag."""
    reports = defaultdict(dict)
    for row in collect_bounded(results_df, "skew results"):
        reports[row.model_name][row.feature] = {
            name: row[name] for name in ("distance", "threshold", "anomaly")
        }
    return {
        name: json.dumps(report, sort_keys=True, separators=(",", ":"))
        for name, report in reports.items()
    }
