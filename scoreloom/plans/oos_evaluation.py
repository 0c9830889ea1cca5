"""Out-of-sample evaluation of logged predictions against ground truth."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from scoreloom.functions.metrics import (
    METRIC_NAMES,
    metric_by_name,
    metric_columns,
    metrics_json,
    example_count,
)
from scoreloom.functions.times import timestamp_literal
from scoreloom.models.versions import VERSION_COLUMNS
from scoreloom.operators.evaluation import pair_count_aggregates
from scoreloom.operators.frames import collect_bounded
from scoreloom.operators.history import with_baseline
from scoreloom.operators.matching import (
    EVALUATED_COLUMNS,
    first_labels_by_condition,
    ground_truth,
    match_truth_by_model,
    filter_by_model_windows,
)
from scoreloom.plans.parallel import run_in_parallel
from scoreloom.schemas import EXECUTION, UPDATE_KEYS
from scoreloom.settings import ModelSettings, reported_metrics
from scoreloom.sources.pairs import write_pairs
from scoreloom.sources.prediction_log import PredictionLog
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.sources.stores import Stores
from scoreloom.windows import DateWindow, utc_now


def evaluation_windows(
    models: Sequence[ModelSettings], base_date: date
) -> dict[str, DateWindow]:
    """Map each model name to the date window since its previous scheduled evaluation."""
    return {
        model.model_name: DateWindow.ending(base_date, model.schedule_frequency_day)
        for model in models
    }


def run_oos_evaluation(
    run: Run,
    stores: Stores,
    models: Sequence[ModelSettings],
    truth_query: WindowedQuery,
    base_date: date,
    only_eval_metrics: bool = False,
) -> JobResult:
    """Evaluate, per version, the predictions whose validity period falls within their model's window.

    Predictions are joined to the window's ground truth, and unlabelled entities are treated as negative. The
    pairs are written to the run folder and the labels are backfilled into the log. For each version with a
    training baseline, the metrics and baseline are appended to the history. The result has one row per version
    with binary (0/1) label pairs, containing their n_pairs, the four metrics, train_metrics and n_baselines.

    With `only_eval_metrics`, only each model's eval_metrics are recorded, accuracy accepts any integer labels,
    and models configured with an unknown metric are skipped. The result then has one row per version and metric,
    containing n_pairs (all of the version's pairs), n_measured (those used for the metric) and metric_value.
    """
    eligible_models = [
        model for model in models if not (only_eval_metrics and model.unknown_metrics)
    ]
    metric_names = reported_metrics(eligible_models, only_eval_metrics)
    windows = evaluation_windows(eligible_models, base_date)
    matched_df, truth_counts = _match_predictions(
        run, stores.predictions, truth_query, windows
    )
    pairs_df = matched_df.filter(col("entity_id").isNotNull())

    def record_metrics() -> tuple[DataFrame, list[Row]]:
        baselines_df = stores.train_metrics.read()
        metrics_df = run.table(
            "metrics",
            lambda: with_baseline(
                _aggregate_version_metrics(matched_df, only_eval_metrics), baselines_df
            ),
        )
        history_df = metrics_df.withColumns(
            {
                "written_at": timestamp_literal(utc_now()),
                "oos_metrics": metrics_json(metric_names),
            }
        )
        stores.oos_metrics.append(
            history_df.filter("has_metrics AND n_baselines > 0"), run.change("metrics")
        )
        return metrics_df.filter("has_metrics"), collect_bounded(metrics_df, "versions")

    (metrics_df, version_stats), _ = run_in_parallel(
        run.spark, record_metrics, lambda: write_pairs(run, pairs_df)
    )
    counts = _pair_counts(version_stats) | truth_counts
    counts["n_backfilled"] = run.once(
        "backfill", lambda: _backfill(run, stores.predictions, pairs_df, version_stats)
    )
    if only_eval_metrics:
        metric = col("metric")
        result_df = metrics_df.withColumn("metric", explode(metric_names)).select(
            *VERSION_COLUMNS,
            metric,
            "n_pairs",
            when(metric == "accuracy", col("n_whole"))
            .otherwise(col("n_binary"))
            .alias("n_measured"),
            metric_by_name(metric).alias("metric_value"),
        )
    else:
        n_pairs = col("n_binary").alias("n_pairs")
        result_df = metrics_df.select(
            *VERSION_COLUMNS, n_pairs, *METRIC_NAMES, "train_metrics", "n_baselines"
        )
    return run.finish(
        JobResult(
            result_df,
            counts,
            *_collect_errors_and_warnings(models, windows, version_stats, counts),
        )
    )


def _match_predictions(
    run: Run,
    log: PredictionLog,
    query: WindowedQuery,
    windows: Mapping[str, DateWindow],
) -> tuple[DataFrame, dict[str, int]]:
    """Return the predictions joined to their ground truth, along with counts of unused ground truth rows.

    Without a shared scan, the query returns a row once per window that contains it, and each copy is counted.
    """
    outcomes = query.select(run.spark, windows.values())
    truth_df = ground_truth(
        outcomes.rows, query.entity_column, query.order_column, *outcomes.markers
    )
    conditions = outcomes.falls_in.values()
    has_entity_id = col("entity_id").isNotNull()
    n_windows = sum(
        (bool_or(condition).cast("int") for condition in conditions), lit(0)
    )
    agg_exprs = count("*").alias("n_rows"), (
        lit(1) if query.shared_scan else n_windows
    ).alias("n_used")
    labels_df, counts = run.counted_table(
        "truths",
        lambda: first_labels_by_condition(truth_df, conditions, *agg_exprs),
        n_duplicate_truths=when(has_entity_id, col("n_rows") - col("n_used")),
        n_truths_without_id=when(~has_entity_id, col("n_rows")),
    )
    window_indices = {
        name: list(outcomes.falls_in).index(window) for name, window in windows.items()
    }
    predictions_df = filter_by_model_windows(log.read_since(windows), windows).select(
        *EVALUATED_COLUMNS
    )
    return (
        run.table(
            "pairs_by_version",
            lambda: match_truth_by_model(predictions_df, labels_df, window_indices),
        ),
        counts,
    )


def _aggregate_version_metrics(
    matched_df: DataFrame, allow_non_binary: bool
) -> DataFrame:
    """Compute each version's metrics and the statistics for the report and backfill in a single aggregation."""
    has_entity_id = col("entity_id").isNotNull()
    counts_df = (
        matched_df.withColumn("y_pred", when(has_entity_id, col("y_pred")))
        .groupBy(*VERSION_COLUMNS)
        .agg(
            *pair_count_aggregates(),
            count_if(has_entity_id).alias("n_pairs"),
            count_if(~has_entity_id).alias("n_without_id"),
            collect_set(when(has_entity_id, col(EXECUTION).cast("date"))).alias("days"),
        )
    )
    derived_columns = {
        **metric_columns(),
        "n_binary": example_count(),
        "has_metrics": example_count() > 0,
    }
    if allow_non_binary:
        accuracy = coalesce(try_divide("n_equal", "n_whole"), lit(0.0))
        derived_columns |= {"accuracy": accuracy, "has_metrics": col("n_pairs") > 0}
    return counts_df.withColumns(derived_columns)


def _backfill(
    run: Run, log: PredictionLog, pairs_df: DataFrame, version_stats: Sequence[Row]
) -> int:
    """Backfill y_actual in the log. Each model has one label per entity, so no conflict check or staging is needed."""
    labels_df = pairs_df.groupBy(*UPDATE_KEYS).agg(F.max("y_actual").alias("truth"))
    partitions = {(day, row.model_name) for row in version_stats for day in row.days}
    return log.update(
        labels_df,
        UPDATE_KEYS,
        {"y_actual": col("truth")},
        partitions,
        run.change("backfill"),
    )


def _pair_counts(version_stats: Sequence[Row]) -> dict:
    n_pairs = sum(
        (Counter({row.model_name: row.n_pairs}) for row in version_stats), Counter()
    )
    return {
        "n_pairs": dict(n_pairs),
        "n_unusable_labels": sum(row.n_pairs - row.n_binary for row in version_stats),
        "n_predictions_without_id": sum(row.n_without_id for row in version_stats),
    }


def _collect_errors_and_warnings(
    models: Sequence[ModelSettings],
    windows: Mapping[str, DateWindow],
    version_stats: Sequence[Row],
    counts: Mapping,
) -> tuple[list[str], list[str]]:
    """Return the sorted errors and warnings for the run report."""
    errors = [
        f"{name}: no predictions in the evaluation window"
        for name in windows
        if name not in counts["n_pairs"]
    ]
    errors += [
        f"{m.model_name}: unknown metrics {m.unknown_metrics}"
        for m in models
        if m.unknown_metrics
    ]
    warnings = []
    for row in version_stats:
        version = f"{row.model_name} version {row.model_version_id}"
        if row.has_metrics and row.n_baselines > 1:
            warnings.append(
                f"{version}: {row.n_baselines} training baselines; using the latest"
            )
        if row.has_metrics and not row.n_baselines:
            errors.append(
                f"{version}: no training baseline, so its metrics were not recorded"
            )
    if counts["n_duplicate_truths"]:
        warnings.append(
            f"{counts['n_duplicate_truths']} ground truth rows repeat an entity; the first one counts"
        )
    return sorted(errors), sorted(warnings)
