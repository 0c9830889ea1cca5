"""Preflight checks that fail fast on an invalid name or date before a long-running job starts.

Each check returns one row per model with model_name, task_type, min_date, max_date, n_input and status.
The status is 'unknown_metric', 'no_model', 'no_input' or 'ready'.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from scoreloom.operators.frames import collect_bounded
from scoreloom.operators.matching import filter_by_model_windows
from scoreloom.plans.batch_monitoring import scoring_windows
from scoreloom.plans.oos_evaluation import evaluation_windows
from scoreloom.settings import ModelSettings
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.windows import DateWindow

READINESS_SCHEMA = "model_name string, task_type string, min_date date, max_date date, n_input bigint, status string"


class Readiness(NamedTuple):
    model_name: str
    task_type: str
    min_date: date | None
    max_date: date | None
    n_input: int
    status: str


def check_training(
    models: Sequence[ModelSettings], examples_df: DataFrame
) -> list[Readiness]:
    """Check that each model has valid metric names and at least one training example."""
    row_counts = dict.fromkeys(
        (model.model_name for model in models), examples_df.count()
    )
    return _build_readiness(
        "training", models, {}, row_counts, _find_metric_errors(models)
    )


def check_batch_prediction(
    spark: SparkSession,
    models: Sequence[ModelSettings],
    deployed_models: Collection[str],
    query: WindowedQuery,
    base_date: date,
) -> list[Readiness]:
    """Check that each model has a default version (is in `deployed_models`) and input rows in its scoring window."""
    if not models:
        return []
    windows = scoring_windows(models, base_date)
    inputs = query.select(spark, windows.values())
    counts = inputs.rows.agg(
        *(count_if(inputs.falls_in[window]) for window in windows.values())
    ).first()
    errors = {name: "no_model" for name in windows if name not in deployed_models}
    return _build_readiness(
        "batch_prediction",
        models,
        windows,
        dict(zip(windows, counts, strict=True)),
        errors,
    )


def check_evaluation(
    models: Sequence[ModelSettings], log_df: DataFrame, base_date: date
) -> list[Readiness]:
    """Check that each model has valid metric names and predictions whose validity period falls within its window."""
    windows = evaluation_windows(models, base_date)
    counts = collect_bounded(
        filter_by_model_windows(log_df, windows).groupBy("model_name").count(), "models"
    )
    return _build_readiness(
        "oos_evaluation", models, windows, dict(counts), _find_metric_errors(models)
    )


def _find_metric_errors(models: Sequence[ModelSettings]) -> dict[str, str]:
    return {
        model.model_name: "unknown_metric" for model in models if model.unknown_metrics
    }


def _build_readiness(
    task_type: str,
    models: Sequence[ModelSettings],
    windows: Mapping[str, DateWindow],
    row_counts: Mapping[str, int],
    errors: Mapping[str, str],
) -> list[Readiness]:
    def build_row(name: str) -> Readiness:
        bounds = (
            (windows[name].min_date, windows[name].max_date)
            if name in windows
            else (None, None)
        )
        n_input = row_counts.get(name, 0)
        return Readiness(
            name,
            task_type,
            *bounds,
            n_input,
            errors.get(name, "ready" if n_input else "no_input")
        )

    return [build_row(model.model_name) for model in models]
