"""Evaluate model versions on test files, record their baselines and select the default version."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, when

from scoreloom.features import Features
from scoreloom.functions.metrics import (
    METRIC_NAMES,
    metric_by_name,
    metrics_json,
    example_count,
    meets_threshold,
)
from scoreloom.functions.times import timestamp_literal
from scoreloom.models import Deployment, ModelVersion
from scoreloom.models.versions import VERSION_COLUMNS
from scoreloom.operators.evaluation import evaluate_versions
from scoreloom.operators.frames import collect_bounded, distinct_values, local_frame
from scoreloom.operators.history import BASELINE_KEYS, select_promotions
from scoreloom.operators.json_lines import (
    TEST_FILE_PREFIX,
    count_identical_lines,
    is_test_file,
    parse_lines,
)
from scoreloom.settings import ModelSettings, reported_metrics
from scoreloom.sources.registry import ModelRegistry
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.stores import Stores
from scoreloom.sources.tables import AtomicTable
from scoreloom.sources.text_files import read_lines
from scoreloom.windows import utc_now


def load_test_files(
    run: Run,
    folder: str,
    features: Features,
    prefix: str = TEST_FILE_PREFIX,
    counted: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid examples and malformed lines from JSON Lines files whose names start with `prefix`.

    The files are parsed once. Both results are persisted in the run's `test_set` table and include file_name.
    If `counted` is set, identical lines within a file are deduplicated and their count is stored in `n`.
    """

    def parse_test_files() -> DataFrame:
        lines_df = read_lines(run.spark, folder).filter(is_test_file(prefix))
        parsed_df = parse_lines(
            count_identical_lines(lines_df, "file_name") if counted else lines_df,
            features,
        )
        return parsed_df.withColumn("line", when(~col("well_formed"), col("line")))

    parsed_df = run.table("test_set", parse_test_files, partition_by=["well_formed"])
    is_valid = col("well_formed")
    return parsed_df.filter(is_valid).drop("well_formed", "line"), parsed_df.filter(
        ~is_valid
    ).drop("well_formed", *features, "y")


def gate_candidates(
    run: Run,
    stores: Stores,
    candidates: Sequence[Deployment],
    features: Features,
    test_folder: str,
    only_eval_metrics: bool = False,
    errors: Sequence[str] = (),
    warnings: Sequence[str] = (),
) -> JobResult:
    """Evaluate one version per model and make it the default if its target metric meets the threshold.

    Metrics are recorded whether or not a version passes, so it has a baseline if it is deployed later. Versions
    whose `status` is not 'ok' get no metrics and are not deployed. 'unscored' means some test lines got no score.

    With `only_eval_metrics`, only the model's eval_metrics are recorded, and the status can also be 'bad_metric'
    (a metric is unknown or the target metric is not listed) or 'no_input'. Otherwise, `deploy` is null for an
    unknown target metric. `errors` and `warnings` from earlier steps are included in the run report.
    """
    examples_df, malformed_df = load_test_files(
        run, test_folder, features, counted=True
    )
    models = {candidate.name: candidate.settings for candidate in candidates}
    metric_names = reported_metrics(models.values(), only_eval_metrics)

    def build_decisions() -> DataFrame:
        gate_config_df = local_frame(
            run.spark,
            [
                (
                    name,
                    m.target_metric,
                    m.target_metric_threshold,
                    m.default_version_id,
                    m.can_gate_on_eval_metrics,
                )
                for name, m in models.items()
            ],
            "model_name string, target_metric string, threshold double, old_default string, can_gate boolean",
        )
        n_test = example_count() + col("n_unscored")
        status = (
            when(~col("can_gate") & only_eval_metrics, "bad_metric")
            .when((n_test == 0) & only_eval_metrics, "no_input")
            .when(col("n_unscored") > 0, "unscored")
            .otherwise("ok")
        )
        is_ok = status == "ok"
        should_deploy = is_ok & meets_threshold(
            metric_by_name(col("target_metric")), col("threshold")
        )
        metrics_df = evaluate_versions(
            examples_df, [candidate.version for candidate in candidates]
        )
        return metrics_df.join(gate_config_df, "model_name").select(
            *VERSION_COLUMNS,
            status.alias("status"),
            n_test.alias("n_test"),
            "n_unscored",
            *(
                when(is_ok & array_contains(metric_names, name), col(name)).alias(name)
                for name in METRIC_NAMES
            ),
            should_deploy.alias("deploy"),
            when(should_deploy, col("model_version_id"))
            .otherwise(col("old_default"))
            .alias("default_version_id"),
        )

    decisions_df = run.table("decisions", build_decisions)
    _record_baselines(
        run,
        stores.train_metrics,
        decisions_df.filter(col("status") == "ok"),
        utc_now(),
        metric_names,
    )
    decisions = sorted(collect_bounded(decisions_df, "models"))
    new_defaults = {
        row.model_name: row.model_version_id for row in decisions if row.deploy
    }
    stores.registry.set_defaults(new_defaults, run.change("defaults"))

    gate_errors = [
        f"{row.model_name}: {error}"
        for row in decisions
        for error in _gate_errors(models[row.model_name], row)
    ]
    counts = {
        "n_malformed_lines": malformed_df.agg(F.sum("n")).first()[0] or 0,
        "n_deployed": len(new_defaults),
    }
    return run.finish(
        JobResult(decisions_df, counts, [*errors, *gate_errors], warnings)
    )


def record_missing_baselines(
    run: Run,
    history: AtomicTable,
    versions: Sequence[ModelVersion],
    examples_df: DataFrame,
    written_at: datetime,
) -> JobResult:
    """Evaluate versions missing from the training history and append a baseline for each that scores every example."""
    existing_keys = set(distinct_values(history.read(), *BASELINE_KEYS))
    missing = [
        version
        for version in versions
        if (version.model_id, version.model_version_id) not in existing_keys
    ]
    errors = []
    if missing:
        metrics_df = run.table(
            "evaluated", lambda: evaluate_versions(examples_df, missing)
        )
        is_fully_scored = col("n_unscored") == 0
        _record_baselines(run, history, metrics_df.filter(is_fully_scored), written_at)
        errors = sorted(
            f"{row.model_name} version {row.model_version_id}: gave {row.n_unscored} test lines no score"
            for row in collect_bounded(metrics_df.filter(~is_fully_scored), "versions")
        )
    return run.finish(
        JobResult(history.read(), {"n_appended": len(missing) - len(errors)}, errors)
    )


def promote_defaults(
    run: Run, registry: ModelRegistry, train_metrics_df: DataFrame
) -> JobResult:
    """Set each model's default to its newest version whose latest baseline passes the deployment gate."""
    configs_df = registry.config_table.read()
    versions_df = registry.version_table.read()
    decisions_df = run.table(
        "promotions",
        lambda: select_promotions(configs_df, versions_df, train_metrics_df),
    )
    new_defaults = dict(
        collect_bounded(
            decisions_df.filter("changed").select("model_name", "new_version_id"),
            "models",
        )
    )
    registry.set_defaults(new_defaults, run.change("defaults"))
    return run.finish(JobResult(decisions_df, {"n_changed": len(new_defaults)}))


def _record_baselines(
    run: Run,
    history: AtomicTable,
    metrics_df: DataFrame,
    written_at: datetime,
    metric_names: Column | None = None,
) -> None:
    baselines_df = metrics_df.withColumns(
        {
            "written_at": timestamp_literal(written_at),
            "metrics": metrics_json(metric_names),
        }
    )
    history.append(baselines_df, run.change("baselines"))


def _gate_errors(model: ModelSettings, decision: Row) -> Iterator[str]:
    unknown_target = (
        [] if model.target_metric in METRIC_NAMES else [model.target_metric]
    )
    if unknown_metrics := list(dict.fromkeys(model.unknown_metrics + unknown_target)):
        yield f"unknown metrics {unknown_metrics}"
    elif decision.status == "bad_metric":
        yield f"the target metric {model.target_metric} is not among its eval_metrics"
    if decision.status == "no_input":
        yield "there are no test lines"
    if decision.n_unscored:
        yield f"gave {decision.n_unscored} of {decision.n_test} test lines no score, so it was not gated"
