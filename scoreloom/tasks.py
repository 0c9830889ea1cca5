"""Entry point for all jobs: runs a task type with the given configuration and returns its result."""

import zlib
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.config import Config
from scoreloom.errors import ConfigError, NotReadyError
from scoreloom.models import Deployment, LinearModel
from scoreloom.models.versions import default_deployments
from scoreloom.operators.frames import union_with_label, union_all
from scoreloom.plans.batch_monitoring import CHECK_COLUMNS, BatchMonitor
from scoreloom.plans.batch_prediction import run_batch_prediction
from scoreloom.plans.oos_evaluation import evaluation_windows, run_oos_evaluation
from scoreloom.plans.preflight import (
    Readiness,
    check_batch_prediction,
    check_evaluation,
    check_training,
)
from scoreloom.plans.release import release_models
from scoreloom.plans.training import run_training
from scoreloom.schemas import request_log_schema
from scoreloom.settings import ModelSettings
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.stores import Stores
from scoreloom.streaming.checks import AttributionCheck, DriftCheck, SkewCheck
from scoreloom.streaming.explained import ExplainedAttributionMonitor
from scoreloom.streaming.jobs import DAY_COLUMN, read_stream
from scoreloom.streaming.monitor import EndpointMonitor
from scoreloom.streaming.versions import VersionMonitor
from scoreloom.windows import resolve_date


def run_task(
    spark: SparkSession,
    config: Config,
    task_type: str,
    base_date: date | str | None = None,
    run_id: str | None = None,
    replace_day: bool = False,
) -> JobResult:
    """Validate the input and run the `task_type` job for the models that are ready. Raise if none are.

    `base_date` defaults to today. Passing an existing `run_id` resumes that run with its original base date,
    models and default versions. If `replace_day` is set, batch prediction overwrites its models' logged
    predictions for the base date instead of appending to them.
    """
    if task_type not in _JOBS:
        raise ConfigError(f"unknown task type {task_type!r}; choose from {list(_JOBS)}")
    resolved_date = resolve_date(base_date)
    for name, path in config.views.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    run = Run(
        spark, config.runs_folder, run_id or default_run_id(task_type, resolved_date)
    )
    stores = Stores(spark, config.store_folder)
    models = stores.registry.configure(
        config.models, run.change(f"configure-{uuid4().hex}")
    )
    task = _Task(run, config, stores, models, resolved_date, replace_day)

    plan = run.once("plan", lambda: task.plan(task_type))
    if plan["task_type"] != task_type or (
        base_date and plan["base_date"] != resolved_date.isoformat()
    ):
        raise ConfigError(
            f"run {run.id} is the {plan['task_type']} of {plan['base_date']}; choose another run id"
        )
    if task_type != "endpoint_monitoring":
        task = task.following(plan)
    result = _JOBS[task_type](task)
    return replace(result, errors=[*plan["skipped"], *result.errors])


def default_run_id(task_type: str, base_date: date) -> str:
    """Return a unique run ID for batch jobs, or a fixed ID for endpoint monitoring so that it always resumes."""
    return (
        task_type
        if task_type == "endpoint_monitoring"
        else f"{task_type}-{base_date}-{uuid4().hex[:8]}"
    )


@dataclass(frozen=True)
class _Task:
    run: Run
    config: Config
    stores: Stores
    models: list[ModelSettings]
    base_date: date
    replace_day: bool

    def plan(self, task_type: str) -> dict:
        """Build the run plan, which is persisted when the run first starts."""
        not_ready = {
            check.model_name: check.status
            for check in self._preflight(task_type)
            if check.status != "ready"
        }
        skip_reasons = [
            f"{name}: not started, {status}" for name, status in not_ready.items()
        ]
        default_versions = {
            m.model_name: m.default_version_id
            for m in self.models
            if m.model_name not in not_ready
        }
        if not default_versions:
            raise NotReadyError("; ".join(skip_reasons) or "no model is configured")
        return {
            "task_type": task_type,
            "base_date": str(self.base_date),
            "defaults": default_versions,
            "skipped": skip_reasons,
        }

    def following(self, plan: dict) -> "_Task":
        default_versions = plan["defaults"]
        planned_models = (
            model for model in self.models if model.model_name in default_versions
        )
        models = [
            replace(model, default_version_id=default_versions[model.model_name])
            for model in planned_models
        ]
        return replace(self, models=models, base_date=resolve_date(plan["base_date"]))

    def training(self) -> JobResult:
        def train(model: ModelSettings) -> JobResult:
            run = self.run.child(f"{zlib.crc32(model.model_name.encode()):08x}")
            config = self.config
            return run_training(
                run,
                self.stores,
                model,
                config.training,
                config.features,
                config.only_eval_metrics,
            )

        results = {model.model_name: train(model) for model in self.models}
        counts = {name: result.counts for name, result in results.items()}
        errors = [error for result in results.values() for error in result.errors]
        warnings = [
            warning for result in results.values() for warning in result.warnings
        ]
        results_df = union_all(result.rows for result in results.values())
        return self.run.finish(JobResult(results_df, counts, errors, warnings))

    def release(self) -> JobResult:
        model_folders = self.config.release.model_folders
        test_folder = self.config.release.test_folder
        candidate_models = [
            model for model in self.models if model.model_name in model_folders
        ]
        return release_models(
            self.run,
            self.stores,
            candidate_models,
            model_folders,
            self.config.features,
            test_folder,
        )

    def batch_prediction(self) -> JobResult:
        return run_batch_prediction(
            self.run,
            self.stores.predictions,
            self._deployments(),
            self.config.features,
            self.config.scoring_input,
            self.base_date,
            self._training_rows() if self.config.training else None,
            self.replace_day,
            self.config.destination_table,
        )

    def oos_evaluation(self) -> JobResult:
        query = self.config.ground_truth
        only_eval_metrics = self.config.only_eval_metrics
        return run_oos_evaluation(
            self.run, self.stores, self.models, query, self.base_date, only_eval_metrics
        )

    def batch_monitoring(self) -> JobResult:
        features = self.config.features
        query = self.config.scoring_input
        monitor = BatchMonitor(
            self.run,
            self.models,
            features,
            query,
            self._training_rows(),
            self.base_date,
        )
        return monitor.check_all(self._deployments())

    def endpoint_monitoring(self) -> JobResult:
        """Evaluate new requests against the training baselines of the current default versions."""
        features = self.config.features
        source = self.config.request_log
        deployments = self._deployments()
        stream = read_stream(
            self.run.spark,
            source.folder,
            request_log_schema(source.entity_column, features),
        )
        default_versions = [
            (model.model_name, model.default_version_id or "") for model in self.models
        ]
        baselines = self.stores.feature_baselines
        counts = {}
        baselines.ensure_from(default_versions, features, self._training_rows())
        baseline = baselines.read(default_versions, features).drop("model_version_id")

        linear_deployments = [
            d for d in deployments if isinstance(d.model, LinearModel)
        ]
        checks = [
            DriftCheck(self.models, features),
            AttributionCheck(linear_deployments, features, baseline),
        ]
        if not source.by_version:
            checks.append(SkewCheck(self.models, features, baseline))
        monitor = EndpointMonitor(
            self.run, features, self.models, checks, sample_rate=None
        )
        monitor.catch_up(stream)
        results = [(check.name, monitor.results(check)) for check in checks]

        if source.by_version:
            versions = self.stores.registry.versions()
            version_monitor = VersionMonitor(
                self.run.child("versions"), features, self.models, versions, baselines
            )
            version_monitor.catch_up(stream)
            window_start = col(DAY_COLUMN).cast("timestamp_ntz")
            results.append(
                (
                    "skew",
                    version_monitor.results.read().withColumn(
                        "window_start", window_start
                    ),
                )
            )
            counts["n_unregistered"] = version_monitor.n_unregistered()
        if nonlinear_deployments := [
            d
            for d in deployments
            if d.settings.attrib_skew_thresholds and d not in linear_deployments
        ]:
            run = self.run.child("explained")
            attribution_monitor = ExplainedAttributionMonitor(
                run,
                features,
                nonlinear_deployments,
                self._training_rows(),
                sampled=True,
            )
            attribution_monitor.catch_up(stream)
            results.append(("attribution", attribution_monitor.results.read()))
            counts |= attribution_monitor.n_unexplained()

        results_df = union_all(
            union_with_label({name: df.select("window_start", *CHECK_COLUMNS)}, "check")
            for name, df in results
        )
        attribution_models = {
            model.model_name for model in self.models if model.attrib_skew_thresholds
        }
        undeployed_models = sorted(
            attribution_models.difference(d.name for d in deployments)
        )
        warnings = [
            f"{name}: online attribution skew needs a default version"
            for name in undeployed_models
        ]
        return JobResult(
            results_df,
            {"n_anomalies": results_df.filter("anomaly").count()} | counts,
            warnings=warnings,
        )

    def _preflight(self, task_type: str) -> list[Readiness]:
        if task_type == "training":
            return check_training(self.models, self._training_rows())
        if task_type == "batch_prediction":
            deployed_models = [deployment.name for deployment in self._deployments()]
            query = self.config.scoring_input
            return check_batch_prediction(
                self.run.spark, self.models, deployed_models, query, self.base_date
            )
        if task_type == "oos_evaluation":
            predictions = self.stores.predictions.read_since(
                evaluation_windows(self.models, self.base_date)
            )
            return check_evaluation(self.models, predictions, self.base_date)
        return []

    def _deployments(self) -> list[Deployment]:
        return default_deployments(self.models, self.stores.registry.versions())

    def _training_rows(self) -> DataFrame:
        return self.run.spark.sql(self.config.training.sql)


_JOBS = {
    "training": _Task.training,
    "release": _Task.release,
    "batch_prediction": _Task.batch_prediction,
    "oos_evaluation": _Task.oos_evaluation,
    "batch_monitoring": _Task.batch_monitoring,
    "endpoint_monitoring": _Task.endpoint_monitoring,
}
