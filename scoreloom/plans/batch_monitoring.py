"""Batch input monitoring: training-serving skew, drift from the previous batch and attribution skew."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from scoreloom.features import Features
from scoreloom.models import Deployment, LinearModel
from scoreloom.operators.alerts import (
    DRIFT_TOLERANCE,
    check_distances,
    build_threshold_table,
)
from scoreloom.operators.attribution import (
    explained_attribution_skew,
    term_attribution_skew,
)
from scoreloom.operators.distances import feature_distances, pair_counts
from scoreloom.operators.distributions import sum_counts, value_counts
from scoreloom.operators.frames import collect_bounded, union_with_label, union_all
from scoreloom.operators.shapley import sampled_shapley
from scoreloom.operators.skew import compute_baseline_skew
from scoreloom.plans.parallel import run_in_parallel
from scoreloom.settings import ModelSettings
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.sql_inputs import WindowedQuery, WindowedRows
from scoreloom.windows import DateWindow

CHECK_COLUMNS = ("model_name", "feature", "distance", "threshold", "anomaly")


def scoring_windows(
    models: Sequence[ModelSettings], base_date: date
) -> dict[str, DateWindow]:
    """Map each model name to its input date window for `base_date`."""
    return {
        model.model_name: DateWindow.ending(base_date, model.window_len_day)
        for model in models
    }


class BatchMonitor:
    """Monitors each model's batch for one base date. Only `features` are compared, never IDs or the target.

    Each dataset is read once for all models, and its value counts are persisted in the run directory. Every
    check writes a results table and an alerts table. Pass `batch` to reuse an existing input snapshot.
    """

    def __init__(
        self,
        run: Run,
        models: Sequence[ModelSettings],
        features: Features,
        query: WindowedQuery,
        training: DataFrame,
        base_date: date,
        batch: WindowedRows | None = None,
    ):
        self.run = run
        self.models = models
        self.features = features
        self.query = query
        self.training = training
        self.windows = scoring_windows(models, base_date)
        self.batch = (
            query.select(run.spark, self.windows.values(), features)
            if batch is None
            else batch
        )

    @cached_property
    def training_counts(self) -> DataFrame:
        return self.run.table(
            "training_statistics", lambda: value_counts(self.training, self.features)
        )

    @cached_property
    def batch_counts(self) -> DataFrame:
        return self.run.table(
            "batch_statistics", lambda: self._counts_by_model(self.batch, self.windows)
        )

    @cached_property
    def previous_counts(self) -> DataFrame:
        monitored_names = (
            model.model_name for model in self.models if model.drift_thresholds
        )
        windows = {name: self.windows[name].previous() for name in monitored_names}
        previous_batch = self.query.select(
            self.run.spark, windows.values(), self.features
        )
        return self.run.table(
            "previous_batch_statistics",
            lambda: self._counts_by_model(previous_batch, windows),
        )

    def skew(self, every_feature: bool = False) -> DataFrame:
        """Check for skew against the training data. `every_feature` includes features without a threshold."""
        defaults = dict.fromkeys(self.features) if every_feature else {}
        thresholds = {
            model.model_name: defaults | model.batch_skew_thresholds(self.features)
            for model in self.models
        }

        def build_results() -> DataFrame:
            count_dfs = run_in_parallel(
                self.run.spark, lambda: self.training_counts, lambda: self.batch_counts
            )
            distances = compute_baseline_skew(*count_dfs, self.features, ["model_name"])
            return check_distances(
                build_threshold_table(self.run.spark, thresholds, self.features),
                distances,
            )

        return self._record("skew", build_results)

    def drift(self) -> DataFrame:
        """Check for drift against the window of the same length that ends the day before this one starts."""
        thresholds = {model.model_name: model.drift_thresholds for model in self.models}

        def build_results() -> DataFrame:
            count_dfs = run_in_parallel(
                self.run.spark, lambda: self.previous_counts, lambda: self.batch_counts
            )
            distances = feature_distances(
                pair_counts(*count_dfs), self.features, ["model_name"]
            )
            return check_distances(
                build_threshold_table(self.run.spark, thresholds, self.features),
                distances,
                DRIFT_TOLERANCE,
            )

        return self._record("drift", build_results)

    def attribution_skew(self, deployments: Sequence[Deployment]) -> DataFrame:
        """Check for feature attribution skew, using terms for linear models and Shapley values otherwise."""
        monitored = [
            deployment
            for deployment in deployments
            if deployment.settings.attrib_skew_thresholds
        ]
        linear = [
            deployment
            for deployment in monitored
            if isinstance(deployment.model, LinearModel)
        ]

        def build_results() -> DataFrame:
            skew_dfs = [
                term_attribution_skew(
                    self.training_counts, self.batch_counts, linear, self.features
                )
            ]
            skew_dfs += [
                self._explained_skew(deployment)
                for deployment in monitored
                if deployment not in linear
            ]
            return union_all(skew_dfs).filter(col("threshold").isNotNull())

        return self._record("attribution", build_results)

    def check_all(self, deployments: Sequence[Deployment]) -> JobResult:
        """Run all three checks, union the results with a `check` column and report each anomaly as a warning."""
        checks = {
            "skew": self.skew(),
            "drift": self.drift(),
            "attribution": self.attribution_skew(deployments),
        }
        results_df = union_with_label(
            {name: df.select(*CHECK_COLUMNS) for name, df in checks.items()}, "check"
        )
        warnings = sorted(
            f"{row.model_name}: {row.check} of {row.feature} is {row.distance:.4f}, above {row.threshold}"
            for row in collect_bounded(results_df.filter("anomaly"), "anomalies")
        )
        return self.run.finish(
            JobResult(results_df, {"n_anomalies": len(warnings)}, warnings=warnings)
        )

    def _explained_skew(self, deployment: Deployment) -> DataFrame:
        batch_df = self.batch.of(self.windows[deployment.name])
        attribution_dfs = (
            sampled_shapley(
                df, deployment.model, df.columns, baseline=self.features.baseline
            )
            for df in (self.training, batch_df)
        )
        return explained_attribution_skew(
            *attribution_dfs, deployment.settings, deployment.model.features
        )

    def _counts_by_model(
        self, batch: WindowedRows, windows: Mapping[str, DateWindow]
    ) -> DataFrame:
        """Count values per model, pre-aggregating by day so that overlapping windows replicate counts, not rows."""
        daily_counts = value_counts(batch.rows, self.features, batch.markers)
        models = batch.labels((lit(name), window) for name, window in windows.items())
        return sum_counts(
            daily_counts.withColumn(
                "model_name", explode(models.cast("array<string>"))
            ),
            ["model_name"],
        )

    def _record(
        self, check_name: str, build_results: Callable[[], DataFrame]
    ) -> DataFrame:
        results_df = self.run.table(f"{check_name}_results", build_results)
        self.run.table(f"{check_name}_alerts", lambda: results_df.filter("anomaly"))
        return results_df
