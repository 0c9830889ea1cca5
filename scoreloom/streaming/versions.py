"""Skew monitoring across deployments: each request is evaluated against the model version that served it."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoreloom.features import Features
from scoreloom.models import ModelVersion
from scoreloom.operators.alerts import (
    DRIFT_TOLERANCE,
    build_threshold_table,
    with_anomaly,
)
from scoreloom.operators.distances import categorical_counts
from scoreloom.operators.frames import local_frame
from scoreloom.operators.requests import window_statistics
from scoreloom.operators.skew import Baseline
from scoreloom.settings import ModelSettings
from scoreloom.sources.baselines import VERSION_KEY, FeatureBaselines, json_checksum
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.jobs import (
    DAY_COLUMN,
    Days,
    RequestJob,
    upsert_counts,
    collect_distinct_days,
)

_VERSION_SCHEMA = "model_name string, model_version_id string"
_RESULT_SCHEMA = f"""
    {_VERSION_SCHEMA}, feature string, n_training bigint, n_serving bigint, distance double, threshold double, anomaly boolean
"""
_WINDOW_KEY = [*VERSION_KEY, DAY_COLUMN]


class VersionMonitor(RequestJob):
    """Computes daily training-serving skew and alerts for each version against its own training baseline.

    After a deployment, reopen the same run with the new version added to `versions`. Requests for unlisted
    versions are still counted, and are evaluated once their version is added.
    """

    def __init__(
        self,
        run: Run,
        features: Features,
        models: Sequence[ModelSettings],
        versions: Sequence[ModelVersion],
        baselines: FeatureBaselines,
    ):
        super().__init__(run)
        self.features = features
        self.models = models
        self.baselines = baselines
        self.versions = sorted(version.key for version in versions)
        self.statistics = self.daily_table(
            "statistics",
            f"{_VERSION_SCHEMA}, feature string, feature_value string, n bigint",
        )
        self.results = self.daily_table("skew_results", _RESULT_SCHEMA)
        self.alerts = self.daily_table("skew_alerts", _RESULT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.filter(
            col("model_name").isin([model.model_name for model in self.models])
        )
        return requests.select(
            "request_id",
            *VERSION_KEY,
            col("logging_time").cast("date").alias(DAY_COLUMN),
            "instances",
        )

    def absorb(self, requests: DataFrame, days: Days, change_id: ChangeId) -> None:
        upsert_counts(
            self.statistics,
            window_statistics(requests, self.features, _WINDOW_KEY),
            ["n"],
            days,
            change_id,
        )
        self._judge(days, change_id)

    def catch_up(self, stream: DataFrame) -> None:
        step = f"deployment_{json_checksum(self.versions)}"
        pending_checks = self._monitored(self.statistics.read()).join(
            self.results.read(), _WINDOW_KEY, "left_anti"
        )
        if backfill_days := self.run.once(
            step, lambda: list(map(str, collect_distinct_days(pending_checks)))
        ):
            self._judge(backfill_days, self.run.change(step))
        super().catch_up(stream)

    def n_unregistered(self) -> int:
        """Count requests to the configured models that reference an unregistered version."""
        unregistered_df = _filter_request_counts(self.statistics.read()).join(
            self._registered(), list(VERSION_KEY), "left_anti"
        )
        return unregistered_df.agg(F.sum("n")).first()[0] or 0

    @cached_property
    def _training(self) -> Baseline:
        return Baseline(
            self.baselines.read(self.versions, self.features),
            self.features,
            _WINDOW_KEY,
        )

    def _judge(self, days: Days, change_id: ChangeId) -> None:
        statistics = self.statistics.read(days)
        serving_totals = (
            categorical_counts(statistics)
            .groupBy(*_WINDOW_KEY, "feature")
            .agg(F.sum("n").alias("n"))
        )
        checks = self._monitored(statistics)
        for totals, join_keys, count_column in [
            (self._training.totals, VERSION_KEY, "n_training"),
            (serving_totals, _WINDOW_KEY, "n_serving"),
        ]:
            checks = checks.join(
                totals.withColumnRenamed("n", count_column),
                [*join_keys, "feature"],
                "left",
            ).fillna(0, count_column)
        distances = self._training.skew_of(statistics)
        checks = with_anomaly(
            checks.join(distances, [*_WINDOW_KEY, "feature"], "left"), DRIFT_TOLERANCE
        )
        self.results.replace(checks, change_id, days)
        self.alerts.replace(self.results.read(days).filter("anomaly"), change_id, days)

    def _monitored(self, statistics: DataFrame) -> DataFrame:
        thresholds = {
            model.model_name: model.online_skew_thresholds(self.features)
            for model in self.models
        }
        windows = (
            _filter_request_counts(statistics)
            .join(self._registered(), list(VERSION_KEY), "left_semi")
            .select(*_WINDOW_KEY)
        )
        return windows.join(
            build_threshold_table(self.run.spark, thresholds, self.features),
            "model_name",
        )

    def _registered(self) -> DataFrame:
        return local_frame(self.run.spark, self.versions, _VERSION_SCHEMA)


def _filter_request_counts(statistics: DataFrame) -> DataFrame:
    return statistics.filter(col("feature").isNull())
