"""Endpoint monitoring: statistics, check results and alerts for online traffic, per model and window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.operators.requests import (
    WINDOW_KEYS,
    sample_requests,
    window_statistics,
    with_monitoring_window,
)
from scoreloom.settings import ModelSettings
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.checks import Check
from scoreloom.streaming.jobs import (
    DAY_COLUMN,
    Days,
    RequestJob,
    upsert_counts,
    shift_days,
)

STATISTICS_SCHEMA = "model_name string, window_start timestamp_ntz, feature string, feature_value string, n bigint"


class EndpointMonitor(RequestJob):
    """Maintains value counts per window and derives each check's results and alerts from them.

    If `models` is given, only their requests are read and each model uses its own window interval. Otherwise,
    all models use daily windows. `sample_rate` is the fraction of requests to read; None uses each model's rate.
    Late requests cause the affected results to be recomputed, which can also retract an alert.
    """

    def __init__(
        self,
        run: Run,
        features: Features,
        models: Sequence[ModelSettings] | None = None,
        checks: Sequence[Check] = (),
        sample_rate: float | None = 1.0,
    ):
        super().__init__(run)
        self.features = features
        self.models = models
        self.checks = checks
        self.sample_rate = sample_rate
        self.statistics = self.daily_table("statistics", STATISTICS_SCHEMA)
        self._results = {
            check.name: self.daily_table(f"{check.name}_results", check.columns)
            for check in checks
        }
        self._alerts = {
            check.name: self.daily_table(f"{check.name}_alerts", check.columns)
            for check in checks
        }

    def results(self, check: Check) -> DataFrame:
        return self._results[check.name].read()

    def alerts(self, check: Check) -> DataFrame:
        return self._alerts[check.name].read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        settings = {model.model_name: model for model in self.models or []}
        if self.models is not None:
            stream = stream.filter(col("model_name").isin(list(settings)))
        if self.sample_rate is None:
            stream = sample_requests(
                stream, {name: model.sample_rate for name, model in settings.items()}
            )
        else:
            stream = sample_requests(stream, {}, self.sample_rate)
        intervals = {
            name: model.monitor_interval_hrs for name, model in settings.items()
        }
        stored_intervals = self.run.once("intervals", lambda: intervals)
        if changed_models := [
            name
            for name, hours in intervals.items()
            if stored_intervals.get(name, hours) != hours
        ]:
            raise ConfigError(
                f"the stored statistics of {changed_models} have another interval; start a new run"
            )
        return with_monitoring_window(stream, intervals).select(
            "request_id", *WINDOW_KEYS, "instances"
        )

    def absorb(self, requests: DataFrame, days: Days, change_id: ChangeId) -> None:
        upsert_counts(
            self.statistics,
            window_statistics(requests, self.features),
            ["n"],
            days,
            change_id,
        )
        for check in self.checks:
            affected_days = shift_days(days, range(check.reach_days + 1))
            statistics = self.statistics.read(
                shift_days(affected_days, range(-check.reach_days, 1))
            )
            results = check(statistics).withColumn(
                DAY_COLUMN, col("window_start").cast("date")
            )
            results_table = self._results[check.name]
            results_table.replace(
                results.filter(col(DAY_COLUMN).isin(affected_days)),
                change_id,
                affected_days,
            )
            self._alerts[check.name].replace(
                results_table.read(affected_days).filter("anomaly"),
                change_id,
                affected_days,
            )
