"""A monitor that evaluates skew for each daily window after it closes, using only on-time requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from scoreloom.features import Features
from scoreloom.operators.alerts import (
    Thresholds,
    check_distances,
    build_threshold_table,
)
from scoreloom.operators.requests import (
    WINDOW_KEYS,
    arrived_late,
    window_statistics,
    with_monitoring_window,
)
from scoreloom.operators.skew import Baseline
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.checks import SkewCheck
from scoreloom.streaming.jobs import (
    DAY_COLUMN,
    Days,
    RequestJob,
    upsert_counts,
    collect_distinct_days,
)
from scoreloom.streaming.monitor import STATISTICS_SCHEMA

_COUNT_COLUMNS = ["n_on_time", "n_late"]


class ClosedWindowMonitor(RequestJob):
    """Evaluates daily windows, which close `grace` after they end. Requests received from then on only add to n_late.

    Results depend only on stored timestamps, not on file order or micro-batch size: the watermark is based on the
    latest received_at, and days are evaluated after the backlog has been read. A window without values has a null
    distance. If the log delivers more requests for a closed day, that day's results are recomputed.
    """

    def __init__(
        self,
        run: Run,
        features: Features,
        baseline: DataFrame,
        thresholds: Thresholds,
        grace: timedelta,
    ):
        super().__init__(run)
        self.features = features
        self.thresholds = thresholds
        self.grace = grace
        self.baseline = Baseline(baseline, features, WINDOW_KEYS)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.statistics = self.daily_table("statistics", STATISTICS_SCHEMA)
        self.traffic = self.daily_table(
            "traffic",
            f"model_name string, window_start timestamp_ntz, {counts_ddl}, last_arrival timestamp_ntz",
        )
        self.results = self.daily_table(
            "skew_results", f"{SkewCheck.columns}, {counts_ddl}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = with_monitoring_window(stream_df).withColumn(
            "late", arrived_late(self.grace)
        )
        on_time_instances = when(~col("late"), col("instances")).alias("instances")
        return flagged_df.select(
            "request_id", *WINDOW_KEYS, "received_at", "late", on_time_instances
        )

    def absorb(self, requests_df: DataFrame, days: Days, change: ChangeId) -> None:
        is_late = col("late")
        upsert_counts(
            self.statistics,
            window_statistics(requests_df.filter(~is_late), self.features),
            ["n"],
            days,
            change,
        )
        traffic_df = requests_df.groupBy(*WINDOW_KEYS).agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            F.max("received_at").alias("last_arrival"),
        )
        self.traffic.append(traffic_df, change)

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self.close_days()

    def close_days(self) -> None:
        """Evaluate closed days whose results are missing or stale. Call this when the stream has no backlog."""
        traffic_df = self.traffic.read()
        last_arrival, n_requests = traffic_df.agg(
            F.max("last_arrival"), F.sum(col("n_on_time") + col("n_late"))
        ).first()
        if last_arrival is None:
            return
        closed_windows = traffic_df.filter(
            col(DAY_COLUMN) < (last_arrival - self.grace).date()
        ).groupBy(*WINDOW_KEYS)
        counts_df = closed_windows.agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        monitored_df = counts_df.join(
            build_threshold_table(self.run.spark, self.thresholds, self.features),
            "model_name",
        )
        if days := collect_distinct_days(
            monitored_df.join(
                self.results.read(), [*WINDOW_KEYS, *_COUNT_COLUMNS], "left_anti"
            )
        ):
            distances_df = self.baseline.skew_of(self.statistics.read(days))
            checks_df = check_distances(
                monitored_df.filter(col(DAY_COLUMN).isin(days)), distances_df
            )
            self.results.replace(
                checks_df.join(counts_df, list(WINDOW_KEYS)),
                self.run.change("close", n_requests),
                days,
            )
