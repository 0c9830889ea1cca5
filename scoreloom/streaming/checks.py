"""The checks that the endpoint monitor can run on its window statistics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.features import Features
from scoreloom.models import Deployment
from scoreloom.operators.alerts import (
    DRIFT_TOLERANCE,
    check_distances,
    build_threshold_table,
    with_anomaly,
)
from scoreloom.operators.attribution import term_attribution_skew
from scoreloom.operators.distances import feature_distances, pair_with_previous
from scoreloom.operators.distributions import value_counts
from scoreloom.operators.requests import next_window_start
from scoreloom.operators.skew import Baseline
from scoreloom.settings import ModelSettings
from scoreloom.sources.runs import Run

WINDOW_KEY = ("model_name", "window_start")
_RESULT_SCHEMA = """
    model_name string, window_start timestamp_ntz, feature string, distance double, threshold double, anomaly boolean
"""


class Check(Protocol):
    """Evaluates window statistics and returns rows that flag anomalies, with the schema given by `columns`."""

    name: str
    columns: str
    # Number of subsequent days whose results can be affected by a window's statistics.
    reach_days: int

    def __call__(self, stats_df: DataFrame) -> DataFrame: ...


def training_baseline(
    run: Run, training_df: DataFrame, features: Features
) -> DataFrame:
    """Compute value counts of the training features, excluding ids and the target, once per monitor."""
    return run.table("training_statistics", lambda: value_counts(training_df, features))


@dataclass(frozen=True)
class SkewCheck:
    """Detects training-serving skew by comparing each window that has requests with the training data."""

    models: Sequence[ModelSettings]
    features: Features
    baseline: DataFrame

    name = "skew"
    columns = _RESULT_SCHEMA
    reach_days = 0

    def __call__(self, stats_df: DataFrame) -> DataFrame:
        thresholds = {
            model.model_name: model.online_skew_thresholds(self.features)
            for model in self.models
        }
        thresholds_df = build_threshold_table(
            stats_df.sparkSession, thresholds, self.features
        )
        windows_df = stats_df.filter(col("feature").isNull()).select(*WINDOW_KEY)
        return check_distances(
            windows_df.join(thresholds_df, "model_name"),
            self._training.skew_of(stats_df),
        )

    @cached_property
    def _training(self) -> Baseline:
        return Baseline(self.baseline, self.features, WINDOW_KEY)


@dataclass(frozen=True)
class DriftCheck:
    """Detects drift by comparing each window with the immediately preceding one, where both have values."""

    models: Sequence[ModelSettings]
    features: Features

    name = "drift"
    columns = _RESULT_SCHEMA

    @property
    def reach_days(self) -> int:
        return max(
            (math.ceil(model.monitor_interval_hrs / 24) for model in self.models),
            default=0,
        )

    def __call__(self, stats_df: DataFrame) -> DataFrame:
        thresholds = {model.model_name: model.drift_thresholds for model in self.models}
        next_start = next_window_start(
            {model.model_name: model.monitor_interval_hrs for model in self.models}
        )
        distances_df = feature_distances(
            pair_with_previous(stats_df, "window_start", next_start),
            self.features,
            WINDOW_KEY,
        )
        thresholds_df = build_threshold_table(
            stats_df.sparkSession, thresholds, self.features
        )
        drift_df = distances_df.filter(col("distance").isNotNull()).join(
            thresholds_df, ["model_name", "feature"]
        )
        return with_anomaly(drift_df, DRIFT_TOLERANCE)


@dataclass(frozen=True)
class AttributionCheck:
    """Compares a linear model's feature attributions with the training baseline, for each window that has instances."""

    deployments: Sequence[Deployment]
    features: Features
    baseline: DataFrame

    name = "attribution"
    columns = f"{_RESULT_SCHEMA}, training_share double, serving_share double"
    reach_days = 0

    def __call__(self, stats_df: DataFrame) -> DataFrame:
        counts_df = stats_df.filter(col("feature").isNotNull())
        checks_df = term_attribution_skew(
            self.baseline, counts_df, self.deployments, self.features, ["window_start"]
        )
        return checks_df.filter(col("threshold").isNotNull())
