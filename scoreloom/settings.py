"""Per-model settings for execution, deployment gating and monitoring."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, col

from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.metrics import METRIC_NAMES

DEFAULT_INTERVAL_HOURS = 24
THRESHOLD_FIELDS = ("skew_thresholds", "attrib_skew_thresholds", "drift_thresholds")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for one model, from a settings table row or an entry in the configuration's `models` list."""

    model_name: str
    default_version_id: str | None = None
    window_len_day: int = 1
    schedule_frequency_day: int = 1
    prediction_window_sec: int = 86_400
    prediction_type: str = "batch"
    eval_metrics: tuple[str | None, ...] = METRIC_NAMES
    target_metric: str | None = None
    target_metric_threshold: float | None = None
    enable_explanation: bool = False
    enable_drift_monitoring: bool = False
    sample_rate: float = 1.0
    monitor_interval_hrs: int = DEFAULT_INTERVAL_HOURS
    default_skew_threshold: float = 0.0
    skew_thresholds: Mapping[str, float] = field(default_factory=dict)
    attrib_skew_thresholds: Mapping[str, float] = field(default_factory=dict)
    drift_thresholds: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build settings, using defaults for nulls, a 0 or NaN sample rate and a non-positive monitoring interval."""
        options = {name: value for name, value in values.items() if value is not None}
        rate = options.get("sample_rate", 1.0)
        if rate == 0 or math.isnan(rate):
            del options["sample_rate"]
        if options.get("monitor_interval_hrs", DEFAULT_INTERVAL_HOURS) <= 0:
            del options["monitor_interval_hrs"]
        options["eval_metrics"] = tuple(options.get("eval_metrics", METRIC_NAMES))
        return cls(
            **options
            | {name: parse_thresholds(options.get(name)) for name in THRESHOLD_FIELDS}
        )

    def to_row(self) -> dict[str, Any]:
        """Convert to a settings table row, serializing the threshold mappings as JSON."""
        return asdict(self) | {
            name: json.dumps(getattr(self, name)) for name in THRESHOLD_FIELDS
        }

    @property
    def unknown_metrics(self) -> list[str | None]:
        return [name for name in self.eval_metrics if name not in METRIC_NAMES]

    @property
    def can_gate_on_eval_metrics(self) -> bool:
        return not self.unknown_metrics and self.target_metric in self.eval_metrics

    def batch_skew_thresholds(self, features: Iterable[str]) -> dict[str, float]:
        """Return batch skew thresholds, where per-feature values override the default."""
        return self._default_for(features) | dict(self.skew_thresholds)

    def online_skew_thresholds(self, features: Iterable[str]) -> dict[str, float]:
        """Return endpoint skew thresholds, where a positive default overrides all per-feature values."""
        return self._default_for(features) or dict(self.skew_thresholds)

    def _default_for(self, features: Iterable[str]) -> dict[str, float]:
        return (
            dict.fromkeys(features, self.default_skew_threshold)
            if self.default_skew_threshold > 0
            else {}
        )


def reported_metrics(
    models: Iterable[ModelSettings], only_eval_metrics: bool
) -> Column:
    """Return an array column of metrics to report for each row's model: its `eval_metrics` or all metrics."""
    names = {
        model.model_name: model.eval_metrics if only_eval_metrics else METRIC_NAMES
        for model in models
    }
    return array_distinct(
        nested_literal(names, "map<string, array<string>>")[col("model_name")]
    )


def parse_thresholds(thresholds: str | Mapping[str, Any] | None) -> dict[str, float]:
    """Extract the numeric entries from a JSON string or mapping. Return an empty dict for invalid input."""
    if isinstance(thresholds, str):
        try:
            thresholds = json.loads(thresholds, parse_constant=str)
        except ValueError:
            return {}
    if not isinstance(thresholds, Mapping):
        return {}
    return {
        name: float(value)
        for name, value in thresholds.items()
        if type(value) in (int, float)
    }
