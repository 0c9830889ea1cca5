"""JSON configuration for a project's paths, SQL and models. See the README for a complete example."""

import json
import pkgutil
from collections.abc import Callable, Collection, Mapping
from dataclasses import MISSING, dataclass, field, fields, is_dataclass
from types import UnionType
from typing import Any, get_args, get_origin

from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.plans.training import TrainingSpec
from scoreloom.settings import ModelSettings
from scoreloom.sources.sql_inputs import WindowedQuery


@dataclass(frozen=True)
class RequestLogSpec:
    """Landing directory for an endpoint's request log, stored as Parquet files.

    With `by_version`, skew is measured daily against the training data of each request's model version.
    Otherwise it is measured per interval against the training data of the default version.
    """

    folder: str
    entity_column: str
    by_version: bool = False


@dataclass(frozen=True)
class ReleaseSpec:
    """Release inputs: the model artifact directory for each model name, and the test file directory."""

    model_folders: Mapping[str, str]
    test_folder: str


@dataclass(frozen=True)
class Config:
    """Project configuration. `views` maps SQL view names to Parquet paths; catalog tables need no entry."""

    store_folder: str
    runs_folder: str
    features: Features
    models: list[ModelSettings]
    views: Mapping[str, str] = field(default_factory=dict)
    explanation_baseline: Mapping[str, Any] = field(default_factory=dict)
    destination_table: str | None = None
    only_eval_metrics: bool = False
    training: TrainingSpec | None = None
    release: ReleaseSpec | None = None
    scoring_input: WindowedQuery | None = None
    ground_truth: WindowedQuery | None = None
    request_log: RequestLogSpec | None = None


_SECTIONS = {
    "training": TrainingSpec,
    "release": ReleaseSpec,
    "scoring_input": WindowedQuery,
    "ground_truth": WindowedQuery,
    "request_log": RequestLogSpec,
}

_JSON_TYPES = {float: int | float, tuple: list, Mapping: dict, Callable: str}

# Task type -> (required config sections, required per-model settings).
TASK_REQUIREMENTS = {
    "training": (
        ["training"],
        ["eval_metrics", "target_metric", "target_metric_threshold"],
    ),
    "release": (
        ["release"],
        ["eval_metrics", "target_metric", "target_metric_threshold"],
    ),
    "batch_prediction": (
        ["scoring_input"],
        ["window_len_day", "prediction_window_sec", "prediction_type"],
    ),
    "oos_evaluation": (["ground_truth"], ["schedule_frequency_day", "eval_metrics"]),
    "batch_monitoring": (["scoring_input", "training"], ["window_len_day"]),
    "endpoint_monitoring": (["request_log", "training"], []),
}


def parse_config(text: str | bytes, task_type: str) -> Config:
    """Parse and validate the config for a task type, reporting all missing, unknown and mistyped keys in one error."""
    if task_type not in TASK_REQUIREMENTS:
        raise ConfigError(
            f"unknown task type {task_type!r}; choose from {list(TASK_REQUIREMENTS)}"
        )
    try:
        raw = json.loads(text, object_hook=_drop_nulls)
    except ValueError as error:
        raise ConfigError(f"the configuration is not valid JSON: {error}") from error
    if errors := _validate_config(raw, task_type):
        raise ConfigError(f"invalid configuration for {task_type}: {'; '.join(errors)}")

    if "trainer" in raw.get("training", {}):
        raw["training"]["trainer"] = _import_trainer(raw["training"]["trainer"])
    sections = {
        name: section_cls(**raw[name])
        for name, section_cls in _SECTIONS.items()
        if name in raw
    }
    models = [ModelSettings.from_mapping(model) for model in raw["models"]]
    if len({model.model_name for model in models}) < len(models):
        raise ConfigError("a model name occurs twice in the configuration")
    features = Features(raw["features"], raw.get("explanation_baseline", {}))
    return Config(**raw | sections | {"features": features, "models": models})


def _drop_nulls(entries: dict[str, Any]) -> dict[str, Any]:
    return {key: value for key, value in entries.items() if value is not None}


def _validate_config(raw: Any, task_type: str) -> list[str]:
    required_sections, required_model_keys = TASK_REQUIREMENTS[task_type]
    errors = _validate_keys(raw, Config, required_sections, "")
    if not isinstance(raw, dict):
        return errors
    for name, section_cls in _SECTIONS.items():
        if isinstance(raw.get(name), dict):
            errors += _validate_keys(raw[name], section_cls, [], f"{name}.")
    for index, model in enumerate(
        raw["models"] if isinstance(raw.get("models"), list) else []
    ):
        errors += _validate_keys(
            model, ModelSettings, required_model_keys, f"models[{index}]."
        )
    return errors


def _validate_keys(
    values: Any, config_cls: type, extra_required: Collection[str], prefix: str
) -> list[str]:
    if not isinstance(values, dict):
        return [f"{prefix.rstrip('.') or 'the configuration'} must be an object"]
    known_fields = {spec.name: spec for spec in fields(config_cls)}
    errors = [
        f"unknown key {prefix}{name}" for name in values if name not in known_fields
    ]
    for name, spec in known_fields.items():
        if name not in values:
            if name in extra_required or (
                spec.default is MISSING and spec.default_factory is MISSING
            ):
                errors.append(f"missing key {prefix}{name}")
        elif not _matches_type(values[name], spec.type):
            errors.append(f"{prefix}{name} cannot be {json.dumps(values[name])}")
    return errors


def _matches_type(value: Any, annotation: Any) -> bool:
    """Return whether a JSON value is compatible with a field's type annotation."""
    if isinstance(annotation, UnionType):
        return any(
            _matches_type(value, member_type) for member_type in get_args(annotation)
        )
    base_type = get_origin(annotation) or annotation
    return isinstance(
        value,
        dict if is_dataclass(base_type) else _JSON_TYPES.get(base_type, base_type),
    )


def _import_trainer(name: str) -> Any:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(
            f"cannot import the trainer {name!r}; write it as 'module:function'"
        ) from error
