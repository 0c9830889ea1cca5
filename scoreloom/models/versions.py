"""Registered model versions and version selection for deployments."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Row

from scoreloom.models.linear import LinearModel
from scoreloom.models.python_model import PythonModel
from scoreloom.settings import ModelSettings

Model = LinearModel | PythonModel

VERSION_COLUMNS = ("model_name", "model_id", "model_version_id")


@dataclass(frozen=True)
class ModelVersion:
    """A model registry entry. The model is loaded lazily on first access."""

    model_name: str
    model_id: str
    model_version_id: str
    resource_name: str
    created_at: datetime
    load: Callable[[], Model] = field(repr=False, compare=False)
    model_folder: str | None = None

    @classmethod
    def from_row(cls, row: Row, load_model: Callable[[Row], Model]) -> Self:
        columns = (*VERSION_COLUMNS, "resource_name", "created_at")
        return cls(
            *(row[name] for name in columns),
            partial(load_model, row),
            row.asDict().get("model_folder")
        )

    @cached_property
    def model(self) -> Model:
        return self.load()

    @property
    def key(self) -> tuple[str, str]:
        return self.model_name, self.model_version_id

    @property
    def identity(self) -> dict[str, str]:
        return {name: getattr(self, name) for name in VERSION_COLUMNS}


@dataclass(frozen=True)
class Deployment:
    """A model's settings paired with the version to run."""

    settings: ModelSettings
    version: ModelVersion

    @property
    def name(self) -> str:
        return self.settings.model_name

    @property
    def model(self) -> Model:
        return self.version.model


def default_deployments(
    models: Iterable[ModelSettings], versions: Iterable[ModelVersion]
) -> list[Deployment]:
    """Pair each model with its default version, skipping models whose default is unset or unregistered."""
    by_key = {
        (version.model_name, version.model_version_id): version for version in versions
    }
    defaults = (
        (model, by_key.get((model.model_name, model.default_version_id)))
        for model in models
    )
    return [Deployment(model, version) for model, version in defaults if version]


def latest_candidates(
    models: Iterable[ModelSettings], versions: Iterable[ModelVersion]
) -> list[Deployment]:
    """Pair each model with its most recently created version, breaking ties by the greatest resource name."""
    sorted_versions = sorted(
        versions, key=lambda version: (version.created_at, version.resource_name)
    )
    latest = {version.model_name: version for version in sorted_versions}
    return [
        Deployment(model, latest[model.model_name])
        for model in models
        if model.model_name in latest
    ]


def next_id(existing_ids: Iterable[str]) -> str:
    """Return the largest numeric id plus one (so '10' follows '9'), or '1' if there are no all-digit ids."""
    return str(
        max(
            (
                int(value)
                for value in existing_ids
                if value.isascii() and value.isdigit()
            ),
            default=0,
        )
        + 1
    )
