"""Ordered, typed feature schema used by models and monitors."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from scoreloom.errors import ConfigError

FEATURE_TYPES = ("string", "boolean", "bigint", "double")

# Columns that the library adds alongside the features.
RESERVED_NAMES = frozenset(
    "entity_id feature feature_value file_name input_id line model_id model_name model_version_id n score "
    "well_formed window_date window_start y y_pred".split()
)


@dataclass(frozen=True)
class Features:
    """Feature names and their Spark SQL types, in model input order. Iteration yields the names.

    Explanations mask a feature by replacing it with its `baseline` value, or with null if it has none.
    """

    types: Mapping[str, str]
    baseline: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.types:
            raise ConfigError("at least one feature is needed")
        if unsupported := {
            name: dtype
            for name, dtype in self.types.items()
            if dtype not in FEATURE_TYPES
        }:
            raise ConfigError(
                f"unsupported feature types {unsupported}; choose from {FEATURE_TYPES}"
            )
        if invalid := [
            name
            for name in self.types
            if not name.isidentifier() or name.lower() in RESERVED_NAMES
        ]:
            raise ConfigError(
                f"{invalid} cannot be feature names; give them an alias in the SQL"
            )
        if unknown := [name for name in self.baseline if name not in self.types]:
            raise ConfigError(
                f"the explanation baseline names unknown features {unknown}"
            )

    def __iter__(self) -> Iterator[str]:
        return iter(self.types)

    def of_type(self, *dtypes: str) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype in dtypes]

    @property
    def categorical(self) -> list[str]:
        return self.of_type("string", "boolean")

    @property
    def numeric(self) -> list[str]:
        return self.of_type("bigint", "double")
