"""Baseline feature distributions from each model version's training data."""

import hashlib
import json
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from scoreloom.features import Features
from scoreloom.functions.json_values import nested_literal
from scoreloom.operators.distributions import value_counts
from scoreloom.sources.tables import AtomicTable, ChangeId

VERSION_KEY = ("model_name", "model_version_id")

# (model_name, model_version_id)
VersionKey = tuple[str, str]

_COUNTS_SCHEMA = """
    feature_set string, model_name string, model_version_id string, feature string, feature_value string, n bigint
"""


class FeatureBaselines:
    """Value counts per model version and feature set. Stored baselines are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AtomicTable(
            spark, path, _COUNTS_SCHEMA, ["feature_set", *VERSION_KEY]
        )

    def read(self, versions: Iterable[VersionKey], features: Features) -> DataFrame:
        return self.table.read(
            [(json_checksum(features.types), *key) for key in versions]
        ).drop("feature_set")

    def ensure(
        self,
        versions: Iterable[VersionKey],
        features: Features,
        count_fn: Callable[[list[VersionKey]], DataFrame],
    ) -> None:
        """Store missing baselines. `count_fn` takes the versions without one and returns their value counts."""
        feature_set = json_checksum(features.types)
        missing = sorted(
            {(feature_set, *key) for key in versions}.difference(
                self.table.partitions()
            )
        )
        if missing:
            counts = count_fn([partition[1:] for partition in missing]).withColumn(
                "feature_set", lit(feature_set)
            )
            self.table.replace(
                counts, ChangeId(f"baselines/{json_checksum(missing)}"), missing
            )

    def ensure_from(
        self, versions: Iterable[VersionKey], features: Features, train_df: DataFrame
    ) -> None:
        """Store missing baselines, assuming every version without one was trained on `train_df`."""
        self.ensure(
            versions,
            features,
            lambda missing: cross_join_versions(
                value_counts(train_df, features), missing
            ),
        )


def cross_join_versions(df: DataFrame, versions: Collection[VersionKey]) -> DataFrame:
    """Cross join `df` with the given version keys."""
    keys = [dict(zip(VERSION_KEY, key, strict=True)) for key in versions]
    keys_array = nested_literal(
        keys, "array<struct<model_name: string, model_version_id: string>>"
    )
    return df.select("*", inline(keys_array))


def json_checksum(value: object) -> str:
    """Return a truncated SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:16]
