"""The model registry: all model versions, plus each model's settings and default version."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col

from scoreloom.functions.json_values import nested_literal
from scoreloom.models import LinearModel, Model, ModelVersion
from scoreloom.models.versions import next_id
from scoreloom.operators.frames import collect_bounded, local_frame
from scoreloom.schemas import MODEL_CONFIGS, column_names
from scoreloom.settings import ModelSettings
from scoreloom.sources.model_files import load_model
from scoreloom.sources.tables import AtomicTable, ChangeId
from scoreloom.windows import utc_now

MAX_MODELS = 1_000
MAX_VERSIONS = 20_000

VERSIONS_SCHEMA = """
    model_name string NOT NULL, model_id string NOT NULL, model_version_id string NOT NULL,
    resource_name string NOT NULL, created_at timestamp_ntz NOT NULL, features array<string> NOT NULL,
    weights string, model_folder string
"""


def read_settings(configs_df: DataFrame) -> list[ModelSettings]:
    """Collect a settings table into `ModelSettings` objects, sorted by model name."""
    models = (
        ModelSettings.from_mapping(row.asDict())
        for row in collect_bounded(configs_df, "models", MAX_MODELS)
    )
    return sorted(models, key=lambda model: model.model_name)


class ModelRegistry:
    """Stores versions and settings. Linear weights are stored inline; other models load lazily from their folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.version_table = AtomicTable(
            spark, f"{path}/model_versions", VERSIONS_SCHEMA
        )
        self.config_table = AtomicTable(spark, f"{path}/model_configs", MODEL_CONFIGS)

    def versions(self) -> list[ModelVersion]:
        return self._as_versions(self.version_table.read())

    def settings(self) -> list[ModelSettings]:
        return read_settings(self.config_table.read())

    def add(self, versions: Iterable[ModelVersion], change: ChangeId) -> None:
        """Import versions that already have ids."""
        self.version_table.append(self._as_rows(versions), change)

    def register(
        self,
        model_name: str,
        model_folder: str,
        features: Iterable[str],
        change: ChangeId,
    ) -> ModelVersion:
        """Register a saved model as the first or next version of `model_name`, without making it the default."""

        def add_version(versions_df: DataFrame) -> DataFrame:
            all_versions = self._as_versions(versions_df)
            model_versions = [
                version for version in all_versions if version.model_name == model_name
            ]
            latest = max(model_versions, key=attrgetter("created_at"), default=None)
            model_id = (
                latest.model_id
                if latest
                else next_id(version.model_id for version in all_versions)
            )
            path = (
                latest.resource_name.rsplit("@", 1)[0]
                if latest
                else f"models/{model_id}"
            )
            version_id = next_id(version.model_version_id for version in model_versions)
            loader = partial(load_model, self.spark, model_folder, features)
            new_version = ModelVersion(
                model_name,
                model_id,
                version_id,
                f"{path}@{version_id}",
                utc_now(),
                loader,
                model_folder,
            )
            return versions_df.unionByName(self._as_rows([new_version]))

        # Unlike an append, a rewrite fails if a concurrent writer has allocated the same version id.
        self.version_table.rewrite(add_version, change)
        model_filter = (col("model_name") == model_name) & (
            col("model_folder") == model_folder
        )
        return max(
            self._as_versions(self.version_table.read().filter(model_filter)),
            key=attrgetter("created_at"),
        )

    def configure(
        self, models: Sequence[ModelSettings], change: ChangeId
    ) -> list[ModelSettings]:
        """Upsert and return the given settings. A model that specifies no default version keeps its stored default."""
        existing = {model.model_name: model for model in self.settings()}
        defaults = {name: model.default_version_id for name, model in existing.items()}
        models = [
            replace(
                model,
                default_version_id=model.default_version_id
                or defaults.get(model.model_name),
            )
            for model in models
        ]
        changed = {
            model.model_name: model.to_row()
            for model in models
            if model != existing.get(model.model_name)
        }
        if changed:
            rows = [
                [row[name] for name in column_names(MODEL_CONFIGS)]
                for row in changed.values()
            ]
            upserts_df = local_frame(self.spark, rows, MODEL_CONFIGS)
            is_unchanged = ~col("model_name").isin(*changed)
            self.config_table.rewrite(
                lambda df: df.filter(is_unchanged).unionByName(upserts_df), change
            )
        return models

    def set_defaults(self, version_ids: Mapping[str, str], change: ChangeId) -> None:
        """Set the default version of each given model, leaving its other settings unchanged."""
        if version_ids:
            new_version_id = nested_literal(version_ids, "map<string, string>")[
                col("model_name")
            ]
            default_version_id = coalesce(new_version_id, "default_version_id")
            self.config_table.rewrite(
                lambda df: df.withColumn("default_version_id", default_version_id),
                change,
            )

    def _as_versions(self, versions_df: DataFrame) -> list[ModelVersion]:
        rows = collect_bounded(versions_df, "model versions", MAX_VERSIONS)
        return [ModelVersion.from_row(row, self._model_of) for row in rows]

    def _model_of(self, row: Row) -> Model:
        if row.weights:
            return LinearModel.from_json(row.weights)
        return load_model(self.spark, row.model_folder, row.features)

    def _as_rows(self, versions: Iterable[ModelVersion]) -> DataFrame:
        rows = [
            (
                *version.identity.values(),
                version.resource_name,
                version.created_at,
                list(version.model.features),
                (
                    version.model.to_json()
                    if isinstance(version.model, LinearModel)
                    else None
                ),
                version.model_folder,
            )
            for version in versions
        ]
        return local_frame(self.spark, rows, VERSIONS_SCHEMA)
