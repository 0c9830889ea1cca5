"""Train a model version from a SQL query, then register, evaluate and conditionally deploy it."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from scoreloom.features import Features
from scoreloom.functions.labels import is_binary
from scoreloom.functions.sampling import hash_fraction
from scoreloom.models import Deployment
from scoreloom.operators.fitting import LogisticFit, fit_or_constant
from scoreloom.operators.json_lines import TEST_FILE_PREFIX, serialize_example
from scoreloom.plans.gating import gate_candidates
from scoreloom.schemas import require_columns, require_features
from scoreloom.settings import ModelSettings
from scoreloom.sources.exports import export_dataset, register_table
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.model_files import save_model
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.stores import Stores
from scoreloom.sources.text_files import write_lines

# Takes the examples, features and target column name; returns a `LogisticFit` or any model `save_model` accepts.
Trainer = Callable[[DataFrame, Features, str], Any]

_WARNINGS_FILE = "warnings.json"


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration: source query, export settings, trainer and train/test split.

    If `test_folder` is not set, `test_share` of the examples is held out and written as test files. Rows with
    the same `split_column` value (or identical rows, if it is not set) go to the same split to prevent data leakage.
    """

    sql: str
    table: str
    target_column: str
    export_format: str = "parquet"
    trainer: Trainer = fit_or_constant
    test_folder: str | None = None
    test_share: float = 0.2
    split_column: str | None = None


@dataclass(frozen=True)
class TrainedModel:
    """Training output: model and test file locations, training example count and warnings."""

    model_folder: str
    test_folder: str
    n_train: int
    warnings: list[str]


def train_model(run: Run, spec: TrainingSpec, features: Features) -> TrainedModel:
    """Export the training data, register a table over it, train on that table and save the model."""
    source_df = run.spark.sql(spec.sql)
    require_columns(source_df, [*features, spec.target_column], "the training data")
    require_features(source_df, features, "the training data")
    path = run.once(
        "export",
        lambda: export_dataset(run, "training_data", source_df, spec.export_format),
    )
    exported_df = register_table(
        run.spark, spec.table, path, spec.export_format, source_df.schema
    )
    examples_df = exported_df.filter(is_binary(col(spec.target_column)))

    test_folder = spec.test_folder
    if test_folder is None:
        split_key = xxhash64(
            *([spec.split_column] if spec.split_column else examples_df.columns)
        )
        is_holdout = hash_fraction(split_key) < spec.test_share
        test_lines_df = examples_df.filter(is_holdout).select(
            lit(f"{TEST_FILE_PREFIX}held_out.jsonl").alias("file_name"),
            serialize_example(features, spec.target_column).alias("line"),
        )
        test_folder = run.files(
            "test_files", lambda folder: write_lines(test_lines_df, folder)
        )
        examples_df = examples_df.filter(~is_holdout)

    def fit_and_save(folder: str) -> None:
        trained = spec.trainer(examples_df, features, spec.target_column)
        model, warnings = (
            (trained.model, trained.warnings)
            if isinstance(trained, LogisticFit)
            else (trained, [])
        )
        save_model(run.spark, model, folder)
        StorageFolder(run.spark, folder).create_json(_WARNINGS_FILE, warnings)

    model_folder = run.files("model", fit_and_save)
    warnings = StorageFolder(run.spark, model_folder).read_json(_WARNINGS_FILE)
    return TrainedModel(
        model_folder, test_folder, run.once("n_train", examples_df.count), warnings
    )


def run_training(
    run: Run,
    stores: Stores,
    model: ModelSettings,
    spec: TrainingSpec,
    features: Features,
    only_eval_metrics: bool = False,
) -> JobResult:
    """Train a new model version, reload it from storage, evaluate it and apply the deployment gate.

    The version is always registered, with its training data's value counts as the monitoring baseline, but
    becomes the default only if it passes. A fit that does not converge adds a warning to the run report.
    """
    trained = train_model(run, spec, features)
    version = stores.registry.register(
        model.model_name, trained.model_folder, features, run.change("register")
    )
    stores.feature_baselines.ensure_from(
        [version.key], features, run.spark.table(spec.table)
    )
    candidates = [Deployment(model, version)]
    warnings = [f"{model.model_name}: {msg}" for msg in trained.warnings]
    result = gate_candidates(
        run,
        stores,
        candidates,
        features,
        trained.test_folder,
        only_eval_metrics,
        warnings=warnings,
    )
    return replace(
        result,
        rows=result.rows.withColumn("n_train", lit(trained.n_train).cast("bigint")),
    )
