"""Queries that train models, evaluate them on held-out examples and select the version to deploy."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from scoreloom.errors import SingleClassError
from scoreloom.functions.labels import is_binary, predicted_label, fill_missing_labels
from scoreloom.functions.metrics import METRIC_NAMES, round_baseline_metric
from scoreloom.functions.times import in_date_range
from scoreloom.models import Model
from scoreloom.models.versions import latest_candidates
from scoreloom.operators.dedup import deduplicate_by_key
from scoreloom.operators.evaluation import (
    bootstrap_intervals,
    cutoff_sweep,
    evaluate_versions,
    segment_metrics,
    version_confusion,
)
from scoreloom.operators.fitting import fit_logistic, train_logistic
from scoreloom.operators.frames import local_frame
from scoreloom.operators.history import gate_history, unpivot_metrics
from scoreloom.operators.json_lines import parse_examples
from scoreloom.operators.matching import deduplicate_truth
from scoreloom.plans.gating import (
    gate_candidates,
    load_test_files,
    promote_defaults,
    record_missing_baselines,
)
from scoreloom.plans.release import release_models
from scoreloom.plans.training import TrainingSpec, run_training, train_model
from scoreloom.queries.custom_models import train_segment_rates
from scoreloom.queries.shop import (
    ENTITY,
    EVALUATION_DATE,
    FEATURES,
    MAIN_MODEL,
    TARGET,
    Shop,
)
from scoreloom.settings import ModelSettings
from scoreloom.sources.model_files import load_model, save_model
from scoreloom.sources.registry import ModelRegistry
from scoreloom.sources.runs import JobResult, Run
from scoreloom.windows import DateWindow

RETRAINING_PERIOD = DateWindow(date(2016, 7, 13), date(2016, 7, 27))
COMPARISON_PERIOD = DateWindow(date(2016, 7, 28), EVALUATION_DATE)

_WEIGHTS = "feature string, category string, weight double"
# A floating-point sigmoid can saturate at exactly 0 or 1, which would make the log loss infinite.
_SMALLEST_PROBABILITY = 1e-15


def training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, register, evaluate and gate the next version of the main model."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "training")
    stores = shop.stores(run, "model_versions", "model_configs", "train_metrics")
    model = next(
        (model for model in shop.models if model.model_name == MAIN_MODEL),
        ModelSettings(MAIN_MODEL),
    )
    spec = TrainingSpec(
        shop.training_sql(), run.id, TARGET, test_folder=shop.write_test_files(run)
    )
    decision = run_training(run, stores, model, spec, FEATURES).rows.fillna(
        False, "deploy"
    )
    return decision.select(
        "model_name", "model_version_id", "n_train", "n_test", *METRIC_NAMES, "deploy"
    )


def training_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model's latest version on the test files, record its metrics and deploy it if it passes."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "gating")
    stores = shop.stores(run, "model_configs", "train_metrics")
    candidates = latest_candidates(shop.models, shop.versions)
    decisions = gate_candidates(
        run, stores, candidates, FEATURES, shop.write_test_files(run)
    ).rows
    return decisions.drop("model_id", "status", "n_unscored")


def custom_model_release_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and register each user-supplied model, compute its configured metrics and apply the deployment gate."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "release")
    stores = shop.stores(run, "model_versions", "model_configs", "train_metrics")
    model_folders = shop.write_model_files(run)
    test_folder = shop.write_test_files(run)
    release_result = release_models(
        run, stores, shop.models, model_folders, FEATURES, test_folder
    )
    return release_result.rows.drop("model_id", "default_version_id")


def custom_model_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a custom trainer on the exported training table, holding out 20% of the examples.

    Return the saved test examples, scored by the saved model.
    """
    run = Run.scratch(spark, "training")
    sql = Shop(spark, sf_dir).training_sql()
    spec = TrainingSpec(
        sql, run.id, TARGET, trainer=train_segment_rates, split_column="example_id"
    )
    training_result = train_model(run, spec, FEATURES)
    examples, _ = load_test_files(run, training_result.test_folder, FEATURES)
    scored = examples.withColumn(
        "score", load_model(spark, training_result.model_folder, FEATURES).score()
    )
    return scored.withColumn("y_pred", predicted_label(col("score")))


def logistic_model_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic model on all training rows, register it and return the registered version's weights."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "fit")
    try:
        fit = fit_logistic(shop.table("training_rows"), FEATURES, TARGET)
    except SingleClassError as error:
        return run.finish(
            JobResult(local_frame(spark, [], _WEIGHTS), errors=[str(error)])
        ).rows
    model = _save_as_candidate(run, shop.stores(run).registry, fit.model)
    weights = local_frame(
        spark, [("intercept", "", model.intercept), *model.weight_rows()], _WEIGHTS
    )
    fit_summary = {
        "passes": fit.passes,
        "objective": fit.objective,
        "converged": fit.converged,
    }
    return run.finish(JobResult(weights, fit_summary, warnings=fit.warnings)).rows


def learned_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a classifier, then score every held-out example with it."""
    shop = Shop(spark, sf_dir)
    folder = Run.scratch(spark, "fit").path("model")
    save_model(
        spark, train_logistic(shop.table("training_rows"), FEATURES, TARGET), folder
    )
    score = load_model(spark, folder, FEATURES).score()
    clipped = least(
        greatest(score, lit(_SMALLEST_PROBABILITY)), lit(1 - _SMALLEST_PROBABILITY)
    )
    scored = parse_examples(shop.test_lines(), FEATURES).select(
        "file_name", "line_no", "y", clipped.alias("score")
    )
    return scored.withColumn("y_pred", predicted_label(col("score")))


def retrain_on_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on two weeks of live traffic, then score the next two weeks with the deployed and new models."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "retraining")
    retrained_model = train_logistic(
        _labelled_members(shop, RETRAINING_PERIOD), FEATURES, "y_actual"
    )
    candidate = _save_as_candidate(
        run, shop.stores(run, "model_versions").registry, retrained_model
    )
    deployed_score = (
        shop.main_deployments[0].model.score() if shop.main_deployments else lit(None)
    )
    return _labelled_members(shop, COMPARISON_PERIOD).select(
        "entity_id",
        "y_actual",
        deployed_score.cast("double").alias("default_score"),
        candidate.score().alias("new_score"),
    )


def testset_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix and metrics of every registered version on the combined test files."""
    shop = Shop(spark, sf_dir)
    return evaluate_versions(shop.held_out(), shop.versions).drop(
        "model_id", "n_unscored"
    )


def metrics_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each deployed version's test metrics by OS, device and country to find underperforming segments."""
    shop = Shop(spark, sf_dir)
    return _drop_version_columns(
        segment_metrics(shop.held_out(), shop.default_versions, FEATURES.categorical)
    )


def score_cutoff_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each deployed version's test metrics at every score cutoff to assess the current cutoff."""
    shop = Shop(spark, sf_dir)
    return _drop_version_columns(cutoff_sweep(shop.held_out(), shop.default_versions))


def metric_bootstrap_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each deployed version's test metrics.

    The intervals show whether a version could have passed the gate because of sampling noise.
    """
    shop = Shop(spark, sf_dir)
    return _drop_version_columns(
        bootstrap_intervals(version_confusion(shop.held_out(), shop.default_versions))
    )


def train_metrics_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing version baselines and return the full training history with numeric metric values."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "baselines")
    history = shop.stores(run, "train_metrics").train_metrics
    written_at = datetime.combine(EVALUATION_DATE, time())
    backfilled_history = record_missing_baselines(
        run, history, shop.versions, shop.held_out(), written_at
    ).rows
    value = round_baseline_metric(col("metrics")).alias("metric_value")
    unpivoted = unpivot_metrics(backfilled_history, ["metrics"])
    return unpivoted.select(
        "model_name", "model_id", "model_version_id", "written_at", "metric", value
    )


def metric_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each recorded training run would pass its model's deployment gate."""
    shop = Shop(spark, sf_dir)
    return gate_history(shop.table("train_metrics"), shop.table("model_configs"))


def default_version_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set each model's default to its latest version that passes the gate."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "promotion")
    registry = shop.stores(run, "model_versions", "model_configs").registry
    return promote_defaults(run, registry, shop.table("train_metrics")).rows


def _drop_version_columns(results: DataFrame) -> DataFrame:
    return results.drop("model_id", "model_version_id", "n_unscored")


def _save_as_candidate(run: Run, registry: ModelRegistry, model: Model) -> Model:
    save_model(run.spark, model, run.path("model"))
    return registry.register(
        MAIN_MODEL, run.path("model"), FEATURES, run.change("register")
    ).model


def _labelled_members(shop: Shop, period: DateWindow) -> DataFrame:
    """Return each member's first visit in the period, labelled with their first outcome in that period."""
    visits = shop.table("visits").filter(in_date_range(col("visit_time"), period))
    members = visits.select(
        col(ENTITY).alias("entity_id"), "visit_id", *FEATURES
    ).dropna(subset="entity_id")
    ground_truth = deduplicate_truth(shop.truth(period))
    label = col("y_actual")
    joined = deduplicate_by_key(members, ["entity_id"], "visit_id").join(
        ground_truth, "entity_id", "left"
    )
    return joined.withColumn("y_actual", fill_missing_labels(label)).filter(
        is_binary(label)
    )
