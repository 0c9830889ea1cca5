"""Model explainability queries: Shapley values and feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from scoreloom.operators.attribution import explained_attribution_skew
from scoreloom.operators.deliveries import feature_importance
from scoreloom.operators.shapley import (
    exact_shapley,
    explanation_json,
    linear_attributions,
    sampled_shapley,
)
from scoreloom.queries.custom_models import train_segment_rates
from scoreloom.queries.shop import ENTITY, FEATURES, TARGET, Shop
from scoreloom.settings import ModelSettings
from scoreloom.sources.model_files import load_model, save_model
from scoreloom.sources.runs import Run

CUSTOM_MODEL = ModelSettings(
    "segment_rates", attrib_skew_thresholds=dict.fromkeys(FEATURES, 0.05)
)


def shapley_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the main model's margin for each visit into feature attributions relative to the training mean."""
    shop = Shop(spark, sf_dir)
    deployment, visits = shop.for_main_model(_distinct_visits(shop))
    return linear_attributions(
        visits, deployment.model, shop.table("training_rows")
    ).drop(*FEATURES)


def shapley_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact Shapley values of the main model's score for each visit."""
    shop = Shop(spark, sf_dir)
    deployment, visits = shop.for_main_model(_distinct_visits(shop))
    return exact_shapley(visits, deployment.model).drop(*FEATURES)


def shapley_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate Shapley values from ten feature permutations per visit, treating the main model as a black box.

    Also writes one JSON explanation per visit, along with its member ID.
    """
    shop = Shop(spark, sf_dir)
    deployment, visits = shop.for_main_model(_distinct_visits(shop, ENTITY))
    attributions = sampled_shapley(visits, deployment.model, ["visit_id"])
    return _write_explanations(Run.scratch(spark, "explain"), attributions).drop(
        "entity_id", "explanation"
    )


def custom_model_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each visit's score from a custom non-linear model and check for training-serving attribution skew.

    The attribution_skew column holds the check results as JSON: for each feature, the training and
    serving shares, the distance between them and an anomaly flag.
    """
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "explain")
    training_df = shop.table("training_rows")
    save_model(
        spark, train_segment_rates(training_df, FEATURES, TARGET), run.path("model")
    )
    model = load_model(spark, run.path("model"), FEATURES)

    serving_attributions = _write_explanations(
        run, sampled_shapley(_distinct_visits(shop, ENTITY), model, ["visit_id"])
    )
    training_attributions = sampled_shapley(training_df, model, ["example_id"])
    checks = explained_attribution_skew(
        training_attributions, serving_attributions, CUSTOM_MODEL, model.features
    )
    skew = run.table("attribution_skew", lambda: checks)
    metric_columns = (
        F.round(name, 6).alias(name)
        for name in ("training_share", "serving_share", "distance")
    )
    report_entry = struct("feature", struct(*metric_columns, "anomaly"))
    report = skew.agg(to_json(map_from_entries(sort_array(collect_list(report_entry)))))
    return serving_attributions.withColumn("attribution_skew", report.scalar())


def explanation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature importance per model run from explanations provided by an external service."""
    return feature_importance(
        Shop(spark, sf_dir).table("explanations"), FEATURES, ["model_name", "run_date"]
    )


def _distinct_visits(shop: Shop, *extra_columns: str) -> DataFrame:
    return shop.table("visits").select("visit_id", *extra_columns, *FEATURES).distinct()


def _write_explanations(run: Run, attributions: DataFrame) -> DataFrame:
    df = attributions.withColumnRenamed(ENTITY, "entity_id").withColumn(
        "explanation", explanation_json(list(FEATURES))
    )
    return run.table("explanations", lambda: df.drop(*FEATURES))
