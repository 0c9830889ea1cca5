"""Evaluation metrics for logged predictions and for model versions on labelled examples.

*Examples* are rows of features and the label `y`. An optional weight column `n` holds the number of identical
examples that a row represents.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    rint,
    sequence,
    try_divide,
    when,
)

from scoreloom.functions.labels import (
    is_binary,
    is_integer,
    nan_to_null,
    predicted_label,
)
from scoreloom.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    baseline_metric_columns,
    confusion_sums,
    metric_by_name,
    metric_columns,
    metric_fractions,
    example_count,
)
from scoreloom.models import ModelVersion
from scoreloom.models.versions import VERSION_COLUMNS
from scoreloom.operators.distributions import unpivot_features
from scoreloom.operators.frames import local_frame
from scoreloom.operators.joins import adaptive_skew_join
from scoreloom.operators.scoring import score_with_versions

LABEL = "y"
BOOTSTRAP_RESAMPLES = 20_000


def has_binary_labels() -> Column:
    """Return a predicate that is true when y_pred and y_actual are each 0 or 1."""
    return is_binary(col("y_pred")) & is_binary(col("y_actual"))


def compute_pair_metrics(
    pairs: DataFrame, by: Sequence[str] = (), weight_column: str | None = None
) -> DataFrame:
    """Compute n_pairs and the four metrics per group, in one pass over the pairs with binary labels.

    If set, `weight_column` holds the number of pairs that each row represents.
    """
    aggs = confusion_sums(
        col("y_pred"), col("y_actual"), col(weight_column) if weight_column else lit(1)
    )
    return _metrics_from_confusion(
        pairs.filter(has_binary_labels()).groupBy(*by).agg(*aggs), by, "n_pairs"
    )


def pair_count_aggregates() -> list[Column]:
    """Return aggregates for the confusion counts, n_whole (pairs of integer labels) and n_equal (those that match)."""
    predicted = col("y_pred")
    actual = col("y_actual")
    both_integer = is_integer(predicted) & is_integer(actual)
    multiclass_aggs = [
        count_if(both_integer).alias("n_whole"),
        count_if(both_integer & (predicted == actual)).alias("n_equal"),
    ]
    return confusion_sums(predicted, actual, lit(1)) + multiclass_aggs


def compute_selected_metrics(
    pairs: DataFrame, names: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the requested metrics over all pairs, without filtering.

    Accuracy supports any labels. The other metrics fail when an action runs if a label is neither 0 nor 1.
    An unknown metric name fails immediately.
    """
    predicted = nan_to_null(col("y_pred"))
    actual = nan_to_null(col("y_actual"))
    counts = pairs.groupBy(*by).agg(
        *confusion_sums(predicted, actual, lit(1)),
        count("*").alias("n_pairs"),
        count_if(predicted == actual).alias("n_equal"),
    )

    def build_validated_metric(name: str, value: Column) -> Column:
        if name == "accuracy":
            return coalesce(try_divide("n_equal", "n_pairs"), lit(0.0))
        label_error = raise_error(f"{name} needs labels that are 0 or 1")
        return when(example_count() == col("n_pairs"), value).otherwise(label_error)

    metrics = (
        build_validated_metric(name, value).alias(name)
        for name, value in metric_columns(names).items()
    )
    return counts.select(*by, "n_pairs", *metrics)


def compute_configured_metrics(pairs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per model and metric in its eval_metrics, reporting problems as a status instead of raising."""
    requested_metrics = configs.select(
        "model_name",
        explode(array_distinct(array_compact("eval_metrics"))).alias("metric"),
    )
    status = (
        when(~col("metric").isin(*METRIC_NAMES), "unknown_metric")
        .when(col("n_pairs") == 0, "no_pairs")
        .otherwise("ok")
    )
    return (
        requested_metrics.join(
            compute_pair_metrics(pairs, ["model_name"]), "model_name", "left"
        )
        .fillna(0, "n_pairs")
        .withColumns({"status": status, "metric_value": metric_by_name(col("metric"))})
        .select("model_name", "metric", "n_pairs", "status", "metric_value")
    )


def metrics_by_policy(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics under both policies for unlabelled pairs: treat as negative ('zero') or exclude ('drop')."""
    policies = when(col("labelled"), lit(["zero", "drop"])).otherwise(lit(["zero"]))
    return compute_pair_metrics(
        pairs.withColumn("policy", explode(policies)), [*by, "policy"]
    )


def confusion_table(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each label combination, binary or not, and compute its share of its group. `by` keys must be non-null.

    Totals use a join instead of a window because a log with raw scores in y_pred has one combination per row.
    """
    grouped = pairs.groupBy(*by, "y_actual", nan_to_null(col("y_pred")).alias("y_pred"))
    counts = grouped.agg(count("*").alias("n_pairs"))
    totals = counts.groupBy(*by).agg(F.sum("n_pairs").alias("total"))
    share = (col("n_pairs") / col("total")).alias("pair_share")
    return adaptive_skew_join(counts, totals, by).select(*counts.columns, share)


def version_confusion(
    examples: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Compute confusion counts per version. Examples without a score are counted only in n_unscored."""
    n_unscored = F.sum(when(nan_to_null(col("score")).isNull(), col("n"))).alias(
        "n_unscored"
    )
    counts = (
        _score_examples(examples, versions)
        .groupBy(*VERSION_COLUMNS)
        .agg(*_weighted_confusion(), n_unscored)
    )
    return (
        _build_version_keys(examples, versions)
        .join(counts, list(VERSION_COLUMNS), "left")
        .fillna(0)
    )


def evaluate_versions(
    examples: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Return `version_confusion` with each version's baseline metrics over all examples."""
    return version_confusion(examples, versions).withColumns(baseline_metric_columns())


def segment_metrics(
    examples: DataFrame,
    versions: Sequence[ModelVersion],
    segment_columns: Sequence[str],
) -> DataFrame:
    """Compute each version's metrics for every value of every segment column, including null."""
    scored = _score_examples(examples, versions)
    keys = [*VERSION_COLUMNS, "feature", "feature_value"]
    unpivoted = unpivot_features(
        scored, segment_columns, "string", keep=[*VERSION_COLUMNS, "score", LABEL, "n"]
    )
    return _metrics_from_confusion(
        unpivoted.groupBy(*keys).agg(*_weighted_confusion()), keys, "n_lines"
    )


def cutoff_sweep(examples: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    """Compute each version's metrics at every classification cutoff from 1% to 99%, in steps of 1%.

    Each example is counted once, at the highest cutoff its score exceeds. Running sums then give the confusion counts.
    """
    score = nan_to_null(col("score"))
    n = col("n")
    is_positive = col(LABEL) == 1
    nearest_cutoff = rint(score * 100)
    max_exceeded_cutoff = when(score > nearest_cutoff / 100, nearest_cutoff).otherwise(
        nearest_cutoff - 1
    )
    label_counts = (
        _score_examples(examples, versions)
        .filter(score.isNotNull())
        .select(
            *VERSION_COLUMNS,
            least(greatest(max_exceeded_cutoff, lit(0.0)), lit(99.0))
            .cast("int")
            .alias("cutoff_pct"),
            when(is_positive, n).alias("ones"),
            when(~is_positive, n).alias("zeros"),
        )
    )
    cutoffs = explode(sequence(lit(1), lit(99))).alias("cutoff_pct")
    cutoff_grid = _build_version_keys(examples, versions).select(
        "*", cutoffs, lit(0).alias("ones"), lit(0).alias("zeros")
    )
    cutoff_counts = (
        label_counts.unionByName(cutoff_grid)
        .groupBy(*VERSION_COLUMNS, "cutoff_pct")
        .agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    )
    version_window = Window.partitionBy(*VERSION_COLUMNS)
    cumulative_window = version_window.orderBy(desc("cutoff_pct"))
    tp = F.sum("ones").over(cumulative_window)
    fp = F.sum("zeros").over(cumulative_window)
    confusion = cutoff_counts.withColumns(
        {
            "tp": tp,
            "fp": fp,
            "fn": F.sum("ones").over(version_window) - tp,
            "tn": F.sum("zeros").over(version_window) - fp,
        }
    )
    return (
        confusion.filter(col("cutoff_pct") >= 1)
        .withColumns({"n_positive": col("tp") + col("fp"), **metric_columns()})
        .select(*VERSION_COLUMNS, "cutoff_pct", "n_positive", *METRIC_NAMES)
    )


def bootstrap_intervals(
    confusion: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for each row of confusion counts, one output row per metric.

    A resample's metrics depend only on its four confusion counts, which follow a multinomial distribution.
    Sampling the counts directly is equivalent to resampling the examples, at a cost independent of the number
    of examples. The counts also seed the random generator, so the intervals are reproducible.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @arrow_udf("array<struct<metric: string, ci_low: double, ci_high: double>>")
    def compute_intervals(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bootstrap_quantiles(counts, quantiles, n_resamples)
                for counts in batch.to_pylist()
            ]
        )

    passthrough_columns = [
        name for name in confusion.columns if name not in CONFUSION_CELLS
    ]
    return (
        confusion.filter(example_count() > 0)
        .withColumns({"n_lines": example_count(), **metric_columns()})
        .select("*", inline(compute_intervals(array(*CONFUSION_CELLS))))
        .withColumn("metric_value", metric_by_name(col("metric")))
        .select(
            *passthrough_columns,
            "metric",
            "n_lines",
            "metric_value",
            "ci_low",
            "ci_high",
        )
    )


def _bootstrap_quantiles(
    counts: list[int], quantiles: list[float], n_resamples: int
) -> list[dict]:
    samples = np.random.default_rng(counts).multinomial(
        sum(counts), np.divide(counts, sum(counts)), n_resamples
    )
    intervals = {
        name: np.quantile(
            numerator / np.maximum(denominator, 1), quantiles, method="inverted_cdf"
        )
        for name, (numerator, denominator) in metric_fractions(*samples.T).items()
    }
    return [
        {"metric": name, "ci_low": low, "ci_high": high}
        for name, (low, high) in intervals.items()
    ]


def _score_examples(examples: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    return score_with_versions(
        examples if "n" in examples.columns else examples.withColumn("n", lit(1)),
        versions,
    )


def _weighted_confusion() -> list[Column]:
    return confusion_sums(predicted_label(col("score")), col(LABEL), col("n"))


def _build_version_keys(df: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in VERSION_COLUMNS)
    return local_frame(
        df.sparkSession,
        [tuple(version.identity.values()) for version in versions],
        schema,
    )


def _metrics_from_confusion(
    confusion: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    metrics = (value.alias(name) for name, value in metric_columns().items())
    return confusion.select(*keys, example_count().alias(count_column), *metrics)
