"""Approximate statistics that shuffle mergeable sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from scoreloom.operators.distances import numeric_counts
from scoreloom.operators.distributions import unpivot_features
from scoreloom.schemas import EXECUTION

# 2^15 registers give distinct counts a standard error of 0.6 percent.
_HLL_LOG_REGISTERS = 15
# Frequent-items sketches are large, so the first merge stage is spread across this many groups.
_MERGE_GROUPS = 256
# Every scan task sends a sketch to each group's reducer, so cap the partition count regardless of input size.
_MAX_SKETCHES = 20_000


def feature_quantiles(
    df: DataFrame,
    names: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each numeric feature's finite values, to within `rank_error` of the true rank."""
    quantiles = percentile_approx(
        "feature_value", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    summary_df = (
        numeric_counts(
            unpivot_features(df.coalesce(_MAX_SKETCHES), names, "double", by)
        )
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("by_pct"),
        )
    )
    exploded_df = summary_df.select(
        "*", explode("by_pct").alias("pct", "quantile_value")
    )
    return exploded_df.select(*by, "feature", "pct", "n_values", "quantile_value")


def frequent_values(
    df: DataFrame,
    column: str,
    min_share: float,
    count_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null values whose estimated count is at least `min_share` * n_values.

    n_values is the exact non-null count. n_estimated is within `count_error` * n_values of the true count.
    """
    # A frequent-items sketch that tracks m values has a count error of at most 3.5 / m of the total.
    max_items_tracked = math.ceil(3.5 / count_error)
    k = math.ceil(1 / (min_share - count_error))
    sketch = call_function(
        "approx_top_k_accumulate", col(column), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        df.filter(col(column).isNotNull())
        .coalesce(_MAX_SKETCHES)
        .withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*by, "_merge_group")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("n").alias("n_values"), merged_sketch.alias("sketch"))
        .select("*", inline(top_k).alias(column, "n_estimated"))
        .filter(col("n_estimated") >= min_share * col("n_values"))
        .select(*by, column, "n_values", "n_estimated")
    )


def entity_reach(log_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct entity counts (daily, rolling 7-day, cumulative) per model and day.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the longer windows.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    entity_sketch = hll_sketch_agg(xxhash64("entity_id"), _HLL_LOG_REGISTERS)
    daily_df = (
        log_df.filter(col("entity_id").isNotNull())
        .coalesce(_MAX_SKETCHES)
        .groupBy("model_name", col(EXECUTION).cast("date").alias("execution_dt"))
        .agg(count("*").alias("n_rows"), entity_sketch.alias("sketch"))
    )
    model_window = Window.partitionBy("model_name").orderBy(unix_date("execution_dt"))

    def estimate_distinct_entities(start_offset_days: int) -> Column:
        sketch = hll_union_agg("sketch").over(
            model_window.rangeBetween(start_offset_days, 0)
        )
        # Union the sketch with itself because an unmerged sketch's estimate depends on insertion order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return daily_df.withColumns(
        {
            "entities_day": estimate_distinct_entities(0),
            "entities_week": estimate_distinct_entities(-6),
            "entities_total": estimate_distinct_entities(Window.unboundedPreceding),
        }
    ).drop("sketch")
