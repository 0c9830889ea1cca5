"""Cumulative counts of values below each of many limits, computed without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    percentile_approx,
    split,
    when,
)

from scoreloom.operators.joins import SizedSummary

_BUCKET_BITS = 10


def bucket_bounds(value: Column) -> Column:
    """Return an aggregate of sorted, approximate quantile bucket boundaries. Their accuracy does not affect results."""
    n_buckets = 2**_BUCKET_BITS
    probabilities = split(
        lit(",".join(str(i / n_buckets) for i in range(1, n_buckets))), ","
    )
    return percentile_approx(value, probabilities.cast("array<double>"), 2 * n_buckets)


def add_cumulative_counts(
    counts: DataFrame, limits: SizedSummary, bounds: SizedSummary, keys: Sequence[str]
) -> DataFrame:
    """Add n_below to each row of `limits`: the sum of `n` over rows of `counts` where feature_value < limit.

    All three inputs must have the `keys` columns, and `bounds` holds each key's `bucket_bounds` in its bounds
    column. Limits and values are sorted together within each bucket to compute a running sum, which is offset by
    the totals of the lower buckets. Buckets without a limit are reduced to their total before the shuffle.
    """
    keys, bucket_keys, bounds_df = (
        list(keys),
        [*keys, "bucket"],
        bounds.join_side().select(*keys, "bounds"),
    )
    limits_df = (
        limits.rows.join(bounds_df, keys)
        .withColumn("bucket", _bucket_index(col("limit")))
        .drop("bounds")
    )
    limit_buckets = SizedSummary(
        limits_df.withColumn("opened", lit(True)), limits.is_small
    ).join_side(*bucket_keys, "opened")
    bucketed_counts = (
        counts.join(bounds_df, keys)
        .withColumn("bucket", _bucket_index(col("feature_value")))
        .join(limit_buckets, bucket_keys, "left")
        .groupBy(*bucket_keys, when(col("opened"), col("feature_value")).alias("limit"))
        .agg(F.sum("n").alias("n"))
    )
    totals = (
        bucketed_counts.unionByName(limit_buckets, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(F.sum("n").alias("n"))
    )
    bucket_offsets = totals.select(
        *bucket_keys, _sum_preceding(keys, ["bucket"]).alias("n_lower")
    )
    # Limit rows have a null count, so they sort before equal values and exclude them from the running sum.
    combined = limits_df.unionByName(bucketed_counts, allowMissingColumns=True)
    running_sums = combined.withColumn(
        "n_below", _sum_preceding(bucket_keys, ["limit", "n"])
    ).filter(col("n").isNull())
    n_below = (col("n_below") + col("n_lower")).alias("n_below")
    return running_sums.join(bucket_offsets, bucket_keys).select(
        *limits.rows.columns, n_below
    )


def _bucket_index(value: Column) -> Column:
    """Count the `bounds` less than or equal to `value` using binary search."""
    steps = lit([2**bit for bit in reversed(range(_BUCKET_BITS))])

    def advance_index(index: Column, step: Column) -> Column:
        return when(get("bounds", index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)


def _sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("n").over(window), lit(0))
