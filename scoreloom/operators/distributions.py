"""Feature distributions in long format and summary statistics for monitoring.

*Counts* are rows of feature, feature_value and n, plus any grouping columns. A value may appear in
multiple rows and n is additive, so raw values with n = 1 are also valid counts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.labels import is_finite
from scoreloom.operators.frames import local_frame, union_all


def unpivot_features(
    df: DataFrame, names: Iterable[str], sql_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature: the `keep` columns, feature, and feature_value as `sql_type`."""
    values = [col(name).cast(sql_type).alias(name) for name in names]
    if values:
        return df.unpivot(list(keep), values, "feature", "feature_value")
    null_columns = {
        "feature": lit(None).cast("string"),
        "feature_value": lit(None).cast(sql_type),
    }
    return df.select(*keep).filter(lit(False)).withColumns(null_columns)


def raw_counts(
    df: DataFrame, names: Iterable[str], sql_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return unaggregated counts (n = 1), avoiding a shuffle when a downstream step aggregates anyway."""
    return unpivot_features(df, names, sql_type, by).withColumn(
        "n", lit(1).cast("bigint")
    )


def value_counts(
    df: DataFrame, names: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each feature value in one pass, casting values to string and including nulls."""
    return sum_counts(raw_counts(df, names, "string", by), by)


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return counts.groupBy(*by, "feature", "feature_value").agg(F.sum("n").alias("n"))


def feature_statistics(df: DataFrame, features: Features) -> DataFrame:
    """Compute valid, missing and distinct counts per feature, plus min, max, mean and stddev for numeric features.

    Null, NaN and infinite values count as missing. The distinct count is exact.
    """
    value = col("feature_value")
    count_aggs = [
        count(value).alias("n_values"),
        count_if(value.isNull()).alias("n_missing"),
        count_distinct(value).alias("n_distinct"),
    ]
    numeric_aggs = [
        F.min(value).cast("double").alias("min_value"),
        F.max(value).cast("double").alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_pop(value).alias("stddev_value"),
    ]
    categorical_stats = (
        unpivot_features(df, features.categorical, "string")
        .groupBy("feature")
        .agg(*count_aggs)
    )
    # Aggregate each numeric type separately, since distinct large integers can become equal when cast to double.
    numeric_stats = union_all(
        unpivot_features(df, features.of_type(sql_type), sql_type)
        .withColumn("feature_value", when(is_finite(value.cast("double")), value))
        .groupBy("feature")
        .agg(*count_aggs, *numeric_aggs)
        for sql_type in ("bigint", "double")
    )
    all_features = local_frame(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    stats = all_features.join(
        numeric_stats.unionByName(categorical_stats, allowMissingColumns=True),
        "feature",
        "left",
    )
    return stats.fillna(0, ["n_values", "n_missing", "n_distinct"])
