"""Deterministic deduplication to one row per entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    when,
)

_COPIES_PER_TASK = 100_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key. `order_by` must be non-null and tie only for identical rows.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    If set, `count_as` names an extra column holding the key's row count before deduplication.
    """
    value_columns = [name for name in df.columns if name not in (*keys, order_by)]
    value_aggs = [
        F.min(order_by).alias(order_by),
        *(min_by(name, order_by).alias(name) for name in value_columns),
    ]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    # String aggregates make Spark use sort-based aggregation, where a leading hash short-circuits most comparisons.
    return (
        df.groupBy(F.hash(*keys).alias("_hash"), *keys)
        .agg(*value_aggs, *count_aggs)
        .drop("_hash")
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a copy_no column that numbers identical rows deterministically, regardless of partitioning.

    Duplicates are counted before the shuffle and exploded after it. Very large groups are split across tasks.
    """
    n_copies = col("_copies")
    block_start = col("_first")
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    blocks = counts.withColumn(
        "_first", explode(sequence(lit(0), n_copies - 1, lit(_COPIES_PER_TASK)))
    )
    is_skewed = n_copies > _COPIES_PER_TASK
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    rebalanced = blocks.filter(~is_skewed).unionByName(
        blocks.filter(is_skewed).repartition(n_partitions, *blocks.columns)
    )
    copy_numbers = sequence(
        block_start, least(block_start + _COPIES_PER_TASK, n_copies) - 1
    )
    return rebalanced.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def summarize_duplicates(
    df: DataFrame, entity_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize how deduplicating by entity would affect each group.

    Columns: `by`, n_rows, n_null_id (rejected), n_entities (kept), n_dropped (duplicates) and max_rows
    (the highest row count for any entity).
    """
    row_count = col("count")
    valid_row_count = when(col(entity_column).isNotNull(), row_count)
    aggs = {
        "n_rows": F.sum(row_count),
        "n_null_id": F.sum(when(col(entity_column).isNull(), row_count)),
        "n_entities": count(entity_column),
        "n_dropped": F.sum(valid_row_count - 1),
        "max_rows": F.max(valid_row_count),
    }
    entity_counts = df.groupBy(*by, entity_column).count()
    return entity_counts.groupBy(*by).agg(
        *(coalesce(agg, lit(0)).alias(name) for name, agg in aggs.items())
    )
