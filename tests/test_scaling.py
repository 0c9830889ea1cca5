"""Query plan properties that cannot be verified from results on small inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rand, spark_partition_id, when

from scoreloom.errors import TooLargeError
from scoreloom.features import Features
from scoreloom.operators.dedup import deduplicate_by_key
from scoreloom.operators.frames import collect_bounded
from scoreloom.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    materialize_if_small,
    adaptive_skew_join,
)
from scoreloom.operators.skew import Baseline
from scoreloom.queries import (
    evaluation,
    explanations,
    inputs,
    log,
    monitoring,
    scoring,
    training,
)
from tests.helpers import executed_plan, session_settings

N_ROWS = 900_000
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(N_ROWS, numPartitions=16).select(key.cast("int").alias("key"))


@pytest.fixture
def table(spark):
    return (
        spark.range(N_ROWS)
        .groupBy(col("id").alias("key"))
        .agg(F.max(col("id") + 1).alias("value"))
    )


def test_salted_join_distributes_hot_keys_and_preserves_rows(spark, skewed, table):
    with session_settings(spark, NO_BROADCAST):
        joined_df = salted_lookup_join(skewed, table, ["key"])
        n_correct = count_if(col("value").eqNullSafe(col("key") + 1)).alias("right")
        task_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("n"), n_correct)
            .collect()
        )
    assert (
        sum(task.n for task in task_counts)
        == sum(task.right for task in task_counts)
        == N_ROWS
    )
    assert max(task.n for task in task_counts) < N_ROWS / 8


def test_adaptive_join_with_aggregate_splits_skewed_partitions(spark, skewed, table):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64kb",
    }
    with session_settings(spark, NO_BROADCAST | low_skew_thresholds):
        joined_df = adaptive_skew_join(
            skewed.withColumn("payload", rand(1)), table, ["key"]
        )
        assert "skew=true" in executed_plan(
            joined_df.agg(F.max("payload"), F.max("value"))
        )


def test_deduplication_uses_partial_aggregation_before_shuffle(skewed):
    plan = executed_plan(
        deduplicate_by_key(
            skewed.limit(9).withColumn("order", col("key") + 1), ["key"], "order"
        )
    )
    assert "partial_min" in plan and "Window" not in plan


def test_broadcast_and_collect_enforce_row_limits(spark, table):
    with session_settings(spark, NO_BROADCAST):
        summary_df = table.filter("key < 10")
        for max_rows, expected in [(10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")]:
            assert expected in executed_plan(
                summary_df.join(broadcast_if_small(summary_df, max_rows), "key")
            )
    with pytest.raises(TooLargeError):
        collect_bounded(summary_df, "rows", max_rows=9)


@pytest.mark.parametrize(
    "wide", ["repeat(id, 50000)", "array(named_struct('text', repeat(id, 50000)))"]
)
def test_wide_rows_are_size_checked_before_collect(spark, monkeypatch, wide):
    wide_df = spark.range(100, 400, numPartitions=4).selectExpr("id", f"{wide} AS wide")
    collected = []
    to_arrow = type(wide_df).toArrow

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", to_arrow_spy)
    assert not materialize_if_small(wide_df).is_small
    assert sum(table.nbytes for table in collected) < 10_000
    small_df = wide_df.filter("id < 103")
    assert (
        materialize_if_small(small_df).is_small
        and sorted(materialize_if_small(small_df).rows.collect()) == small_df.collect()
    )


def test_reused_baseline_is_not_reaggregated_or_reshuffled(spark, run):
    def make_counts(df, *exprs):
        return df.selectExpr(
            "explode(array('kind', 'size')) feature",
            "string(id) feature_value",
            "1L n",
            *exprs,
        )

    baseline_df = run.table("baseline", lambda: make_counts(spark.range(100_000)))
    baseline = Baseline(
        baseline_df, Features({"kind": "string", "size": "bigint"}), ["day"]
    )
    with session_settings(spark, NO_BROADCAST):
        for day, n_values in enumerate([4, 5]):
            distances_df = baseline.skew_of(
                make_counts(spark.range(n_values), f"{day} day")
            )
            plan = executed_plan(distances_df)
            assert "percentile_approx" not in plan and "LeftSemi, BuildRight" in plan
            assert distances_df.filter(
                "feature = 'kind'"
            ).first().distance == pytest.approx(1 / n_values - 1e-5)


def test_window_filter_is_pushed_down_to_scan(spark, shop_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scan = executed_plan(log.prediction_window_filter(spark, shop_dir)).split(
            "PushedFilters"
        )[1]
    for predicate in (
        "EqualTo(model_name",
        "GreaterThanOrEqual(prediction_exec",
        "LessThanOrEqual(prediction_exec",
    ):
        assert predicate in scan
    assert "explanation" not in scan


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (inputs.duplicate_report, 2),
        (training.testset_evaluation, 1),
        (training.score_cutoff_sweep, 1),
        (scoring.candidate_shadow_scoring, 1),
        (explanations.shapley_exact, 1),
        (explanations.explanation_importance, 1),
        (evaluation.oos_evaluation_catchup, 2),
        (evaluation.confusion_counts, 2),
        (monitoring.category_frequencies, 2),
        (monitoring.skew_categorical, 2),
        (monitoring.drift_categorical, 1),
        (monitoring.attribution_skew, 2),
    ],
)
def test_each_input_is_scanned_and_parsed_once_in_the_jvm(
    spark, shop_dir, query, n_scans
):
    plan = executed_plan(query(spark, shop_dir))
    assert plan.count("FileScan") == n_scans
    assert plan.count("from_json") <= 1
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "SinglePartition",
    ):
        assert slow_operator not in plan
