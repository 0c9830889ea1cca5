import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from scoreloom.features import Features
from scoreloom.operators import dedup
from scoreloom.operators.distances import feature_distances, pair_counts
from scoreloom.operators.distributions import feature_statistics, value_counts
from scoreloom.operators.frames import local_frame
from scoreloom.operators.sketches import entity_reach, frequent_values
from scoreloom.operators.skew import compute_baseline_skew
from scoreloom.schemas import EXECUTION
from scoreloom.settings import ModelSettings
from tests.helpers import (
    assert_same_rows,
    max_operator_output_rows,
    collect_sorted_rows,
)

FEATURES = Features({"kind": "string", "size": "bigint"})
SCHEMA = "group int, kind string, size bigint"


def l_infinity_distance(left, right):
    a, b = Counter(left), Counter(right)
    return max(abs(a[value] / len(left) - b[value] / len(right)) for value in a | b)


def jensen_shannon_divergence(left, right):
    lo, hi = min(left + right), max(left + right)
    a, b = (
        Counter(min(9, 10 * (x - lo) // (hi - lo or 1)) for x in sample)
        for sample in (left, right)
    )
    probabilities = [
        (a[index] / len(left), b[index] / len(right)) for index in range(10)
    ]
    return (
        sum(
            p * math.log2(2 * p / sum(pair))
            for pair in probabilities
            for p in pair
            if p
        )
        / 2
    )


@pytest.fixture(scope="module")
def cases():
    """Return a baseline with tied value counts, groups missing random subsets of its values, and expected distances."""
    rng = random.Random(2)
    kind_counts = dict(zip("abcdefgh", (9, 9, 7, 7, 7, 6, 2, 1)))
    baseline = [
        (kind, rng.randint(0, 20))
        for kind, count in kind_counts.items()
        for _ in range(count)
    ]
    groups = [baseline]
    for _ in range(300):
        dropped_kinds = rng.sample(sorted(kind_counts), rng.choice([1, 1, 1, 2, 3, 8]))
        extra_rows = [
            (rng.choice("aghvwxyz"), rng.randint(-5, 30))
            for _ in range(rng.randint(1, 8))
        ]
        groups.append(
            [row for row in baseline if row[0] not in dropped_kinds] + extra_rows
        )
    baseline_kinds, baseline_sizes = zip(*baseline)
    expected = []
    for group_id, rows in enumerate(groups):
        kinds, sizes = zip(*rows)
        expected.append((group_id, "kind", l_infinity_distance(baseline_kinds, kinds)))
        expected.append(
            (group_id, "size", jensen_shannon_divergence(baseline_sizes, sizes))
        )
    return baseline, groups, expected


def make_value_counts_df(spark, groups):
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    return value_counts(local_frame(spark, rows, SCHEMA), FEATURES, ["group"])


def test_baseline_skew_matches_reference(spark, cases):
    baseline, groups, expected = cases
    skew_df = compute_baseline_skew(
        make_value_counts_df(spark, [baseline]).drop("group"),
        make_value_counts_df(spark, groups),
        FEATURES,
        ["group"],
    )
    assert_same_rows(collect_sorted_rows(skew_df), expected)


def test_continuous_feature_skew_is_exact_for_many_ranges_without_row_explosion(spark):
    # Multiples of 0.1 fall within floating-point rounding error of the bin edges.
    baseline = np.concatenate(
        [np.random.default_rng(0).uniform(-3, 3, 20_000), np.arange(-30, 31) / 10]
    )
    groups = [
        np.array([-3 - group_id % 40 / 10, 0.3, 3 + group_id // 40 / 10])
        for group_id in range(1_000)
    ]

    def compute_expected_divergence(group):
        lo, hi = group.min(), group.max()
        bins = (
            np.minimum(9, np.floor(10 * (sample - lo) / (hi - lo))).astype(int)
            for sample in (baseline, group)
        )
        probabilities = np.array(
            [np.bincount(indices, minlength=10) / len(indices) for indices in bins]
        )
        return float(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in probabilities.T
                for p in pair
                if p
            )
            / 2
        )

    features = Features({"size": "double"})
    schema = "group int, size double"
    serving_df = local_frame(
        spark,
        [(group_id, size) for group_id, group in enumerate(groups) for size in group],
        schema,
    )
    baseline_counts_df = value_counts(
        local_frame(spark, zip(baseline), "size double"), features
    )
    skew_df = compute_baseline_skew(
        baseline_counts_df,
        value_counts(serving_df, features, ["group"]),
        features,
        ["group"],
    )
    assert max_operator_output_rows(skew_df) <= len(baseline) + 10 * len(groups)
    assert_same_rows(
        skew_df.collect(),
        [
            (group_id, "size", compute_expected_divergence(group))
            for group_id, group in enumerate(groups)
        ],
    )


def test_integers_that_are_equal_as_doubles_count_as_distinct(spark):
    sizes_df = local_frame(spark, [(2**53,), (2**53 + 1,)], "size bigint")
    assert (
        feature_statistics(sizes_df, Features({"size": "bigint"})).first().n_distinct
        == 2
    )


def test_numbers_duplicates_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_COPIES_PER_TASK", 3)
    numbered_df = dedup.number_duplicates(
        local_frame(spark, zip(["a"] * 7 + [None] * 3), "kind string")
    )
    assert collect_sorted_rows(numbered_df) == [("a", i) for i in range(7)] + [
        (None, i) for i in range(3)
    ]


def test_paired_distances_are_symmetric_and_match_reference(spark, cases):
    baseline, groups, expected = cases
    count_dfs = make_value_counts_df(
        spark, [baseline] * len(groups)
    ), make_value_counts_df(spark, groups)
    for paired_df in (pair_counts(*count_dfs), pair_counts(*reversed(count_dfs))):
        assert_same_rows(
            collect_sorted_rows(feature_distances(paired_df, FEATURES, ["group"])),
            expected,
        )


def test_default_threshold_is_fallback_in_batch_and_override_online():
    model = ModelSettings(
        "m", default_skew_threshold=0.3, skew_thresholds={"kind": 0.1}
    )
    assert model.batch_skew_thresholds(FEATURES) == {"kind": 0.1, "size": 0.3}
    assert model.online_skew_thresholds(FEATURES) == {"kind": 0.3, "size": 0.3}
    assert ModelSettings("m", skew_thresholds={"kind": 0.1}).online_skew_thresholds(
        FEATURES
    ) == {"kind": 0.1}


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    row_id = col("id")
    value = (
        when(row_id % 50 == 0, "often")
        .when(row_id % 400 == 1, "seldom")
        .otherwise(row_id.cast("string"))
    )
    frequent_df = frequent_values(
        spark.range(400_000).select(value.alias("value")),
        "value",
        0.01,
        count_error=0.004,
    )
    assert collect_sorted_rows(frequent_df) == [
        ("often", 400_000, pytest.approx(8_000, abs=1_600))
    ]


def test_high_cardinality_entity_estimates_ignore_duplicates_and_row_order(spark):
    log_df = spark.range(200_000).select(
        col("id").cast("string").alias("entity_id"),
        lit("m").alias("model_name"),
        lit("2020-01-01").cast("timestamp_ntz").alias(EXECUTION),
    )
    variants = (
        log_df.coalesce(1),
        log_df.orderBy(desc("entity_id")).coalesce(1),
        log_df.union(log_df).repartition(5),
    )
    (estimate,) = {entity_reach(df).first().entities_day for df in variants}
    assert estimate == pytest.approx(200_000, rel=0.02)
