import json
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from scoreloom.functions.histograms import bin_number, jensen_shannon
from scoreloom.functions.json_values import parse_json_map, quote_json_string
from scoreloom.functions.labels import predicted_label
from scoreloom.functions.metrics import (
    METRIC_NAMES,
    round_baseline_metric,
    metrics_json,
    meets_threshold,
)
from scoreloom.functions.text import last_anomaly
from scoreloom.functions.times import (
    epoch_micros,
    from_epoch_micros,
    add_seconds,
    format_utc,
    window_start,
)
from scoreloom.operators.frames import local_frame
from scoreloom.operators.json_lines import parse_lines
from scoreloom.queries.shop import FEATURES


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, sql_type, values):
        df = local_frame(spark, [(value,) for value in values], f"x {sql_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return apply


def test_score_equal_to_threshold_predicts_negative_class(evaluate):
    scores = [0.1, math.nextafter(0.1, 1), math.nan, None]
    assert evaluate(predicted_label, "double", scores) == [0.0, 1.0, None, None]


def test_metric_equal_to_threshold_passes(evaluate):
    assert evaluate(
        lambda x: meets_threshold(x, lit(0.75)), "double", [0.75, 0.7499]
    ) == [True, False]


def test_baseline_metrics_round_half_to_even(evaluate):
    assert evaluate(round_baseline_metric, "double", [0.03125, 0.09375, 0.00015]) == [
        0.0312,
        0.0938,
        0.0002,
    ]


def test_undefined_metrics_are_stored_as_minus_one(spark):
    metrics_df = local_frame(
        spark,
        [(math.nan, None, 0.5, 0.0)],
        ", ".join(f"{name} double" for name in METRIC_NAMES),
    )
    assert json.loads(metrics_df.select(metrics_json()).first()[0]) == dict(
        zip(METRIC_NAMES, [-1, -1, 0.5, 0])
    )


def test_last_anomaly_is_extracted_without_line_feeds(evaluate):
    reports = ["anomaly_info a\nanomaly_info b\r\n", "nothing", ""]
    assert evaluate(last_anomaly, "string", reports) == ["anomaly_info b\r", None, None]


def test_json_quoting_uses_minimal_escaping(evaluate):
    text = "a\"b\\c/é\r\t😀'"
    assert evaluate(quote_json_string, "string", [text, None]) == [
        json.dumps(text, ensure_ascii=False),
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone(evaluate):
    # The first timestamp falls in the daylight saving time (DST) gap of the test session's time zone.
    dst_gap = datetime(2016, 3, 13, 2, 30, 0, 7)
    pre_epoch = datetime(1969, 12, 31, 23)
    timestamps = [dst_gap, pre_epoch]
    assert (
        evaluate(
            lambda x: from_epoch_micros(epoch_micros(x)), "timestamp_ntz", timestamps
        )
        == timestamps
    )
    assert evaluate(lambda x: add_seconds(x, 86_400), "timestamp_ntz", [dst_gap]) == [
        dst_gap.replace(day=14)
    ]
    assert evaluate(format_utc, "timestamp_ntz", [dst_gap]) == [
        "2016-03-13 02:30:00+00:00"
    ]
    window_starts = evaluate(lambda x: window_start(x, 2), "timestamp_ntz", timestamps)
    assert window_starts == [datetime(2016, 3, 13, 2), datetime(1969, 12, 31, 22)]


def test_last_bin_includes_upper_bound_and_constant_column_has_one_bin(evaluate):
    assert evaluate(
        lambda x: bin_number(x, 0.0, 10.0), "double", [0.0, 0.99, 1.0, 10.0]
    ) == [0, 0, 1, 9]
    assert evaluate(lambda x: bin_number(x, 3.0, 3.0), "double", [3.0]) == [0]


def test_jensen_shannon_is_zero_for_equal_and_one_for_disjoint_distributions(evaluate):
    histogram_pairs = [
        [[1, 2], [2, 4]],
        [[1, 0], [0, 5]],
        [[1, 1], [1, 0]],
        [[1, 0], [1, 1]],
        [[0, 0], [1, 1]],
    ]
    actual = evaluate(
        lambda x: jensen_shannon(x[0], x[1]), "array<array<bigint>>", histogram_pairs
    )
    partial_overlap_divergence = pytest.approx(1.5 - 0.75 * math.log2(3))
    assert actual == [
        0.0,
        1.0,
        partial_overlap_divergence,
        partial_overlap_divergence,
        None,
    ]


def generate_corrupted_lines(count):
    """Yield valid JSON lines after applying up to two random edits to each. The corruption is synthetic."""
    rng = random.Random(3)
    valid_lines = [
        '{"X": ["a", true, "b\\n", 12], "y": 1}',
        '{"y":0.5,"k":[1,{"y":2}],"X":[null,false,"",-3],"k":null}',
    ]
    tokens = [
        "",
        "",
        *"{}[],:\"' \t0-.eX\\",
        "null",
        "NaN",
        "true",
        "1.0",
        "//",
        "}]",
        '"seal"',
    ]
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(tokens) + line[pos + rng.randint(0, 2) :]
        yield line


def parse_strict_json_object(line):
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_parse_json_map_accepts_only_single_complete_object(evaluate):
    lines = list(generate_corrupted_lines(4_000))
    parsed_flags = evaluate(lambda x: parse_json_map(x).isNotNull(), "string", lines)
    assert [
        line
        for line, is_parsed in zip(lines, parsed_flags)
        if is_parsed != (parse_strict_json_object(line) is not None)
    ] == []


def test_parse_lines_matches_strict_json_parser(spark):
    def compute_expected_row(line):
        record = parse_strict_json_object(line) or {}
        feature_values = record.get("X")
        label = record.get("y")
        if (
            not isinstance(feature_values, list)
            or len(feature_values) != 4
            or type(label) not in (int, float)
            or not -1 < label < 2
        ):
            return None
        types_match = all(
            value is None or type(value) is dtype
            for value, dtype in zip(feature_values, (str, bool, str, int))
        )
        return (*feature_values, int(label)) if types_match else None

    parsed_df = parse_lines(
        local_frame(
            spark, [(line,) for line in generate_corrupted_lines(4_000)], "line string"
        ),
        FEATURES,
    )
    actual = {
        line: tuple(values) if well_formed else None
        for line, *values, well_formed in parsed_df.collect()
    }
    assert [
        line for line, values in actual.items() if values != compute_expected_row(line)
    ] == []
