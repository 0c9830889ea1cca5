"""DuckDB SQL equivalents of the queries in `monitoring` that return exact results."""

from scoreloom.queries.shop_sql import (
    DEPLOYED,
    INSTANCES,
    MODEL_FEATURES,
    REQUESTS,
    count,
    distances,
    in_batch,
    json_number,
    unpivot_features,
    term_shares,
)

_CATEGORICAL = ("os", "is_mobile", "country", "landing_path")
_NUMERIC = ("pageviews", "session_sec")
_BOTH_SIDES = """(
    SELECT true AS is_base, * FROM training_rows UNION ALL BY NAME SELECT false AS is_base, * FROM visits
)"""
_CURRENT_BATCH = in_batch("DATE '2016-08-09'", "window_len_day")
_PREVIOUS_BATCH = in_batch("(DATE '2016-08-08' - window_len_day)", "window_len_day")


def _batch_checks(baseline_source: str, threshold: str, tolerance: float) -> str:
    datasets_sql = f"""(
        SELECT model_name, true AS is_base, r.* FROM {baseline_source}
        UNION ALL BY NAME
        SELECT model_name, false AS is_base, r.* FROM model_configs JOIN visits r ON {_CURRENT_BATCH}
    )"""
    return f"""
        SELECT model_name, feature, distance, threshold, coalesce(distance - threshold > {tolerance}, false) AS anomaly
        FROM (SELECT model_name, feature, {threshold} AS threshold FROM model_configs, {MODEL_FEATURES})
        LEFT JOIN {distances(unpivot_features(datasets_sql), "model_name")} USING (model_name, feature)
        WHERE threshold IS NOT NULL
    """


BATCH_MONITORING_JOB = _batch_checks(
    "model_configs, training_rows r",
    f"""coalesce({json_number("skew_thresholds", "feature")},
                 CASE WHEN default_skew_threshold > 0 THEN default_skew_threshold END)""",
    0,
)

DRIFT_ANOMALIES = _batch_checks(
    f"model_configs JOIN visits r ON {_PREVIOUS_BATCH}",
    json_number("drift_thresholds", "feature"),
    1e-12,
)


def _attribution_checks(serving_condition: str) -> str:
    return f"""
        SELECT model_name, feature, t.share AS training_share, s.share AS serving_share,
               abs(t.share - s.share) AS distance, {json_number("attrib_skew_thresholds", "feature")} AS threshold,
               coalesce(distance > threshold, false) AS anomaly
        FROM (SELECT * FROM {DEPLOYED}, {MODEL_FEATURES})
        LEFT JOIN {term_shares(f"{DEPLOYED} m, training_rows r")} t USING (model_name, feature)
        LEFT JOIN {term_shares(f"{DEPLOYED} m JOIN visits r ON {serving_condition}")} s USING (model_name, feature)
    """


ATTRIBUTION_SKEW = _attribution_checks("true")

BATCH_HEALTH_CHECKS = f"""
SELECT 'skew' AS "check", * FROM ({BATCH_MONITORING_JOB})
UNION ALL SELECT 'drift', * FROM ({DRIFT_ANOMALIES})
UNION ALL SELECT 'attribution', * EXCLUDE (training_share, serving_share)
          FROM ({_attribution_checks(_CURRENT_BATCH)}) WHERE threshold IS NOT NULL
"""

FEATURE_STATISTICS = f"""
WITH usable AS (
    SELECT is_base, feature, true AS present, CASE WHEN x IS NULL OR isfinite(x) THEN val END AS val,
           CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT *, CASE WHEN feature IN {_NUMERIC} THEN val::DOUBLE END AS x
        FROM {unpivot_features(_BOTH_SIDES, *_CATEGORICAL, *_NUMERIC)}
    )
), wanted AS (
    SELECT *, unnest({[*_CATEGORICAL, *_NUMERIC]}) AS feature
    FROM (VALUES ('training', true), ('serving', false)) AS sides(side, is_base)
)
SELECT side, feature, count(val) AS n_values, count(present) - count(val) AS n_missing,
       CASE WHEN feature IN {_NUMERIC} THEN count(DISTINCT x) ELSE count(DISTINCT val) END AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
FROM wanted LEFT JOIN usable USING (is_base, feature) GROUP BY side, feature
"""

CATEGORY_FREQUENCIES = f"""
SELECT *, n_training / nullif(sum(n_training) OVER (PARTITION BY feature), 0) AS training_share,
       n_serving / nullif(sum(n_serving) OVER (PARTITION BY feature), 0) AS serving_share, n_training = 0 AS unseen
FROM (
    SELECT feature, val AS feature_value, {count("is_base")} AS n_training, {count("NOT is_base")} AS n_serving
    FROM {unpivot_features(_BOTH_SIDES, *_CATEGORICAL)} WHERE val IS NOT NULL GROUP BY ALL
)
"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS (
    SELECT is_base, feature, val::DOUBLE AS x FROM {unpivot_features(_BOTH_SIDES, *_NUMERIC)} WHERE isfinite(val::DOUBLE)
), bounds AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY feature
), binned AS (
    SELECT is_base, feature, CASE WHEN lo = hi THEN 0 ELSE least(9, floor(10 * (x - lo) / (hi - lo))) END AS bin
    FROM numbers JOIN bounds USING (feature)
)
SELECT feature, bin::INTEGER AS bin_no, lo + bin * (hi - lo) / 10 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       {count("is_base")} AS n_training, {count("NOT is_base")} AS n_serving
FROM (SELECT * FROM bounds, range(10) AS bins(bin)) LEFT JOIN binned USING (feature, bin)
GROUP BY feature, bin, lo, hi
"""


def _skew(features: tuple[str, ...]) -> str:
    return f"""
        SELECT feature, coalesce(n_base, 0) AS n_training, coalesce(n_current, 0) AS n_serving, distance
        FROM (SELECT unnest({list(features)}) AS feature)
        LEFT JOIN {distances(unpivot_features(_BOTH_SIDES, *features))} USING (feature)
    """


# Categorical skew without top_value, which is ambiguous when values tie.
CATEGORY_DISTANCES = _skew(_CATEGORICAL)
SKEW_NUMERIC = _skew(_NUMERIC)


def _drift(features: tuple[str, ...]) -> str:
    datasets_sql = """(
        SELECT *, visit_time::DATE + is_base::INTEGER AS window_date
        FROM visits, (VALUES (true), (false)) AS roles(is_base) WHERE visit_time IS NOT NULL
    )"""
    return f"""
        SELECT feature, window_date, n_current AS n_values, n_base AS n_previous, distance
        FROM {distances(unpivot_features(datasets_sql, *features), "window_date")} WHERE distance IS NOT NULL
    """


DRIFT_CATEGORICAL = _drift(_CATEGORICAL)
DRIFT_NUMERIC = _drift(_NUMERIC)

SERVED_SCORE_DRIFT = f"""
WITH scores AS (
    SELECT * FROM (SELECT model_name, window_date, unnest(predictions) AS score FROM {REQUESTS})
    WHERE score BETWEEN 0 AND 1
), shares AS (
    SELECT model_name, window_date, bin, avg((least(9, floor(10 * score)) = bin)::INTEGER) AS p
    FROM scores, range(10) AS bins(bin) GROUP BY ALL
), drift AS (
    SELECT a.model_name, a.window_date,
           sum(CASE WHEN a.p > 0 THEN a.p * log2(2 * a.p / (a.p + b.p)) ELSE 0 END
               + CASE WHEN b.p > 0 THEN b.p * log2(2 * b.p / (a.p + b.p)) ELSE 0 END) / 2 AS distance
    FROM shares a JOIN shares b ON a.model_name = b.model_name AND a.bin = b.bin AND a.window_date = b.window_date + 1
    GROUP BY ALL
)
SELECT model_name, window_date, count(*) AS n_scores, avg((score > 0.1)::INTEGER) AS positive_share,
       max(distance) AS distance
FROM scores LEFT JOIN drift USING (model_name, window_date) GROUP BY ALL
"""

SERVING_WINDOW_STATS = f"""
SELECT model_name, window_date::TIMESTAMP AS window_start, feature, val AS feature_value, count(*) AS n_instances
FROM {unpivot_features(INSTANCES)} GROUP BY ALL
"""
