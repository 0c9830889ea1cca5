"""DuckDB SQL equivalents of the final results of the `streams` queries."""

from scoreloom.queries import monitoring_sql
from scoreloom.queries.shop_sql import (
    DEPLOYED,
    EXPIRY,
    INSTANCES,
    MAIN_MODEL,
    MODEL_FEATURES,
    REQUESTS,
    distances,
    first_label,
    json_number,
    label,
    unpivot_features,
    metrics,
    term_shares,
)

_ONLINE_THRESHOLDS = f"""(
    SELECT model_name, feature,
           CASE WHEN default_skew_threshold > 0 THEN default_skew_threshold
                ELSE {json_number("skew_thresholds", "feature")} END AS threshold
    FROM model_configs, {MODEL_FEATURES} WHERE threshold IS NOT NULL
)"""


def _skew_per_window(instances: str, *features: str) -> str:
    serving_and_training = f"""(
        SELECT false AS is_base, * FROM {instances}
        UNION ALL BY NAME
        SELECT true AS is_base, * FROM (SELECT DISTINCT model_name, window_start FROM {instances}), training_rows
    )"""
    return distances(
        unpivot_features(serving_and_training, *features), "model_name", "window_start"
    )


def _with_monitoring_window(rows: str) -> str:
    hours = "CASE WHEN monitor_interval_hrs > 0 THEN monitor_interval_hrs ELSE 24 END"
    return f"""(
        SELECT r.*, time_bucket(to_hours({hours}), logging_time, TIMESTAMP '1970-01-01') AS window_start
        FROM {rows} r JOIN model_configs USING (model_name)
    )"""


_DAILY_INSTANCES = (
    f"(SELECT *, window_date::TIMESTAMP AS window_start FROM {INSTANCES})"
)

ENDPOINT_MONITORING_JOB = f"""
SELECT model_name, window_start, feature, distance, threshold, coalesce(distance > threshold, false) AS anomaly
FROM (SELECT DISTINCT model_name, window_start FROM {_with_monitoring_window(REQUESTS)})
JOIN {_ONLINE_THRESHOLDS} USING (model_name)
LEFT JOIN {_skew_per_window(_with_monitoring_window(INSTANCES))} USING (model_name, window_start, feature)
"""

ENDPOINT_MONITORING_RESTART = f"""
SELECT r.model_name, window_date, count(*) AS n_requests, coalesce(sum(len(instances)), 0)::BIGINT AS n_instances,
       max(distance) AS os_distance
FROM {REQUESTS} r
LEFT JOIN {_skew_per_window(_DAILY_INSTANCES, "os")} s ON s.model_name = r.model_name AND window_start = window_date
GROUP BY ALL
"""

STREAM_SERVING_WINDOW_STATS = monitoring_sql.SERVING_WINDOW_STATS

_CONSECUTIVE_DAYS = f"""(
    SELECT * REPLACE (window_date + is_base::INTEGER AS window_date)
    FROM {INSTANCES}, (VALUES (true), (false)) AS roles(is_base)
)"""

STREAM_DRIFT_MONITOR = f"""
SELECT model_name, window_date, feature, distance, {json_number("drift_thresholds", "feature")} AS threshold,
       distance - threshold > 1e-12 AS anomaly
FROM {distances(unpivot_features(_CONSECUTIVE_DAYS), "model_name", "window_date")} JOIN model_configs USING (model_name)
WHERE distance IS NOT NULL AND threshold IS NOT NULL
"""

STREAM_ATTRIBUTION_SKEW = f"""
SELECT model_name, window_date, feature, t.share AS training_share, s.share AS serving_share,
       abs(t.share - s.share) AS distance, {json_number("attrib_skew_thresholds", "feature")} AS threshold,
       coalesce(distance > threshold, false) AS anomaly
FROM {term_shares(f"{DEPLOYED} m JOIN {INSTANCES} r USING (model_name)", "window_date")} s
JOIN model_configs USING (model_name)
LEFT JOIN {term_shares(f"{DEPLOYED} m, training_rows r")} t USING (model_name, feature)
WHERE threshold IS NOT NULL
"""

STREAM_LATE_REQUESTS = f"""
SELECT model_name, window_date, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       coalesce(sum(len(instances)) FILTER (late), 0)::BIGINT AS n_late_instances
FROM (SELECT *, received_at >= window_date + INTERVAL 25 HOUR AS late FROM {REQUESTS}) GROUP BY ALL
"""

_ON_TIME = f"""(
    FROM {_DAILY_INSTANCES}
    SEMI JOIN (FROM {REQUESTS} WHERE received_at < window_date + INTERVAL 25 HOUR) USING (request_id)
)"""

STREAM_CLOSED_WINDOW_SKEW = f"""
SELECT model_name, window_start, feature, distance, threshold, coalesce(distance > threshold, false) AS anomaly,
       n_on_time, n_late
FROM (SELECT *, window_date::TIMESTAMP AS window_start FROM ({STREAM_LATE_REQUESTS}))
JOIN {_ONLINE_THRESHOLDS} USING (model_name)
LEFT JOIN {_skew_per_window(_ON_TIME)} USING (model_name, window_start, feature)
WHERE window_start + INTERVAL 25 HOUR <= (SELECT max(received_at) FROM endpoint_requests)
"""

_VERSION_DAY = "model_name", "model_version_id", "window_date"

REDEPLOYMENT_MONITORING_JOB = f"""
WITH served AS (
    SELECT request_id, model_name, model_version_id, window_date
    FROM {REQUESTS} SEMI JOIN model_versions USING (model_name, model_version_id)
), windows AS (
    SELECT DISTINCT * EXCLUDE (request_id) FROM served
), recent AS (
    SELECT model_name, model_version_id, visits.*
    FROM model_versions JOIN visits ON visit_time >= created_at - INTERVAL 7 DAY AND visit_time < created_at
), sides AS (
    SELECT false AS is_base, * FROM {INSTANCES} JOIN served USING (request_id, model_name, window_date)
    UNION ALL BY NAME
    SELECT true AS is_base, * FROM windows JOIN recent USING (model_name, model_version_id)
    UNION ALL BY NAME
    SELECT true AS is_base, * FROM (FROM windows ANTI JOIN recent USING (model_name, model_version_id)), training_rows
)
SELECT model_name, model_version_id, window_date, feature, coalesce(n_base, 0) AS n_training,
       coalesce(n_current, 0) AS n_serving, distance, threshold,
       coalesce(distance > threshold + 1e-12, false) AS anomaly
FROM windows JOIN {_ONLINE_THRESHOLDS} USING (model_name)
LEFT JOIN {distances(unpivot_features("sides"), *_VERSION_DAY)} USING ({", ".join(_VERSION_DAY)}, feature)
"""

STREAM_REQUEST_SAMPLE = f"""
SELECT request_id, model_name, logging_time, coalesce(len(instances), 0) AS n_instances, rate AS sample_rate
FROM (
    SELECT *, CASE WHEN sample_rate <> 0 AND NOT isnan(sample_rate) THEN sample_rate ELSE 1 END AS rate
    FROM {REQUESTS} LEFT JOIN model_configs USING (model_name)
)
WHERE ('0x' || md5(request_id::VARCHAR)[:4])::INTEGER / 65536 < rate
"""

STREAM_SCORING_TO_LOG = f"""
SELECT member_id AS entity_id, {label("r", "m")} AS y_pred, visit_time::DATE::TIMESTAMP AS prediction_execution_date,
       prediction_window_sec, prediction_type, model_version_id, model_name, model_id
FROM visits r, {MAIN_MODEL} m WHERE member_id IS NOT NULL AND visit_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id, visit_time::DATE ORDER BY visit_id) = 1
"""

_APPLIES = f"NOT isnan(o.y_actual) AND o.outcome_time BETWEEN prediction_execution_date AND {EXPIRY}"

STREAM_LABEL_BACKFILL = f"""
SELECT * REPLACE (coalesce({first_label(_APPLIES)}, p.y_actual) AS y_actual) FROM prediction_log p
"""

STREAM_ONLINE_METRICS = f"""
WITH matched AS (
    SELECT model_name, window_date, (served_score > 0.1)::INTEGER AS y_pred,
           EXISTS (
               SELECT 1 FROM outcomes o
               WHERE o.member_id = i.member_id AND y_actual = 1
                 AND outcome_time BETWEEN logging_time AND logging_time + INTERVAL 86400 SECOND
           )::INTEGER AS truth
    FROM {INSTANCES} i WHERE member_id IS NOT NULL AND served_score IS NOT NULL
)
SELECT model_name, window_date, count(*) AS n_pairs, {metrics()} FROM matched GROUP BY model_name, window_date
"""
