"""DuckDB SQL equivalents of the queries in `log`."""

from scoreloom.queries.shop_sql import EXPIRY, LAST_WEEKS_PAIRS, count, last_anomaly

PREDICTION_LOG_MIGRATION = f"""
SELECT *, {EXPIRY} AS prediction_valid_until, prediction_execution_date::DATE AS execution_dt
FROM prediction_log WHERE entity_id IS NOT NULL AND NOT isnan(y_pred)
"""

PREDICTION_LOG_VALIDATION = f"""
SELECT model_name, prediction_execution_date, count(*) AS n_rows, {count("entity_id IS NULL")} AS n_null_id,
       {count("y_pred IS NULL OR isnan(y_pred)")} AS n_no_label,
       {count("NOT isnan(y_pred) AND y_pred NOT IN (0, 1)")} AS n_non_binary,
       count(entity_id) - count(DISTINCT entity_id) AS n_duplicates,
       count(DISTINCT model_version_id) AS n_versions, {count("resource_name IS NULL")} AS n_unregistered
FROM prediction_log LEFT JOIN model_versions USING (model_name, model_version_id)
GROUP BY model_name, prediction_execution_date
"""

BACKFILL_KEY_CONFLICTS = """
SELECT entity_id, prediction_execution_date, model_name, count(*) AS n_rows,
       count(DISTINCT model_version_id) AS n_versions, count(DISTINCT y_pred) FILTER (NOT isnan(y_pred)) AS n_labels
FROM prediction_log WHERE entity_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

PREDICTION_WINDOW_FILTER = f"""
SELECT y_pred, entity_id, prediction_execution_date, model_id, model_version_id, model_name
FROM prediction_log
WHERE model_name = 'buyer_promo' AND prediction_execution_date >= DATE '2016-07-27' AND {EXPIRY} <= DATE '2016-08-10'
"""

CURRENT_PREDICTIONS = f"""
SELECT model_name, entity_id, y_pred, prediction_execution_date, {EXPIRY} AS prediction_valid_until
FROM prediction_log
WHERE TIMESTAMP '2016-08-08 12:00:00' BETWEEN prediction_execution_date AND {EXPIRY}
  AND entity_id IS NOT NULL AND NOT isnan(y_pred)
QUALIFY row_number() OVER (
    PARTITION BY model_name, entity_id ORDER BY prediction_execution_date DESC, {EXPIRY} DESC, y_pred DESC) = 1
"""

LABEL_BACKFILL = f"""
SELECT stored.* REPLACE (coalesce(truth, y_actual) AS y_actual)
FROM prediction_log stored
LEFT JOIN (SELECT DISTINCT entity_id, prediction_execution_date, model_name, truth FROM {LAST_WEEKS_PAIRS})
    USING (entity_id, prediction_execution_date, model_name)
"""

_DELIVERED = """(
    SELECT model_name, member_id AS entity_id, TIMESTAMP '2016-08-08' AS prediction_execution_date,
           max(explanation) AS chosen, true AS delivered
    FROM explanations WHERE run_date = '2016-08-08' GROUP BY ALL
)"""

EXPLANATION_MERGE = f"""
SELECT p.* REPLACE (CASE WHEN delivered AND model_name = 'buyer_core' THEN chosen ELSE explanation END AS explanation)
FROM prediction_log p LEFT JOIN {_DELIVERED} USING (model_name, entity_id, prediction_execution_date)
"""

MONITOR_RESULT_MERGE = f"""
WITH reports AS (
    SELECT model_name, arg_max(file_text, file_path) AS report
    FROM anomaly_files WHERE run_date = '2016-08-08' GROUP BY model_name
)
SELECT entity_id, model_name, model_version_id,
       CASE WHEN delivered AND enable_explanation THEN chosen ELSE explanation END AS explanation,
       CASE WHEN delivered AND enable_drift_monitoring AND report IS NOT NULL
            THEN to_json({last_anomaly("report")})::VARCHAR ELSE feature_skew END AS feature_skew
FROM prediction_log
LEFT JOIN {_DELIVERED} USING (model_name, entity_id, prediction_execution_date)
LEFT JOIN model_configs USING (model_name)
LEFT JOIN reports USING (model_name)
WHERE prediction_execution_date = TIMESTAMP '2016-08-08'
"""
