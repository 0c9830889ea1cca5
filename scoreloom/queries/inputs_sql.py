"""DuckDB SQL equivalents of the queries in `inputs`."""

from scoreloom.queries.shop_sql import (
    DEPLOYED,
    EXPIRY,
    HELD_OUT,
    INSTANCES,
    PARSED_LINES,
    REQUESTS,
    count,
    in_batch,
    last_anomaly,
)

TASK_ENTRY_POINT = f"""
WITH tasks AS (
    SELECT c.*, 'training' AS task_type, NULL::DATE AS min_date, NULL::DATE AS max_date,
           (SELECT count(*) FROM training_rows) AS n_input
    FROM model_configs c
    UNION ALL
    SELECT c.*, 'batch_prediction', DATE '2016-08-09' - window_len_day, DATE '2016-08-09',
           (SELECT count(*) FROM visits WHERE {in_batch("DATE '2016-08-09'", "window_len_day")})
    FROM model_configs c
    UNION ALL
    SELECT c.*, 'oos_evaluation', DATE '2016-08-10' - schedule_frequency_day, DATE '2016-08-10',
           (SELECT count(*) FROM prediction_log p
            WHERE p.model_name = c.model_name AND {EXPIRY} <= DATE '2016-08-10'
              AND prediction_execution_date >= DATE '2016-08-10' - schedule_frequency_day)
    FROM model_configs c
)
SELECT model_name, task_type, min_date, max_date, n_input,
       CASE WHEN task_type <> 'batch_prediction' AND len(list_filter(
                     eval_metrics, lambda name: name IS NULL OR name NOT IN ('accuracy', 'precision', 'recall', 'f1')
                 )) > 0 THEN 'unknown_metric'
            WHEN task_type = 'batch_prediction' AND model_name NOT IN (SELECT model_name FROM {DEPLOYED})
                THEN 'no_model'
            WHEN n_input = 0 THEN 'no_input'
            ELSE 'ready' END AS status
FROM tasks
"""

WINDOWED_INPUT_SNAPSHOT = (
    "SELECT * FROM visits WHERE visit_date BETWEEN '20160802' AND '20160809'"
)

TESTSET_LOAD = f"SELECT file_name, os, is_mobile, country, pageviews, y FROM {HELD_OUT}"

TESTSET_FILE_REPORT = f"""
SELECT file_name, starts_with(file_name, 'test_') AS selected, count(*) AS n_lines,
       {count("line = ''")} AS n_empty,
       {count("well_formed")} AS n_good,
       {count("NOT well_formed AND line <> ''")} AS n_malformed,
       {count("well_formed AND y = 1")} AS n_positive,
       {count("well_formed AND (os IS NULL OR is_mobile IS NULL OR country IS NULL OR pageviews IS NULL)")}
           AS n_incomplete
FROM {PARSED_LINES} GROUP BY file_name
"""

TESTSET_EXPORT = "SELECT os, is_mobile, country, pageviews, y::INTEGER AS y FROM training_rows WHERE y IN (0, 1)"

DUPLICATE_REPORT = """
WITH sizes AS (
    SELECT 'visits' AS source, visit_date AS date_text, member_id, count(*) AS n FROM visits GROUP BY ALL
    UNION ALL
    SELECT 'outcomes', strftime(outcome_date, '%Y%m%d'), member_id, count(*) FROM outcomes GROUP BY ALL
)
SELECT source, date_text, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (member_id IS NULL), 0)::BIGINT AS n_null_id,
       count(member_id) AS n_entities,
       n_rows - n_null_id - n_entities AS n_dropped,
       coalesce(max(n) FILTER (member_id IS NOT NULL), 0) AS max_rows
FROM sizes GROUP BY source, date_text
"""

REQUEST_LOG_FLATTEN = f"SELECT * EXCLUDE (window_date), (served_score > 0.1)::DOUBLE AS y_pred FROM {INSTANCES}"

ENDPOINT_TRAFFIC = f"""
SELECT endpoint_path, model_name, model_version_id, string_split(endpoint_path, '/')[-1] AS endpoint_id,
       count(*) AS n_requests, coalesce(sum(len(instances)), 0)::BIGINT AS n_instances,
       {count("predictions IS NULL")} AS n_failed, min(logging_time) AS first_time, max(logging_time) AS last_time
FROM (SELECT *, rtrim(nullif(regexp_extract(endpoint, '(?s)projects/.*'), ''), '/') AS endpoint_path FROM {REQUESTS})
GROUP BY endpoint_path, model_name, model_version_id
"""

ANOMALY_TEXT_SLICE = f"""
SELECT file_path, model_name, run_date, {last_anomaly("file_text")} AS anomaly_text FROM anomaly_files
"""


def _extract_number_after(marker: str) -> str:
    return rf"try_cast(regexp_extract(string_split(block, '{marker}')[2], '^[0-9]+(\.[0-9]+)?') AS DOUBLE)"


ANOMALY_REPORT_ROWS = f"""
WITH blocks AS (
    SELECT *, unnest(pieces) AS block, generate_subscripts(pieces, 1)::INTEGER AS block_no
    FROM (SELECT *, string_split(file_text, 'anomaly_info')[2:] AS pieces FROM anomaly_files)
)
SELECT file_path, block_no, model_name, run_date,
       CASE WHEN regexp_matches(block, 'key: "[^"]*"') THEN regexp_extract(block, 'key: "([^"]*)"', 1) END AS feature,
       {_extract_number_after("distance: ")} AS distance, {_extract_number_after("threshold: ")} AS threshold
FROM blocks
"""
