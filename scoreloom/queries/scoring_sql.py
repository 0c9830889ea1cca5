"""DuckDB SQL reference queries for the `scoring` module."""

from scoreloom.queries.shop_sql import (
    DEPLOYED,
    LOG_COLUMNS,
    MAIN_MODEL,
    HAS_BINARY_LABELS,
    NEWEST_VERSIONS,
    count,
    first_label,
    in_batch,
    label,
    metrics,
    score,
)


def batch_run(models: str, base_date: str, lookback_days: str = "1") -> str:
    """Build a subquery for one batch run's predictions, with the first eight prediction log columns."""
    return f"""(
        SELECT member_id AS entity_id, {label("r", "m")} AS y_pred,
               TIMESTAMP '{base_date}' AS prediction_execution_date, prediction_window_sec, prediction_type,
               model_version_id, model_name, model_id
        FROM {models} m JOIN visits r ON {in_batch(f"DATE '{base_date}'", lookback_days)}
        WHERE member_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model_name, member_id ORDER BY visit_id) = 1
    )"""


BATCH_PREDICT_TABLE = f"""
SELECT r.*, model_id, model_version_id, {score("r", "m")} AS score FROM visits r, {MAIN_MODEL} m
"""

CHUNKED_SCORING = f"SELECT visit_id, member_id AS entity_id, {label('r', 'm')} AS y_pred FROM visits r, {MAIN_MODEL} m"

CUSTOM_MODEL_SCORING = """
SELECT visit_id, member_id AS entity_id,
       pow(depth, 3) / (pow(depth, 3) + pow(CASE WHEN is_mobile THEN 18 ELSE 14 END, 3)) AS score,
       (score > 0.1)::DOUBLE AS y_pred
FROM (SELECT *, greatest(coalesce(pageviews, 0), 0) AS depth FROM visits)
"""

CANDIDATE_SHADOW_SCORING = f"""
WITH scored AS (
    SELECT model_name, m.default_version_id, n.model_version_id AS candidate_version_id, visit_id,
           CASE WHEN visit_id IS NOT NULL THEN {score("r", "m")} END AS old_score, {score("r", "n")} AS new_score
    FROM {DEPLOYED} m JOIN {NEWEST_VERSIONS} n USING (model_name) LEFT JOIN visits r ON true
)
SELECT model_name, default_version_id, candidate_version_id, count(visit_id) AS n_rows,
       {count("old_score <= 0.1 AND new_score > 0.1")} AS n_gained,
       {count("old_score > 0.1 AND new_score <= 0.1")} AS n_lost,
       avg(abs(new_score - old_score)) AS mean_score_change
FROM scored GROUP BY ALL
"""

# The batch job's output, excluding the sampled explanations and skew reports.
BATCH_PREDICTION_LABELS = (
    f"SELECT * FROM {batch_run(DEPLOYED, '2016-08-09', 'window_len_day')}"
)

BATCH_PREDICTION_RESTART = f"""
SELECT model_name, model_version_id, prediction_execution_date, count(*) AS n_rows,
       count(DISTINCT entity_id) AS n_entities, {count("y_pred = 1")} AS n_positive
FROM (SELECT * FROM prediction_log UNION ALL BY NAME SELECT * FROM {batch_run(MAIN_MODEL, "2016-08-09")})
GROUP BY ALL
"""

PREDICTION_RUN_REPLACE = f"""
SELECT {LOG_COLUMNS} FROM prediction_log
WHERE NOT (model_name IN (SELECT model_name FROM {MAIN_MODEL}) AND prediction_execution_date::DATE = '2016-08-05')
UNION ALL BY NAME
SELECT * FROM {batch_run(MAIN_MODEL, "2016-08-05")}
"""

BATCH_PREDICTION_CATCHUP = f"""
SELECT run AS prediction_execution_date, member_id AS entity_id, visit_id, {label("r", "m")} AS y_pred,
       model_version_id
FROM generate_series(TIMESTAMP '2016-07-14', TIMESTAMP '2016-08-10', INTERVAL 1 DAY) AS runs(run)
JOIN visits r ON {in_batch("run::DATE", "1")}, {MAIN_MODEL} m
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run, member_id ORDER BY visit_id) = 1
"""

SCORE_THEN_EVALUATE_JOB = f"""
WITH matched AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS n_logged,
           coalesce({first_label("o.outcome_date IN ('2016-08-09', '2016-08-10')")}, 0) AS truth
    FROM {batch_run(DEPLOYED, "2016-08-09")} p
)
SELECT model_name, model_version_id, n_logged, count(*) AS n_pairs, {metrics()}
FROM matched WHERE {HAS_BINARY_LABELS} GROUP BY model_name, model_version_id, n_logged
"""

CUSTOM_SQL_PREDICTION_JOB = f"""
WITH profiles AS (
    SELECT model_name, member_id, os, is_mobile, country, sum(pageviews) AS pageviews, min(visit_time) AS first_seen
    FROM {DEPLOYED} JOIN visits ON visit_time::DATE BETWEEN DATE '2016-08-09' - window_len_day AND DATE '2016-08-09'
    WHERE member_id IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT model_name, member_id AS entity_id, model_version_id, TIMESTAMP '2016-08-09' AS prediction_execution_date,
           first_seen, {score("r", "m")} AS score
    FROM profiles r JOIN {DEPLOYED} m USING (model_name)
)
SELECT *, (score > 0.1)::DOUBLE AS y_pred, count(*) OVER (PARTITION BY model_name, entity_id) - 1 AS n_dropped
FROM scored QUALIFY row_number() OVER (PARTITION BY model_name, entity_id ORDER BY first_seen, score DESC) = 1
"""
