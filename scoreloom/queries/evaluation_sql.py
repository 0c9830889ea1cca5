"""DuckDB SQL equivalents of the queries in `evaluation`."""

from scoreloom.queries import log_sql
from scoreloom.queries.shop_sql import (
    EXPIRY,
    LAST_WEEKS_PAIRS,
    LATEST_BASELINES,
    HAS_BINARY_LABELS,
    METRIC_NAMES,
    count,
    first_label,
    json_number,
    metric_values,
    metrics,
    pairs,
)

_CONFIGURED_LOG = """
    prediction_log p JOIN (SELECT model_name, schedule_frequency_day FROM model_configs) USING (model_name)
"""

OOS_EVALUATION_JOB = f"""
WITH measured AS (
    SELECT model_name, model_id, model_version_id, count(*) AS n_pairs, {metrics()}
    FROM {pairs("DATE '2016-08-10' - schedule_frequency_day", "DATE '2016-08-10'", _CONFIGURED_LOG)}
    WHERE {HAS_BINARY_LABELS} GROUP BY model_name, model_id, model_version_id
)
SELECT measured.*, metrics AS train_metrics, coalesce(n_baselines, 0) AS n_baselines
FROM measured LEFT JOIN {LATEST_BASELINES} USING (model_id, model_version_id)
"""

OOS_EVALUATION_RESTART = f"""
SELECT model_name, prediction_execution_date, count(*) AS n_rows, count(y_actual) AS n_labelled,
       {count("y_actual = 1")} AS n_positive
FROM ({log_sql.LABEL_BACKFILL}) GROUP BY ALL
"""


def _weekly_pairs(step_days: int) -> str:
    series = f"generate_series(DATE '2016-07-20', DATE '2016-08-10', INTERVAL {step_days} DAY)"
    return pairs(
        "base_date - 7",
        "base_date",
        f"prediction_log p, (SELECT unnest({series})::DATE AS base_date)",
    )


OOS_EVALUATION_CATCHUP = f"""
SELECT base_date, model_name, model_version_id, count(*) AS n_pairs, {metrics()}
FROM {_weekly_pairs(1)} WHERE {HAS_BINARY_LABELS} GROUP BY base_date, model_name, model_version_id
"""

GROUND_TRUTH_DEDUP = """
SELECT member_id AS entity_id, outcome_id, y_actual, count(*) OVER (PARTITION BY member_id) - 1 AS n_dropped
FROM outcomes WHERE member_id IS NOT NULL AND outcome_date BETWEEN '2016-08-03' AND '2016-08-10'
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY outcome_id) = 1
"""

PREDICTION_TRUTH_PAIRS = f"""
SELECT truth AS y_actual, y_pred, entity_id,
       strftime(prediction_execution_date, '%Y-%m-%d %H:%M:%S+00:00') AS prediction_execution_date, model_name
FROM {LAST_WEEKS_PAIRS}
"""

PAIR_METRICS = f"""
WITH measured AS (
    SELECT model_name, count(*) AS n, {metrics()} FROM {LAST_WEEKS_PAIRS} WHERE {HAS_BINARY_LABELS} GROUP BY model_name
), wanted AS (
    SELECT DISTINCT model_name, unnest(eval_metrics) AS metric FROM model_configs
)
SELECT model_name, metric, coalesce(n, 0) AS n_pairs,
       CASE WHEN metric NOT IN ('accuracy', 'precision', 'recall', 'f1') THEN 'unknown_metric'
            WHEN n IS NULL THEN 'no_pairs' ELSE 'ok' END AS status,
       CASE metric WHEN 'accuracy' THEN accuracy WHEN 'precision' THEN "precision"
                   WHEN 'recall' THEN recall WHEN 'f1' THEN f1 END AS metric_value
FROM wanted LEFT JOIN measured USING (model_name) WHERE metric IS NOT NULL
"""

RAW_LABEL_ACCURACY = f"""
SELECT model_name, model_version_id, count(*) AS n_pairs, {count("y_pred = truth")} / count(*) AS accuracy
FROM {LAST_WEEKS_PAIRS} GROUP BY model_name, model_version_id
"""

CONFUSION_COUNTS = f"""
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY model_name, model_version_id) AS pair_share
FROM (
    SELECT model_name, model_version_id, truth AS y_actual,
           CASE WHEN NOT isnan(y_pred) THEN y_pred END AS y_pred, count(*) AS n_pairs
    FROM {LAST_WEEKS_PAIRS} GROUP BY 1, 2, 3, 4
)
"""

UNLABELLED_POLICY_METRICS = f"""
SELECT model_name, model_version_id, policy, count(*) AS n_pairs, {metrics()}
FROM {LAST_WEEKS_PAIRS}, (VALUES ('zero'), ('drop')) AS policies(policy)
WHERE {HAS_BINARY_LABELS} AND (policy = 'zero' OR raw_truth IS NOT NULL)
GROUP BY model_name, model_version_id, policy
"""

_KNOWN_AT_THE_TIME = """
    o.outcome_date BETWEEN base_date - 7 AND base_date AND o.received_at < base_date + INTERVAL 6 HOUR
"""

LATE_LABEL_CORRECTIONS = f"""
SELECT DISTINCT * FROM (
    SELECT base_date, entity_id, prediction_execution_date, model_name,
           coalesce({first_label(_KNOWN_AT_THE_TIME)}, 0) AS y_before, truth AS y_after
    FROM {_weekly_pairs(7)} p
) WHERE y_before <> y_after
"""

_WHILE_VALID = f"o.outcome_time BETWEEN prediction_execution_date AND {EXPIRY}"

VALIDITY_WINDOW_MATCH = f"""
SELECT entity_id, prediction_execution_date, model_name, model_version_id, y_pred,
       (SELECT count(DISTINCT outcome_id) FROM outcomes o WHERE o.member_id = p.entity_id AND {_WHILE_VALID})
           AS n_outcomes,
       coalesce({first_label(_WHILE_VALID)}, 0) AS y_actual
FROM prediction_log p WHERE entity_id IS NOT NULL
"""

BASELINE_AUDIT = f"""
SELECT model_id, model_version_id, coalesce(n, 0) AS n_predictions, coalesce(b.n_baselines, 0) AS n_baselines,
       CASE WHEN b.n_baselines IS NULL THEN 'missing' WHEN b.n_baselines = 1 THEN 'ok' ELSE 'duplicate' END AS status,
       written_at, metrics
FROM (SELECT model_id, model_version_id, count(*) AS n FROM prediction_log GROUP BY ALL)
FULL JOIN {LATEST_BASELINES} b USING (model_id, model_version_id)
"""

OOS_METRIC_DEGRADATION = f"""
WITH numbers AS (
    SELECT h.*, metric, {json_number("h.train_metrics", "metric")} AS trained,
           {json_number("oos_metrics", "metric")} AS observed
    FROM (SELECT DISTINCT * FROM oos_metric_history) h, {METRIC_NAMES}
)
SELECT model_id, model_version_id, metric, count(*) AS n_runs, avg(trained - observed) AS mean_drop,
       max(trained - observed) AS max_drop, max(written_at) AS last_written_at,
       first(trained - observed ORDER BY written_at DESC, trained - observed DESC) AS last_drop
FROM numbers WHERE trained <> -1 AND observed <> -1 GROUP BY ALL
"""

_METRIC_CASES = " ".join(
    f"WHEN '{name}' THEN {value}"
    for name, value in metric_values("guess", "fact").items()
)

CUSTOM_SQL_EVALUATION_JOB = f"""
WITH wanted AS (
    SELECT DISTINCT model_name, DATE '2016-08-10' - schedule_frequency_day AS first_day, unnest(eval_metrics) AS metric
    FROM model_configs
    WHERE len([name FOR name IN eval_metrics IF name IN ('accuracy', 'precision', 'recall', 'f1')]) = len(eval_metrics)
), labels AS (
    SELECT member_id, outcome_time, CASE WHEN NOT isnan(y_actual) THEN y_actual ELSE 0 END AS label FROM outcomes
), matched AS (
    SELECT *, coalesce((
        SELECT label FROM labels
        WHERE member_id = entity_id AND outcome_time::DATE BETWEEN first_day AND DATE '2016-08-10'
        ORDER BY outcome_time, label DESC LIMIT 1
    ), 0) AS truth
    FROM prediction_log JOIN wanted USING (model_name)
    WHERE entity_id IS NOT NULL AND prediction_execution_date >= first_day AND {EXPIRY} <= DATE '2016-08-10'
), measured AS (
    SELECT *, CASE WHEN metric = 'accuracy' THEN y_pred % 1 = 0 AND truth % 1 = 0 ELSE {HAS_BINARY_LABELS} END AS counts,
           CASE WHEN counts THEN y_pred END AS guess, CASE WHEN counts THEN truth END AS fact
    FROM matched
)
SELECT model_name, model_id, model_version_id, metric, count(*) AS n_pairs, count(fact) AS n_measured,
       CASE metric {_METRIC_CASES} END AS metric_value
FROM measured GROUP BY model_name, model_id, model_version_id, metric
"""
