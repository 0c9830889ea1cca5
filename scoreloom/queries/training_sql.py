"""DuckDB SQL equivalents of the `training` queries that do not train a model."""

from scoreloom.queries.shop_sql import (
    DEPLOYED,
    HELD_OUT,
    LATEST_BASELINES,
    METRIC_NAMES,
    NEWEST_VERSIONS,
    baseline_metrics,
    count,
    round_to_four_decimals,
    json_number,
    label,
    unpivot_features,
    metrics,
    score,
)


def _recorded_metric(key: str) -> str:
    raw_value = f"json_extract_string(CASE WHEN json_valid(metrics) THEN metrics END, '/' || {key})"
    return f"(CASE WHEN {raw_value} = 'NaN' THEN -1 ELSE {json_number('metrics', key)} END)"


TESTSET_EVALUATION = f"""
SELECT model_name, model_version_id,
       {count("y_pred = 1 AND y = 1")} AS tp, {count("y_pred = 1 AND y = 0")} AS fp,
       {count("y_pred = 0 AND y = 1")} AS fn, {count("y_pred = 0 AND y = 0")} AS tn, {baseline_metrics()}
FROM (SELECT m.*, y, {label("r", "m")} AS y_pred FROM model_versions m LEFT JOIN {HELD_OUT} r ON true)
GROUP BY model_name, model_version_id
"""

TRAINING_EVALUATION_JOB = f"""
SELECT model_name, model_version_id, tp + fp + fn + tn AS n_test, accuracy, "precision", recall, f1,
       CASE target_metric WHEN 'accuracy' THEN accuracy WHEN 'precision' THEN "precision"
                          WHEN 'recall' THEN recall WHEN 'f1' THEN f1 END >= target_metric_threshold AS deploy,
       CASE WHEN deploy THEN model_version_id ELSE c.default_version_id END AS default_version_id
FROM model_configs c
JOIN {NEWEST_VERSIONS} USING (model_name)
JOIN ({TESTSET_EVALUATION}) USING (model_name, model_version_id)
"""

_SCORED_LINES = f"(SELECT model_name, r.*, {label('r', 'm')} AS y_pred FROM {DEPLOYED} m, {HELD_OUT} r)"

METRICS_BY_SEGMENT = f"""
SELECT model_name, feature, val AS feature_value, count(*) AS n_lines, {metrics("y_pred", "y")}
FROM {unpivot_features(_SCORED_LINES, "os", "is_mobile", "country")} GROUP BY model_name, feature, val
"""

SCORE_CUTOFF_SWEEP = f"""
WITH scored AS MATERIALIZED (
    SELECT model_name, y, {score("r", "m")} AS score FROM {DEPLOYED} m LEFT JOIN {HELD_OUT} r ON true
), labelled AS (
    SELECT *, pct::INTEGER AS cutoff_pct, (y IS NOT NULL AND score > pct / 100)::INTEGER AS y_pred
    FROM scored, range(1, 100) AS cutoffs(pct)
)
SELECT model_name, cutoff_pct, {count("y_pred = 1")} AS n_positive, {metrics("y_pred", "y")}
FROM labelled GROUP BY model_name, cutoff_pct
"""

TRAIN_METRICS_APPEND = f"""
WITH history AS (
    SELECT model_name, model_id, model_version_id, written_at, metrics FROM train_metrics
    UNION ALL
    SELECT model_name, model_id, model_version_id, TIMESTAMP '2016-08-10',
           json_object('accuracy', accuracy, 'precision', "precision", 'recall', recall, 'f1', f1)::VARCHAR
    FROM (SELECT * FROM model_versions ANTI JOIN train_metrics USING (model_id, model_version_id))
    JOIN ({TESTSET_EVALUATION}) USING (model_name, model_version_id)
)
SELECT model_name, model_id, model_version_id, written_at, metric, {round_to_four_decimals(_recorded_metric("metric"))} AS metric_value
FROM history, {METRIC_NAMES}
"""

METRIC_GATE = f"""
SELECT model_name, model_version_id, written_at, target_metric, {_recorded_metric("target_metric")} AS metric_value,
       target_metric_threshold AS threshold, coalesce(metric_value >= threshold, false) AS gate_passed
FROM train_metrics JOIN model_configs USING (model_name)
"""

DEFAULT_VERSION_PROMOTION = f"""
WITH passing AS (
    SELECT v.* FROM model_versions v
    JOIN {LATEST_BASELINES} b USING (model_id, model_version_id)
    JOIN model_configs c ON c.model_name = v.model_name
    WHERE {json_number("metrics", "target_metric")} >= target_metric_threshold
)
SELECT model_name, default_version_id AS old_version_id, count(model_version_id) AS n_passing,
       coalesce(first(model_version_id ORDER BY created_at DESC, resource_name DESC), default_version_id)
           AS new_version_id,
       new_version_id IS DISTINCT FROM default_version_id AS changed
FROM model_configs LEFT JOIN passing USING (model_name) GROUP BY model_name, default_version_id
"""
