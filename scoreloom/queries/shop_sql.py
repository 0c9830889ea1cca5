"""DuckDB SQL fragments shared by the shop reference queries. They favour readability over performance."""

LOG_COLUMNS = """
    entity_id, y_pred, prediction_execution_date, prediction_window_sec, prediction_type,
    model_version_id, model_name, model_id, y_actual, explanation, feature_skew
"""

EXPIRY = "(prediction_execution_date + to_seconds(prediction_window_sec))"

MODEL_FEATURES = (
    "(VALUES ('os'), ('is_mobile'), ('country'), ('pageviews')) AS features(feature)"
)
METRIC_NAMES = (
    "(VALUES ('accuracy'), ('precision'), ('recall'), ('f1')) AS names(metric)"
)

DEPLOYED = """(
    SELECT v.*, c.* EXCLUDE (model_name)
    FROM model_configs c
    JOIN model_versions v ON v.model_name = c.model_name AND v.model_version_id = c.default_version_id
)"""
MAIN_MODEL = f"(SELECT * FROM {DEPLOYED} WHERE model_name = 'buyer_core')"

NEWEST_VERSIONS = """(
    SELECT * FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, resource_name DESC) = 1
)"""

LATEST_BASELINES = """(
    SELECT *, count(*) OVER (PARTITION BY model_id, model_version_id) AS n_baselines FROM train_metrics
    QUALIFY row_number() OVER (PARTITION BY model_id, model_version_id ORDER BY written_at DESC, metrics DESC) = 1
)"""

REQUESTS = "(SELECT DISTINCT ON (request_id) *, logging_time::DATE AS window_date FROM endpoint_requests)"
INSTANCES = f"""(
    SELECT request_id, instance_no::INTEGER AS instance_no, logging_time, window_date, model_name,
           instance.member_id, instance.os, instance.is_mobile, instance.country, instance.pageviews,
           CASE WHEN len(predictions) = len(instances) AND NOT isnan(predictions[instance_no])
                THEN predictions[instance_no] END AS served_score
    FROM (SELECT *, unnest(instances) AS instance, generate_subscripts(instances, 1) AS instance_no FROM {REQUESTS})
)"""

PARSED_LINES = """(
    SELECT file_name, line_no, line,
           json_extract_string(doc, '$.X[0]') AS os,
           try_cast(json_extract_string(doc, '$.X[1]') AS BOOLEAN) AS is_mobile,
           json_extract_string(doc, '$.X[2]') AS country,
           try_cast(json_extract_string(doc, '$.X[3]') AS BIGINT) AS pageviews,
           try_cast(trunc(try_cast(json_extract_string(doc, '$.y') AS DOUBLE)) AS INTEGER) AS y,
           coalesce(
               json_array_length(doc, '$.X') = 4
               AND json_type(doc, '$.X[0]') IN ('VARCHAR', 'NULL')
               AND json_type(doc, '$.X[1]') IN ('BOOLEAN', 'NULL')
               AND json_type(doc, '$.X[2]') IN ('VARCHAR', 'NULL')
               AND json_type(doc, '$.X[3]') IN ('BIGINT', 'UBIGINT', 'NULL')
               AND json_type(doc, '$.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND y IN (0, 1),
               false
           ) AS well_formed
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM test_lines)
)"""
HELD_OUT = f"(SELECT * FROM {PARSED_LINES} WHERE well_formed AND starts_with(file_name, 'test_'))"


def terms(row: str, version: str) -> dict[str, str]:
    def category_weight(feature: str) -> str:
        matching_weights = f"[item.weight FOR item IN {version}.{feature}_weights IF item.category = {row}.{feature}]"
        return f"coalesce(list_sum({matching_weights}), 0)"

    return {
        "os": category_weight("os"),
        "is_mobile": f"(CASE WHEN {row}.is_mobile THEN {version}.mobile_weight ELSE 0 END)",
        "country": category_weight("country"),
        "pageviews": f"coalesce({version}.pageviews_weight * {row}.pageviews, 0)",
    }


def margin(row: str, version: str) -> str:
    return f"({version}.intercept + {' + '.join(terms(row, version).values())})"


def score(row: str, version: str) -> str:
    return f"(1 / (1 + exp(-{margin(row, version)})))"


def label(row: str, version: str) -> str:
    return f"({score(row, version)} > 0.1)::DOUBLE"


def json_number(text: str, key: str) -> str:
    """Build SQL extracting the number at `key` (a SQL expression) from JSON text, or null if there is none."""
    arguments = f"CASE WHEN json_valid({text}) THEN {text} END, '/' || {key}"
    is_number = f"json_type({arguments}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN json_extract_string({arguments})::DOUBLE END)"


def in_batch(base_date: str, lookback_days: str) -> str:
    return f"visit_date BETWEEN strftime({base_date} - {lookback_days}, '%Y%m%d') AND strftime({base_date}, '%Y%m%d')"


def first_label(condition: str, entity: str = "p.entity_id") -> str:
    """Build a subquery for the label of the entity's first matching outcome `o`; null if missing, null or NaN."""
    return f"""(
        SELECT CASE WHEN NOT isnan(o.y_actual) THEN o.y_actual END
        FROM outcomes o WHERE o.member_id = {entity} AND {condition} ORDER BY o.outcome_id LIMIT 1
    )"""


def pairs(start_date: str, end_date: str, source: str = "prediction_log p") -> str:
    """Build a subquery for predictions `p` made and expired within the date range, adding `raw_truth` and `truth`."""
    return f"""(
        SELECT *, coalesce(raw_truth, 0) AS truth FROM (
            SELECT *, {first_label(f"o.outcome_date BETWEEN {start_date} AND {end_date}")} AS raw_truth
            FROM {source}
            WHERE entity_id IS NOT NULL AND prediction_execution_date >= {start_date} AND {EXPIRY} <= {end_date}
        )
    )"""


LAST_WEEKS_PAIRS = pairs("DATE '2016-08-03'", "DATE '2016-08-10'")
HAS_BINARY_LABELS = "y_pred IN (0, 1) AND truth IN (0, 1)"


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def metric_values(predicted: str, actual: str) -> dict[str, str]:
    true_positives = count(f"{predicted} = 1 AND {actual} = 1")
    predicted_positives = count(f"{predicted} = 1")
    actual_positives = count(f"{actual} = 1")
    return {
        "accuracy": f"coalesce({count(f'{predicted} = {actual}')} / nullif(count({actual}), 0), 0)",
        "precision": f"coalesce({true_positives} / nullif({predicted_positives}, 0), 0)",
        "recall": f"coalesce({true_positives} / nullif({actual_positives}, 0), 0)",
        "f1": f"coalesce(2 * {true_positives} / nullif({predicted_positives} + {actual_positives}, 0), 0)",
    }


def metrics(predicted: str = "y_pred", actual: str = "truth") -> str:
    return ", ".join(
        f'{value} AS "{name}"'
        for name, value in metric_values(predicted, actual).items()
    )


def round_to_four_decimals(value: str) -> str:
    return f"(round_even(round(({value}) * 10000, 8), 0) / 10000)"


def baseline_metrics(predicted: str = "y_pred", actual: str = "y") -> str:
    values = metric_values(predicted, actual)
    values["accuracy"] = (
        f"CASE WHEN count({actual}) = 0 THEN -1 ELSE {values['accuracy']} END"
    )
    return ", ".join(
        f'{round_to_four_decimals(value)} AS "{name}"' for name, value in values.items()
    )


def unpivot_features(source: str, *features: str) -> str:
    """Build a subquery that unpivots feature columns into `feature` (name) and `val` (value cast to string)."""
    features = features or ("os", "is_mobile", "country", "pageviews")
    values = ", ".join(f"{name}::VARCHAR" for name in features)
    return f"(SELECT *, unnest({list(features)}) AS feature, unnest([{values}]) AS val FROM {source})"


def distances(source: str, *group_by: str) -> str:
    """Build a subquery computing `n_base`, `n_current` and the distribution `distance` per group and feature.

    `source` must contain the `group_by` columns, `feature`, `val` and `is_base`.
    """
    keys = ", ".join([*group_by, "feature"])
    return f"""(
        WITH usable AS (
            SELECT * FROM (
                SELECT *, CASE WHEN feature IN ('pageviews', 'session_sec') THEN val::DOUBLE END AS x FROM {source}
            ) WHERE val IS NOT NULL AND (x IS NULL OR isfinite(x))
        ), bounded AS (
            SELECT *, min(x) OVER (PARTITION BY {keys}) AS lo, max(x) OVER (PARTITION BY {keys}) AS hi FROM usable
        ), cells AS (
            SELECT {keys}, x IS NOT NULL AS is_number,
                   CASE WHEN x IS NULL THEN val WHEN lo = hi THEN '0'
                        ELSE least(9, floor(10 * (x - lo) / (hi - lo)))::INTEGER::VARCHAR END AS cell,
                   {count("is_base")} AS a, {count("NOT is_base")} AS b
            FROM bounded GROUP BY ALL
        ), shares AS (
            SELECT *, a / nullif(sum(a) OVER (PARTITION BY {keys}), 0) AS p,
                      b / nullif(sum(b) OVER (PARTITION BY {keys}), 0) AS q
            FROM cells
        )
        SELECT {keys}, sum(a)::BIGINT AS n_base, sum(b)::BIGINT AS n_current,
               CASE WHEN n_base = 0 OR n_current = 0 THEN NULL
                    WHEN bool_or(is_number) THEN sum(
                        CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
                        + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2
                    ELSE max(abs(p - q)) END AS distance
        FROM shares GROUP BY {keys}
    )"""


def term_shares(source: str, *group_by: str) -> str:
    """Build a subquery computing each feature's share of the absolute linear terms per model and group.

    `source` must join input rows `r` to model versions `m`.
    """
    keys = ", ".join(["model_name", *group_by])
    feature_terms = terms("r", "m")
    return f"""(
        SELECT {keys}, feature, sum(abs(term)) / nullif(sum(sum(abs(term))) OVER (PARTITION BY {keys}), 0) AS share
        FROM (
            SELECT m.{keys}, unnest({list(feature_terms)}) AS feature, unnest([{", ".join(feature_terms.values())}]) AS term
            FROM {source}
        )
        GROUP BY {keys}, feature
    )"""


def last_anomaly(text: str) -> str:
    last_block = f"'anomaly_info' || string_split({text}, 'anomaly_info')[-1]"
    return f"(CASE WHEN contains({text}, 'anomaly_info') THEN replace({last_block}, chr(10), '') END)"
