"""DuckDB SQL equivalents of the queries in `explanations` that do not use sampling."""

from itertools import permutations

from scoreloom.queries.shop_sql import MAIN_MODEL, MODEL_FEATURES, json_number, terms

_TERMS = terms("r", "m")
_VISIT_TERMS = f"""
    SELECT DISTINCT visit_id, intercept, {", ".join(f"{term} AS t_{name}" for name, term in _TERMS.items())}
    FROM visits r, {MAIN_MODEL} m
"""

SHAPLEY_LINEAR = f"""
WITH baselines AS (
    SELECT {", ".join(f"coalesce(avg({term}), 0) AS b_{name}" for name, term in _TERMS.items())}
    FROM training_rows r, {MAIN_MODEL} m
)
SELECT visit_id, intercept + t_os + t_is_mobile + t_country + t_pageviews AS margin,
       intercept + b_os + b_is_mobile + b_country + b_pageviews AS base_margin,
       {", ".join(f"t_{name} - b_{name} AS attr_{name}" for name in _TERMS)}
FROM ({_VISIT_TERMS}), baselines
"""


def _coalition_value(coalition: tuple[str, ...]) -> str:
    return f"1 / (1 + exp(-({' + '.join(['intercept', *(f't_{name}' for name in _TERMS if name in coalition)])})))"


def _mean_marginal_contribution(feature: str) -> str:
    coalitions = [
        permutation[: permutation.index(feature)]
        for permutation in permutations(_TERMS)
    ]
    return f"({' + '.join(f'({_coalition_value((*coalition, feature))} - {_coalition_value(coalition)})' for coalition in coalitions)}) / {len(coalitions)}"


SHAPLEY_EXACT = f"""
SELECT visit_id, {_coalition_value(tuple(_TERMS))} AS score, {_coalition_value(())} AS base_score,
       {", ".join(f"{_mean_marginal_contribution(name)} AS attr_{name}" for name in _TERMS)}
FROM ({_VISIT_TERMS})
"""

EXPLANATION_IMPORTANCE = f"""
WITH numbers AS (
    SELECT model_name, run_date, feature, {json_number("explanation", "'attributions/' || feature")} AS x
    FROM explanations, {MODEL_FEATURES}
)
SELECT model_name, run_date, feature, count(*) AS n_values, avg(x) AS mean_attribution,
       avg(abs(x)) AS mean_abs_attribution,
       avg(abs(x)) / nullif(sum(avg(abs(x))) OVER (PARTITION BY model_name, run_date), 0) AS importance
FROM numbers WHERE x IS NOT NULL GROUP BY model_name, run_date, feature
"""
