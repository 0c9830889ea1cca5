"""Check that every query with a SQL equivalent exactly matches its reference SQL on the edge-case tables."""

from inspect import getmembers, isfunction, signature

import pytest

from scoreloom.operators import joins
from scoreloom.queries import (
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    inputs,
    inputs_sql,
    log,
    log_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from scoreloom.queries.shop import Shop
from tests.helpers import assert_matches_sql, session_settings

MODULES = {
    inputs: inputs_sql,
    training: training_sql,
    scoring: scoring_sql,
    explanations: explanations_sql,
    log: log_sql,
    evaluation: evaluation_sql,
    monitoring: monitoring_sql,
    streams: streams_sql,
}

# Each reference SQL constant is named after its query function, in uppercase.
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES.items()
    for name, query in getmembers(query_module, isfunction)
    if "sf_dir" in signature(query).parameters and hasattr(sql_module, name.upper())
]
SALTED_QUERIES = {
    "backfill_key_conflicts",
    "label_backfill",
    "late_label_corrections",
    "validity_window_match",
}


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, odd_dir, odd_db, query, sql):
    assert odd_db.sql(
        sql
    ).fetchall(), "the tables must give this query something to return"
    assert_matches_sql(query(spark, odd_dir), odd_db, sql)


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in CASES if case.id in SALTED_QUERIES]
)
def test_salting_preserves_results(spark, odd_dir, odd_db, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    original_table = Shop.table
    monkeypatch.setattr(
        Shop, "table", lambda shop, name: original_table(shop, name).repartition(5)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, odd_dir), odd_db, sql)
