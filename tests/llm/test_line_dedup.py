import random

import numpy as np
import pytest

from scoreloom.llm import queries, queries_sql
from scoreloom.llm.cuckoo import CuckooFilter
from scoreloom.llm.line_dedup import LineIndex, dedup_lines, drop_duplicate_lines
from tests.helpers import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, lower_ascii


def brute_force_line_dedup(docs):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    min_doc_id_by_line = {}
    for doc_id, text in sorted(doc for doc in docs if None not in doc):
        for key in map(normalize, text.split("\n")):
            min_doc_id_by_line.setdefault(key, doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_doc_id_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def test_cuckoo_filter_supports_deletion_with_no_false_negatives_and_few_false_positives():
    retained_keys, deleted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 30_000)
    )
    cuckoo = CuckooFilter.holding(retained_keys)
    assert cuckoo.insert(deleted_keys) and cuckoo.contains(deleted_keys).all()
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(deleted_keys)
    assert cuckoo.contains(retained_keys).all()
    assert cuckoo.contains(np.concatenate([deleted_keys, absent_keys])).mean() < 0.0005
    with pytest.raises(KeyError):
        cuckoo.delete(absent_keys)
    assert not CuckooFilter.holding(retained_keys[:3]).insert(absent_keys[:100])


def test_matches_brute_force_on_edge_case_rows(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, "Same Line Here\néééééééé9\nééééééééé0"),
        (21, "éééééééé9\nééééééééé0\nÉéééééééé0"),
    ]
    docs_df = documents(spark, docs)
    expected = list(brute_force_line_dedup(docs))
    assert collect_sorted_rows(dedup_lines(docs_df)) == sort_rows(expected)
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "lines") == sort_rows(
        (row[0], row[3], "extra") for row in expected
    )


def test_empty_table(no_docs):
    assert dedup_lines(no_docs).collect() == []


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(3)
    lines = [f"line number {index}" for index in range(400)]
    docs = [
        (doc_id, "\n".join(["In every document", *rng.choices(lines, k=8)]))
        for doc_id in range(120)
    ]
    initial_docs = docs[60:66]
    inserted_docs = docs[:60] + docs[64:]
    remaining_docs = docs[50:]

    full_index = LineIndex.build(documents(spark, initial_docs), n_shards=4).insert(
        documents(spark, inserted_docs)
    )
    assert collect_sorted_rows(full_index.clean(documents(spark, docs))) == sort_rows(
        brute_force_line_dedup(docs)
    )

    full_index.save(str(tmp_path / "index"))
    pruned_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        documents(spark, [*docs[:50], (999, "unknown")])
    )
    assert collect_sorted_rows(
        pruned_index.clean(documents(spark, remaining_docs))
    ) == sort_rows(brute_force_line_dedup(remaining_docs))
    n_occupied_slots = sum(
        np.count_nonzero(np.frombuffer(slots, "<u2"))
        for (slots,) in collect_sorted_rows(pruned_index.filters, "slots")
    )
    assert (
        n_occupied_slots
        == pruned_index.counts.filter("n_references > 1").count()
        < full_index.counts.filter("n_references > 1").count()
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    assert_matches_sql(
        queries.deduplicated_lines(spark, corpus_dir),
        corpus_db,
        queries_sql.DEDUPLICATED_LINES,
    )
