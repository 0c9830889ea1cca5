import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scoreloom.llm import queries, queries_sql
from scoreloom.llm.decontamination import drop_contaminated, find_contamination
from scoreloom.llm.winnowing import WinnowingSettings, winnow
from scoreloom.operators.frames import local_frame
from tests.helpers import (
    assert_matches_sql,
    executed_plan,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, lower_ascii, generate_text

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
EDGE_CASE_ITEMS = [
    (10, generate_text(1, 30)),
    (10, generate_text(1, 30)),
    (9, generate_text(6, 60_000)[-200:]),
    (2, "again and " * 500),
    (3, "Same, LINE"),
    (4, None),
    (5, "..."),
    (None, "one"),
]
SHUFFLE_JOIN_SETTINGS = WinnowingSettings(broadcast_bytes=0)
parametrize_join_strategies = pytest.mark.parametrize(
    "settings",
    [WinnowingSettings(), SHUFFLE_JOIN_SETTINGS],
    ids=["broadcast", "shuffled"],
)


def make_benchmark_df(spark, items):
    return local_frame(spark, items, "item_id bigint, text string")


def brute_force_contamination(docs, items, span_words=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - span_words + 1, bool(words))):
            ngram_index.setdefault(words[start : start + span_words], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


def test_winnowing_covers_every_span_with_low_fingerprint_density():
    positions, _ = winnow(
        np.random.default_rng(1).integers(0, 2**63, 5_000).view(np.uint64), 5, 10
    )
    assert np.diff(positions, prepend=-1, append=4_996).max() <= 6
    assert len(positions) < 0.32 * 5_000


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingSettings(),
        WinnowingSettings(7, 1),
        WinnowingSettings(8, 8),
        SHUFFLE_JOIN_SETTINGS,
        WinnowingSettings(7, 2, broadcast_bytes=400, screen_bits=1),
    ],
)
def test_matches_brute_force_on_two_word_vocabulary(spark, settings):
    rng = random.Random(4)
    docs = [
        (doc_id, " ".join(rng.choices("aB", k=rng.randrange(40))))
        for doc_id in range(300)
    ]
    docs += [docs[7], (None, docs[8][1]), (7, docs[9][1])]
    items = [
        (item_id, "-".join(rng.choices("Ab", k=rng.randrange(6, 24))))
        for item_id in range(20)
    ]
    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), settings
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == sort_rows(
        brute_force_contamination(docs, items, settings.span_words)
    )


@parametrize_join_strategies
def test_spans_are_maximal_and_do_not_cross_documents(spark, settings):
    words = [f"w{index}" for index in range(40)]
    texts = [
        "x y " + " ".join(words[5:35]) + " z",
        " ".join(words[:9]),
        " ".join(words[9:18]),
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(7, " ".join(words))]), settings
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans") == [
        (0, [{"start": 2, "end": 32, "item_id": "7"}]),
        (1, []),
        (2, []),
    ]


@parametrize_join_strategies
def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs, settings):
    expected = list(brute_force_contamination(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS))
    benchmark_df = make_benchmark_df(spark, EDGE_CASE_ITEMS)
    assert collect_sorted_rows(
        find_contamination(odd_docs, benchmark_df, settings), *COLUMNS
    ) == sort_rows(expected)
    clean_df = drop_contaminated(odd_docs, benchmark_df, settings)
    assert clean_df.columns == odd_docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        doc for doc, row in zip(EDGE_CASE_DOCUMENTS, expected) if not row[-1]
    )


def test_small_benchmark_avoids_shuffle(spark, odd_docs):
    assert "Exchange" not in executed_plan(
        drop_contaminated(odd_docs, make_benchmark_df(spark, EDGE_CASE_ITEMS))
    )


def test_large_benchmark_prefilters_fingerprints_before_shuffle(spark, query_run):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 20_000)),
            (2, f"{generate_text(2, 500)} {generate_text(3, 20)}"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [(7, generate_text(3, 20))]),
        SHUFFLE_JOIN_SETTINGS,
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,)]
    assert query_run.stored_table("suspects").count() <= 11


@parametrize_join_strategies
def test_matches_text_containing_invalid_utf8(spark, settings):
    # Synthetic text containing an invalid UTF-8 byte.
    corrupt_df = spark.range(1).withColumn(
        "text", lit(b"caf\xe9 au lait").cast("string")
    )
    result_df = find_contamination(
        corrupt_df.toDF("doc_id", "text"), corrupt_df.toDF("item_id", "text"), settings
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit") == [(3, 3)]


@parametrize_join_strategies
def test_empty_tables(spark, odd_docs, no_docs, settings):
    assert (
        find_contamination(
            no_docs, make_benchmark_df(spark, EDGE_CASE_ITEMS), settings
        ).collect()
        == []
    )
    for items in ([], [(5, "...")]):
        assert drop_contaminated(
            odd_docs, make_benchmark_df(spark, items), settings
        ).count() == len(EDGE_CASE_DOCUMENTS)


def test_broadcast_and_shuffle_joins_return_same_spans(spark, corpus_dir):
    tables = [
        queries.read_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    ]
    assert collect_sorted_rows(
        find_contamination(*tables, SHUFFLE_JOIN_SETTINGS)
    ) == collect_sorted_rows(find_contamination(*tables))


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_db, queries_sql.BENCHMARK_CONTAMINATION)
    assert result_df.filter("contaminated").count() > 0
