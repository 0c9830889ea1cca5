import re
from collections import Counter

import pandas as pd
import pytest

from scoreloom.errors import ConfigError
from scoreloom.llm import queries, queries_sql
from scoreloom.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    ablations,
    apply_policy,
    compare_policies,
    filter_by_policy,
    rule_mask,
    build_rule_ledger,
)
from scoreloom.operators.frames import local_frame
from tests.helpers import (
    assert_matches_sql,
    executed_plan,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text


def brute_force_quality_stats(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_stats_match_brute_force_on_edge_cases(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a a a a"),
        (21, "a b c x a b c"),
        (22, "ab c d a bc d"),
        (23, "a a a"),
    ]
    ledger_df = build_rule_ledger(documents(spark, docs))
    actual = collect_sorted_rows(
        ledger_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(brute_force_quality_stats(*doc) for doc in docs)
    assert collect_sorted_rows(
        ledger_df.where("n_words = 0").select("failure_bits").distinct()
    ) == [(rule_mask(["too_few_words"]),)]


def test_each_defect_fails_the_expected_rule(spark):
    footer = "\nBack to top."
    cases = {
        generate_text(1, 50): "",
        generate_text(1, 49): "too_few_words",
        generate_text(1, 30, 30) + " " + generate_text(1, 30, 30): "repeated_words",
        generate_text(1, 60).upper(): "mostly_capitals",
        generate_text(1, 60).replace(" ", "# "): "many_symbols",
        " ".join(map(str, range(1000, 1060))): "few_letters",
        generate_text(1, 60).replace(" ", "abcdefgh "): "odd_word_length",
        generate_text(1, 60) + footer * 4: "",
    }
    result_df = apply_policy(build_rule_ledger(documents(spark, enumerate(cases))))
    expected = [(doc_id, rule, not rule) for doc_id, rule in enumerate(cases.values())]
    assert collect_sorted_rows(result_df, "doc_id", "failed_rules", "kept") == expected


def test_ablations_match_toggling_each_rule(spark):
    entries = [(bits, 10 + bits) for bits in (0, 0, 1, 2, 3, 3, 16, 18, 32, 33, 512)]
    ledger_df = local_frame(spark, entries, "failure_bits bigint, n_words bigint")
    report = {row.rule: row for row in ablations(ledger_df).collect()}
    for rule in RULES:
        masks = CURRENT_POLICY.mask, CURRENT_POLICY.mask ^ 1 << rule.bit
        flipped = [
            n_words
            for bits, n_words in entries
            if len({bits & mask == 0 for mask in masks}) == 2
        ]
        assert (report[rule.name].n_decided, report[rule.name].words_decided) == (
            len(flipped),
            sum(flipped),
        )
    repeated = report["repeated_words"]
    assert (
        repeated.enforced,
        repeated.n_failed,
        repeated.always_with,
        repeated.ever_with,
    ) == (True, 4, 0, 17)
    transitions = collect_sorted_rows(
        compare_policies(ledger_df, BASE_POLICY, CURRENT_POLICY).drop("n_words")
    )
    assert transitions == [(False, False, 6), (True, False, 1), (True, True, 4)]
    with pytest.raises(ConfigError):
        rule_mask(["no_such_rule"])


def test_filter_preserves_columns_without_python_udf_or_shuffle(odd_docs, no_docs):
    filtered_df = filter_by_policy(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == sort_rows(
        (doc_id, "extra") for doc_id in (1, 1, 6, 9, 9, None, 2**62)
    )
    assert not re.search("Python|Arrow|Exchange", executed_plan(filtered_df))
    assert (
        filter_by_policy(no_docs).collect()
        == ablations(build_rule_ledger(no_docs)).collect()
        == []
    )


def test_query_matches_reference_sql_and_labels(spark, corpus_dir, corpus_db):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert_matches_sql(
        result_df.drop("kept", "failure_bits"), corpus_db, queries_sql.TEXT_MEASUREMENTS
    )
    rows = (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"))
    )
    assert not rows.kept[rows.base_failed].any()
    assert (rows.kept == rows.quality)[~rows.base_failed].mean() > 0.99
