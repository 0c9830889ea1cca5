"""Tests for CRF quality scoring. Low-quality examples are generated by corrupting synthetic text."""

from itertools import product

import numpy as np
import pytest

from scoreloom.llm import queries
from scoreloom.llm.linear_chain import forward_backward
from scoreloom.llm.quality_crf import fit_quality
from scoreloom.operators.frames import local_frame
from tests.helpers import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    held_out_rows,
    generate_text,
)


def generate_low_quality_text(seed, n_words):
    return generate_text(seed, n_words).replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            doc_id,
            (generate_low_quality_text if doc_id % 3 == 0 else generate_text)(
                doc_id, 60
            ),
        )
        for doc_id in range(100, 220)
    ]
    labels = [(doc_id, int("|" not in text)) for doc_id, text in docs] + [
        (None, 1),
        (1, None),
        (3, 0),
        (3, 0),
    ]
    return fit_quality(
        documents(spark, docs + EDGE_CASE_DOCUMENTS),
        local_frame(spark, labels, "doc_id bigint, label int"),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 2, 1, 5])
    scores = rng.normal(0, 2, lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_normaliser = 0
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        states = np.array(list(product((0, 1), repeat=len(sequence_scores))))
        weights = np.exp(
            states @ sequence_scores
            + transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ states / weights.sum())
        np.add.at(
            transition_counts,
            (states[:, :-1], states[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_normaliser += np.log(weights.sum())
    actual = forward_backward(scores, transitions, lengths)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_normaliser)))


def test_detects_low_quality_lines_and_weights_score_by_line_length(spark, model):
    text = "\n".join(
        [generate_text(1, 48), generate_low_quality_text(2, 36), generate_text(3, 24)]
    )
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [round(probability) for probability in row.line_scores] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, text.split("\n")))), 1e-6
    )


def test_long_documents_do_not_dominate_training(spark):
    docs = [
        (
            doc_id,
            (generate_low_quality_text if doc_id % 2 else generate_text)(doc_id, 60),
        )
        for doc_id in range(50)
    ]
    docs += [
        (doc_id, generate_text(doc_id, 600, words_per_line=3))
        for doc_id in range(50, 450)
    ]
    labels_df = local_frame(
        spark,
        [(doc_id, int("|" not in text)) for doc_id, text in docs],
        "doc_id bigint, label int",
    )
    fitted_model = fit_quality(documents(spark, docs), labels_df, max_lines=200)
    scores = dict(
        collect_sorted_rows(
            fitted_model.score(
                documents(
                    spark,
                    [
                        (0, generate_low_quality_text(900, 60)),
                        (1, generate_text(901, 60)),
                    ],
                )
            ),
            "doc_id",
            "score",
        )
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_edge_case_rows_are_scored_independently(model, odd_docs):
    scores = collect_sorted_rows(model.score(odd_docs.coalesce(1)), "doc_id", "score")
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        doc[:1] for doc in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (3, 4, 5)] == [0, 0, 0] and dict(scores)[
        6
    ] > 0.9
    assert_same_rows(
        scores,
        collect_sorted_rows(model.score(odd_docs.repartition(8)), "doc_id", "score"),
    )


def test_empty_tables(spark, no_docs):
    untrained_model = fit_quality(
        no_docs, local_frame(spark, [], "doc_id bigint, label int")
    )
    assert untrained_model.score(no_docs).collect() == []
    assert untrained_model.score(documents(spark, [(1, "text")])).first().score == 0.5


def test_query_accuracy_on_held_out_labels(spark, corpus_dir):
    rows = held_out_rows(
        queries.quality_scores(spark, corpus_dir), corpus_dir, "labels"
    )
    assert (rows.quality == 0).sum() > 5 and (
        rows.predicted == rows.quality
    ).mean() > 0.97
