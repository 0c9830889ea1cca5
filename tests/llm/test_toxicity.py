"""Toxicity scoring tests. The abusive texts are synthetic, and slurs are represented by made-up placeholder words."""

import string
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import queries
from scoreloom.llm.label_model import fit_label_model
from scoreloom.llm.lexicon_mining import LexiconMiner
from scoreloom.llm.toxicity import fit_toxicity
from scoreloom.llm.voters import (
    DistinctWords,
    Lexicon,
    Pattern,
    compute_votes,
    lexicon_terms,
)
from scoreloom.operators.frames import local_frame
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    held_out_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, label int")


def test_voters_match_words_stems_and_patterns():
    voters = [
        Lexicon("word", ("grub",)),
        Lexicon("two", ("zör*",), 2),
        Pattern("bang", "!!"),
        Lexicon("empty", ()),
    ]
    texts = pa.array(["“GRUB”", "grubby zörb zörb", "ZÖRB, zörk!!", ""])
    assert compute_votes(voters, texts, DistinctWords(texts)).tolist() == [
        0b001,
        0,
        0b110,
        0,
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(200_000) < 0.2
    votes = rng.random((len(toxic), 5)) < np.where(
        toxic[:, None], 0.7, [0.01, 0.02, 0.02, 0.05, 0.2]
    )
    votes = np.column_stack(
        [votes, votes[:, 4] & (rng.random(len(toxic)) < 0.95)]
    ).astype(int)
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        combinations, counts, np.full(len(counts), np.nan), [True] * 6
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        toxic @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    independent_posterior, correlated_posterior = model.posterior(
        np.array([[1, 1, 0, 0, 0, 0], [0, 0, 0, 0, 1, 1]])
    )
    assert independent_posterior > 0.9 and correlated_posterior < 0.05


def test_labels_add_new_stems_and_prune_non_toxic_terms(spark):
    terms = ["zorg" + suffix for suffix in "abcdefg"] + ["trash"] * 10 + [""] * 23
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)} {terms[doc_id % 40]}")
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in docs] + [
        (None, 1),
        (3, None),
        (4, 0),
        (4, 0),
        (6, 0),
    ]
    model = fit_toxicity(
        documents(spark, docs + EDGE_CASE_DOCUMENTS), make_labels_df(spark, labels)
    )
    unseen_df = documents(
        spark,
        enumerate(
            f"{generate_text(1, 30)} {word}" for word in ("Zorgish!", "trash", "")
        ),
    )
    assert [
        score > 0.5
        for _, score in collect_sorted_rows(model.score(unseen_df), "doc_id", "score")
    ] == [True, False, False]


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_stems(spark):
    rng = Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1_000)]
    near_duplicates = [
        " ".join([*words[:offset], f"edit{offset}", *words[offset + 20 :]])
        for offset in range(400)
    ]
    slurs = [f"zorg{suffix}" for suffix in "abcdefg" * 5] + [
        f"quux{suffix}" for suffix in "abcdefg"
    ]
    texts = near_duplicates + [
        f"{generate_text(seed, 30)} {slur}"
        for seed, slur in enumerate(slurs + [""] * 500)
    ]
    labels = [
        (doc_id, int(doc_id < len(near_duplicates) + len(slurs)))
        for doc_id in range(len(texts))
    ]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), make_labels_df(spark, labels)
    )
    # The rarer stem's document frequency is under 2% of that of any word in the long text.
    assert {"zorg*", "quux*"} <= set(lexicon_terms(model.voters))
    unseen_texts = [
        f"{generate_text(1_000, 30)} {word}" for word in ("Zorgish!", "quuxling", "")
    ] + [" ".join(words)]
    scores = sorted(
        collect_sorted_rows(
            model.score(documents(spark, enumerate(unseen_texts))), "doc_id", "score"
        )
    )
    assert [score >= queries.SCORE_CUTOFF for _, score in scores] == [
        True,
        True,
        False,
        True,
    ]


def test_lexicons_are_independent_of_fetch_size(spark):
    rng = Random(0)
    stems = ["zorg", "quux", "blick", "snarf"]
    rows = []
    for example_id in range(400):
        slurs = [
            stem + rng.choice("abcdef")
            for stem in rng.choices(stems, k=4)
            if example_id % 5 == 0
        ]
        rows.append(
            (
                example_id,
                " ".join([generate_text(example_id, 30), *slurs]),
                int(bool(slurs) and example_id % 55 > 0),
            )
        )
    examples_df = local_frame(spark, rows, "example bigint, text string, label int")
    expected = LexiconMiner(examples_df).lexicons()
    assert len(lexicon_terms(expected)) > 5
    assert LexiconMiner(examples_df, terms_per_fetch=3).lexicons() == expected


def test_scores_edge_case_documents_without_labels(spark):
    insults = [
        (100 + i, f"{generate_text(i, 20)} You are such an idiot, pathetic scum.")
        for i in range(5)
    ]
    docs_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS
        + insults
        + [(200, generate_text(6, 60_000) + " idiot scum")],
    )
    scores = collect_sorted_rows(
        fit_toxicity(docs_df, make_labels_df(spark, [])).score(docs_df),
        "doc_id",
        "score",
    )
    expected = [
        (doc_id, doc_id in range(100, 201))
        for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
    ]
    assert sort_rows((doc_id, score >= 0.3) for doc_id, score in scores) == sort_rows(
        expected
    )


def test_falls_back_to_voter_priors_without_training_data(spark, no_docs):
    model = fit_toxicity(no_docs, make_labels_df(spark, []))
    assert model.score(no_docs).collect() == []
    docs_df = documents(spark, enumerate(["Thanks, and sorry.", None, "Shut up."]))
    polite_score, null_text_score, rude_score = (
        score
        for _, score in collect_sorted_rows(model.score(docs_df), "doc_id", "score")
    )
    assert 0 < polite_score < null_text_score < 0.3 < rude_score < 1


def test_query_on_held_out_labels(spark, corpus_dir):
    rows = held_out_rows(
        queries.toxicity_scores(spark, corpus_dir), corpus_dir, "labels"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id)
    assert (
        rows.predicted[rows.toxic == 1].mean() > 0.7
        and rows.predicted[rows.toxic == 0].mean() < 0.03
    )
