"""Tests for language identification. Each synthetic language draws its own syllables from a shared alphabet."""

import random

import numpy as np
import pytest

from scoreloom.llm import queries
from scoreloom.llm.language_id import build_codewords, fit_languages
from scoreloom.operators.frames import local_frame
from tests.helpers import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, held_out_rows

N_LANGUAGES = 12


def generate_language_text(language, seed, n_words=60):
    syllable_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abdeiklmnoprstuäñж", k=2)) for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labels_df(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, label string")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, generate_language_text(doc_id % N_LANGUAGES, doc_id))
        for doc_id in range(120, 480)
    ]
    labels = [(doc_id, f"l{doc_id % N_LANGUAGES:02}") for doc_id, _ in docs] + [
        (None, "x"),
        (1, None),
        (3, "mute"),
    ]
    return fit_languages(
        documents(spark, docs + EDGE_CASE_DOCUMENTS), make_labels_df(spark, labels)
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 12, 33])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(n_languages):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(n_languages, dtype=bool)
    ]
    assert (
        2 * distances.min() >= codewords.shape[1]
        and (np.ptp(codewords, axis=0) == 2).all()
    )


def test_decoding_corrects_bit_errors(model):
    outputs = model.code * np.where(np.arange(model.code.shape[1]) < 3, -0.8, 0.8)
    assert model.losses(outputs).argmin(axis=1).tolist() == list(range(N_LANGUAGES))


def test_classifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(spark, model):
    texts = [
        generate_language_text(language, 999) for language in range(N_LANGUAGES)
    ] + [f"{generate_language_text(1, 1, 200)} {generate_language_text(2, 2, 200)}"]
    *monolingual, mixed = sorted(
        model.predict(documents(spark, enumerate(texts))).collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in monolingual] == [
        (language, False) for language in model.languages
    ]
    assert mixed.ambiguous and {mixed.lang_pred, mixed.runner_up} == {"l01", "l02"}
    assert mixed.score < min(row.score for row in monolingual)


def test_edge_case_rows_are_classified_independently(model, odd_docs):
    rows = collect_sorted_rows(model.predict(odd_docs.coalesce(1)))
    expected = sort_rows(
        (doc_id, "und", 0.0, None, False) for doc_id in (3, 4, 5, 13, None)
    )
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS)
        and [row for row in rows if row[1] == "und"] == expected
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    assert_same_rows(rows, collect_sorted_rows(model.predict(odd_docs.repartition(8))))


@pytest.mark.parametrize(
    ("labels", "expected"), [([], ("und", 0.0)), ([(1, "only")], ("only", 1.0))]
)
def test_fits_with_zero_or_one_language(spark, no_docs, labels, expected):
    docs_df = documents(spark, [(1, "some words")])
    fitted_model = fit_languages(
        docs_df if labels else no_docs, make_labels_df(spark, labels)
    )
    assert collect_sorted_rows(fitted_model.predict(docs_df)) == [
        (1, *expected, None, False)
    ]
    assert fitted_model.predict(no_docs).collect() == []


def test_query_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = held_out_rows(
        queries.predicted_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    assert len(rows) > 200 and (rows.lang_pred == rows.lang).mean() > 0.98
