import random
from pathlib import Path

import numpy as np
import pytest

from scoreloom.llm import queries
from scoreloom.llm.masked_lm import MaskedLanguageModel, pseudo_likelihoods
from scoreloom.llm.window_network import WindowNetwork
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

NETWORK = WindowNetwork(
    np.array([0, 0, 1, 2, 3]), n_classes=4, radius=2, embedding_size=3, hidden_size=5
)
WEIGHTS = np.random.default_rng(0).normal(size=len(NETWORK.initial_weights(np.ones(4))))


def log_probabilities(*sequences, weights=WEIGHTS):
    offsets = np.cumsum([0, *map(len, sequences)])
    return NETWORK.log_probabilities(
        weights, NETWORK.stream(np.concatenate(sequences), offsets)
    )


def test_prediction_uses_bidirectional_context_excluding_masked_token_and_other_documents():
    assert sum(
        np.exp(log_probabilities([1, 2, masked, 4, 1])[2]) for masked in (1, 2, 3, 4)
    ) == pytest.approx(1)
    center_log_probs = [
        log_probabilities(tokens)[2]
        for tokens in ([1, 2, 3, 4, 1], [2, 2, 3, 4, 1], [1, 2, 3, 4, 2])
    ]
    assert len(set(center_log_probs)) == 3
    long_sequence = [1, 2, 3, 4] * 1_000
    assert log_probabilities([4] * 7, long_sequence, [2])[7:-1] == pytest.approx(
        log_probabilities(long_sequence)
    )


def test_gradient_equals_finite_differences():
    tokens = [1, 3, 3, 2, 4, 1]
    perturbations = np.eye(len(WEIGHTS)) * 1e-6
    numerical_gradient = [
        (
            log_probabilities(tokens)
            - log_probabilities(tokens, weights=WEIGHTS + delta)
        ).mean()
        / 1e-6
        for delta in perturbations
    ]
    assert NETWORK.gradient(
        WEIGHTS, np.array([[0, 0, *tokens, 0, 0, 0]])
    ) == pytest.approx(numerical_gradient, abs=1e-4)


def test_untrained_model_matches_unigram_probabilities(spark):
    rng = random.Random(0)
    texts = [[f"w{int(rng.paretovariate(0.7))}" for _ in range(50)] for _ in range(30)]
    corpus = sum(texts, [])
    model = MaskedLanguageModel(n_classes=4, n_embedded=3, n_ranked=10, n_averagings=0)
    scores_df = pseudo_likelihoods(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    expected = [
        sum(np.log(corpus.count(word) / len(corpus)) for word in text) for text in texts
    ]
    assert [
        score
        for _, score in sorted(
            collect_sorted_rows(scores_df, "doc_id", "log_likelihood")
        )
    ] == pytest.approx(expected, 1e-5)


def test_learns_word_order_regardless_of_partitioning(spark):
    words = "the quick brown fox jumps over a lazy dog and runs home .".split() * 6
    docs = [(doc_id, " ".join(words[doc_id % 13 :])) for doc_id in range(1, 200)]
    docs_df = documents(
        spark, [*docs, (0, " ".join(random.Random(1).sample(words, len(words))))]
    )
    model = MaskedLanguageModel(tokens_per_shard=3_000, n_averagings=2)
    scores = dict(
        collect_sorted_rows(pseudo_likelihoods(docs_df, model), "doc_id", "perplexity")
    )
    repartitioned_scores_df = pseudo_likelihoods(docs_df.repartition(3), model)
    assert scores == pytest.approx(
        dict(collect_sorted_rows(repartitioned_scores_df, "doc_id", "perplexity"))
    )
    assert scores.pop(0) > 5 and max(scores.values()) < 1.5


@pytest.mark.parametrize("n_ranked", [2, 100])
def test_distinguishes_context_tokens_without_dedicated_embeddings(spark, n_ranked):
    targets = "left", "right"
    original_texts, swapped_texts = (
        [f"cue{index} {targets[(index + shift) % 2]}" for index in range(20)]
        for shift in (0, 1)
    )
    model = MaskedLanguageModel(n_classes=5, n_embedded=2, n_ranked=n_ranked)
    train_df = documents(spark, enumerate(original_texts * 30))
    scores_df = pseudo_likelihoods(
        documents(spark, enumerate(original_texts + swapped_texts)),
        model,
        learn_from=train_df,
    )
    original_scores, swapped_scores = (
        scores_df.toArrow()
        .sort_by("doc_id")["log_likelihood"]
        .to_numpy()
        .reshape(2, -1)
    )
    assert (original_scores > swapped_scores + 1).all()


def test_handles_edge_case_rows_and_empty_table(odd_docs, no_docs):
    rows = pseudo_likelihoods(odd_docs).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        doc[:1] for doc in EDGE_CASE_DOCUMENTS
    )
    assert [row[1:] for row in rows if row.n_tokens == 0] == [(0, 0.0, None)] * 4
    assert all(
        row.log_likelihood < 0 and 1 < row.perplexity < np.inf
        for row in rows
        if row.n_tokens
    )
    assert max(row.n_tokens for row in rows) == 65_000
    assert pseudo_likelihoods(no_docs).collect() == []


def test_out_of_vocabulary_token_gets_count_of_one(spark, no_docs):
    docs_df = documents(spark, enumerate(["a", "b", "unseen", None]))
    unigram_model = MaskedLanguageModel(n_averagings=0)
    for train_df, probabilities in [
        (documents(spark, [(9, "a a a b")]), [3 / 4, 1 / 4, 1 / 4]),
        (no_docs, [1 / 64] * 3),
    ]:
        scores = dict(
            collect_sorted_rows(
                pseudo_likelihoods(docs_df, unigram_model, learn_from=train_df),
                "doc_id",
                "log_likelihood",
            )
        )
        assert scores == pytest.approx(
            dict(enumerate([*np.log(probabilities), 0])), 1e-5
        )


def test_held_out_documents_score_higher_than_word_shuffled_copies(spark, corpus_dir):
    large_corpus_dir = str(Path(corpus_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        queries.read_table(spark, large_corpus_dir, name)
        for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "doc_id % 4 = 0 AND quality = 1"
    )
    texts = [
        words
        for (text,) in collect_sorted_rows(high_quality_df, "text")
        if len(words := text.split()) >= 50
    ]
    shuffled_texts = [random.Random(0).sample(words, len(words)) for words in texts]
    train_df = docs_df.filter("doc_id % 4 != 0")
    scores_df = pseudo_likelihoods(
        documents(spark, enumerate(map(" ".join, texts + shuffled_texts))),
        learn_from=train_df,
    )
    original_scores, shuffled_scores = (
        scores_df.toArrow()
        .sort_by("doc_id")["log_likelihood"]
        .to_numpy()
        .reshape(2, -1)
    )
    assert len(texts) > 300 and (original_scores > shuffled_scores).mean() > 0.95


def test_query_outperforms_unigram_baseline(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    unigram_model = MaskedLanguageModel(n_averagings=0)
    results = queries.language_model_scores(spark, corpus_dir), pseudo_likelihoods(
        docs_df, unigram_model
    )
    trained_score, baseline_score = (
        df.selectExpr("sum(log_likelihood) / sum(n_tokens)").first()[0]
        for df in results
    )
    assert trained_score > baseline_score + 0.3
