"""A toxicity classifier trained by weak supervision.

1. Lexicons and patterns vote on every document. Labels, if available, are used to prune lexicons and mine new ones.
2. A label model estimates the voters' accuracies and correlations from the frequency of each vote combination
   across the corpus, and maps any combination to a probability.
3. A logistic regression over the votes and the hashed words is fitted to those probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from scoreloom.errors import ConfigError
from scoreloom.llm.arrays import sigmoid
from scoreloom.llm.documents import select_id_and_text
from scoreloom.llm.examples import SampleLimit, sample_examples
from scoreloom.llm.label_model import LabelModel, fit_label_model
from scoreloom.llm.lbfgs import minimise
from scoreloom.llm.lexicon_mining import LexiconMiner, prune_voter_terms
from scoreloom.llm.texts import Columns, per_text
from scoreloom.llm.voters import (
    BUILT_IN_VOTERS,
    DistinctWords,
    Voter,
    compute_votes,
    vote_matrix,
)
from scoreloom.operators.frames import collect_bounded, union_all
from scoreloom.sources.runs import Run

MAX_VOTERS = 50

_FOLDS = 4
_WORD_BUCKETS = 2**16
_VOTE_PENALTY, _WORD_PENALTY = 0.02, 2.0
# Candidate caps on the unlabelled corpus's weight, in equivalent labelled documents, in order of preference.
_CORPUS_WEIGHTS = (10_000, 1_000, 100)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `weights` holds one weight per word hash bucket, then one per voter, then the intercept."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` (the probability that the whole text is toxic) and the `votes` bitmask for each row.

        The score depends only on the text; null or empty text gets the intercept-only score. Each input row produces
        one output row, including duplicates and rows with a null doc_id. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> Columns:
            inputs = _classifier_inputs(self.voters, texts)
            margins = _FeatureMatrix(len(self.voters), **inputs).times(self.weights)
            return {"score": sigmoid(margins), "votes": inputs["votes"]}

        scored = per_text(score_batch, "score double, votes bigint").alias("scored")
        return (
            select_id_and_text(docs)
            .select("doc_id", scored)
            .select("doc_id", "scored.*")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    labelled_limit: SampleLimit = SampleLimit(),
    classifier_limit: SampleLimit = SampleLimit(4_000, 32 * 2**20),
) -> ToxicityModel:
    """Fit a toxicity model to a corpus and `labels` (doc_id, label: 1 if toxic). Either may be empty.

    Votes are counted over all documents. `labelled_limit` caps the examples used to mine lexicons and anchor the
    label model. `classifier_limit` caps the classifier's training sample, which is balanced across vote
    combinations. See `sample_examples` for how nulls and duplicates are handled.
    """
    if len(voters) > MAX_VOTERS:
        raise ConfigError(f"there may be at most {MAX_VOTERS} voters")
    examples = sample_examples(
        docs,
        labels.withColumn("label", (col("label").cast("int") == 1).cast("int")),
        labelled_limit,
    )
    voters = prune_voter_terms(voters, examples)
    toxic_mask = sum(voter.says_toxic << bit for bit, voter in enumerate(voters))
    run = Run.scratch(docs.sparkSession, "toxicity")
    miner = LexiconMiner(
        run.table(
            "unexplained",
            lambda: examples.filter(_votes_column(voters).bitwiseAND(toxic_mask) == 0),
        )
    )
    all_voters = (*voters, *miner.lexicons())
    votes = run.table(
        "votes",
        lambda: select_id_and_text(docs).select("doc_id", _votes_column(all_voters)),
    )
    # Use out-of-fold votes to avoid label leakage: a lexicon looks perfect on the examples it was mined from.
    held_out_votes = union_all(
        examples.filter(pmod("example", lit(_FOLDS)) == fold).select(
            _votes_column([*voters, *miner.lexicons(_FOLDS, fold)]), "label"
        )
        for fold in range(_FOLDS)
    )
    label_model = _fit_to_votes(
        votes.select("votes").unionByName(held_out_votes, allowMissingColumns=True),
        all_voters,
    )
    sample = sample_examples(
        docs, votes.withColumnRenamed("votes", "label"), classifier_limit, balanced=True
    )
    return ToxicityModel(
        all_voters, label_model, _fit_classifier(sample, all_voters, label_model)
    )


def _votes_column(voters: Sequence[Voter]) -> Column:
    result = per_text(
        lambda texts: {"votes": compute_votes(voters, texts, DistinctWords(texts))},
        "votes bigint",
    )
    return result["votes"].alias("votes")


def _fit_to_votes(votes_df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    """Fit the label model, choosing the corpus weight that minimises squared error on the labelled rows.

    Down-weighting keeps a large unlabelled corpus from dominating the labelled rows (Nigam et al., 2000).
    """
    combinations = collect_bounded(
        votes_df.groupBy("votes", "label").count(), "combinations of votes"
    )
    combinations.sort(key=str)
    votes = vote_matrix(
        np.array([row["votes"] for row in combinations], np.int64), len(voters)
    )
    labels, counts = (
        np.array([row[name] for row in combinations], float)
        for name in ("label", "count")
    )
    is_labelled = ~np.isnan(labels)
    polarities = [voter.says_toxic for voter in voters]

    def fit(corpus_weight: int) -> LabelModel:
        scale = corpus_weight / max(counts[~is_labelled].sum(), corpus_weight)
        return fit_label_model(
            votes, np.where(is_labelled, counts, scale * counts), labels, polarities
        )

    def squared_error(model: LabelModel) -> float:
        return (
            counts[is_labelled]
            @ (model.posterior(votes[is_labelled]) - labels[is_labelled]) ** 2
        )

    return min(map(fit, _CORPUS_WEIGHTS), key=squared_error)


def _classifier_inputs(voters: Sequence[Voter], texts: pa.Array) -> Columns:
    words = DistinctWords(texts)
    offsets = np.searchsorted(words.text_numbers, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    buckets = pa.ListArray.from_arrays(
        offsets, (words.hashes() % _WORD_BUCKETS).astype(np.int32)
    )
    return {"votes": compute_votes(voters, texts, words), "buckets": buckets}


class _FeatureMatrix:
    """A sparse matrix with one row per text: hashed words scaled to unit length, votes, and an intercept column."""

    def __init__(self, n_voters: int, votes: np.ndarray, buckets: pa.ListArray):
        self.shape = len(votes), _WORD_BUCKETS + n_voters + 1
        word_rows = pc.list_parent_indices(buckets).to_numpy()
        vote_rows, vote_columns = np.nonzero(
            vote_matrix(votes | 1 << n_voters, n_voters + 1)
        )
        self._rows = np.concatenate([word_rows, vote_rows])
        self._columns = np.concatenate(
            [buckets.flatten().to_numpy(), _WORD_BUCKETS + vote_columns]
        )
        self._values = np.concatenate(
            [np.bincount(word_rows)[word_rows] ** -0.5, np.ones(len(vote_columns))]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * residuals[self._rows], self.shape[1]
        )


def _fit_classifier(
    sample: DataFrame, voters: Sequence[Voter], label_model: LabelModel
) -> np.ndarray:
    inputs = per_text(
        partial(_classifier_inputs, voters), "votes bigint, buckets array<int>"
    ).alias("inputs")
    table = (
        sample.select("example", inputs)
        .select("example", "inputs.*")
        .toArrow()
        .sort_by("example")
    )
    # Add two synthetic rows per voter (no words, vote on and off) so that voters that never fired are still trained.
    votes = np.append(
        table["votes"].to_numpy(),
        [vote << bit for bit in range(len(voters)) for vote in (0, 1)],
    )
    features = _FeatureMatrix(len(voters), votes, table["buckets"].combine_chunks())
    targets = label_model.posterior(vote_matrix(votes, len(voters)))
    penalties = np.repeat(
        [_WORD_PENALTY, _VOTE_PENALTY], [_WORD_BUCKETS, len(voters) + 1]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights)
        loss = (np.logaddexp(0, margins) - targets * margins).sum() + (
            penalties * weights**2
        ).sum() / 2
        return (
            loss,
            features.transposed_times(sigmoid(margins) - targets) + penalties * weights,
        )

    return minimise(loss_and_gradient, features.shape[1], tolerance=1e-4)
