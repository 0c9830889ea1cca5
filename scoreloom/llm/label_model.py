"""A generative label model that infers labels from noisy voters, or labelling functions (after Ratner et al., 2016).

The label is a latent variable on which all votes depend. Each voter also depends on its parent in the tree that
maximises conditional mutual information (Friedman, Geiger and Goldszmidt, 1997), which avoids double-counting
correlated voters. The tree and the probabilities are fitted jointly by expectation-maximisation (EM).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scoreloom.llm.arrays import sigmoid

_MAX_STEPS = 200
_TOLERANCE = 1e-4
# Prior strength, as a pseudocount of documents, followed by the priors for the prevalence of label 1 and for a
# voter's rates of correct and incorrect votes.
_PRIOR_DOCUMENTS = 2.0
_PRIOR_PREVALENCE = 0.1
_PRIOR_RIGHT = 0.1
_PRIOR_WRONG = 0.002
# Voters that always vote together could all be wrong. The initial estimate keeps this weight to resolve the ambiguity.
_INITIAL_PSEUDOCOUNT = 20.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `rates[label, voter, state]` is the probability that a voter votes, given the label and its parent's state.
    `accuracies` is the probability that a voter is correct when it votes, and `correlations` holds the residual
    correlations between voters after conditioning on the label.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes` (0 = abstain, 1 = vote)."""
        rates = self.rates[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1
            - log_likelihood_0
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarity: Sequence[bool]
) -> LabelModel:
    """Fit the model to rows of `votes` weighted by `counts`. `labels` is NaN where unknown, and may be all NaN."""
    polarity = np.array(polarity, bool)
    # Each positive vote halves the probability of label 0. Initialising with hard labels would be an EM fixed point.
    initial_probs = 1 - 0.5 ** votes[:, polarity].sum(axis=1)
    probs = np.where(np.isnan(labels), initial_probs, labels)
    model_weight = counts.sum() / (counts.sum() + _INITIAL_PSEUDOCOUNT)
    for _ in range(_MAX_STEPS):
        model = _m_step(votes, counts * np.stack([1 - probs, probs]), polarity)
        inferred_probs = (
            model_weight * model.posterior(votes) + (1 - model_weight) * initial_probs
        )
        prev_probs = probs
        probs = np.where(np.isnan(labels), inferred_probs, labels)
        if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray, polarity: np.ndarray) -> LabelModel:
    """Estimate the model parameters, given each row's weight for each label in `weights[label]`."""
    voters = np.arange(votes.shape[1])
    totals = weights.sum(axis=1) + _PRIOR_DOCUMENTS
    n_votes = weights @ votes + _PRIOR_DOCUMENTS * np.where(
        [~polarity, polarity], _PRIOR_RIGHT, _PRIOR_WRONG
    )
    rates = n_votes / totals[:, None]
    marginals = np.stack([1 - rates, rates], axis=2)
    states = np.stack([1 - votes, votes], axis=2)
    # Both arrays are indexed by (label, voter i, voter j, state of i, state of j).
    independent = np.einsum("yia,yjb->yijab", marginals, marginals)
    joint_counts = (
        np.einsum("yr,ria,rjb->yijab", weights, states, states, optimize=True)
        + _PRIOR_DOCUMENTS * independent
    )
    expected_counts = independent * totals.reshape(2, 1, 1, 1, 1)
    parents = _maximum_spanning_tree(
        (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 3, 4))
    )
    parent_child_counts = joint_counts[:, parents, voters]
    conditional = parent_child_counts[..., 1] / parent_child_counts.sum(axis=3)
    conditional[:, 0] = rates[:, :1]
    covariances = (joint_counts - expected_counts)[..., 1, 1].sum(axis=0)
    covariances[voters, voters] = totals @ (rates * (1 - rates))
    std_devs = np.sqrt(covariances.diagonal())
    accuracies = n_votes[polarity.astype(int), voters] / n_votes.sum(axis=0)
    correlations = covariances / np.outer(std_devs, std_devs)
    prevalence = (weights[1].sum() + _PRIOR_DOCUMENTS * _PRIOR_PREVALENCE) / (
        weights.sum() + _PRIOR_DOCUMENTS
    )
    return LabelModel(prevalence, parents, conditional, accuracies, correlations)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        cut_weights = np.where(~unvisited[:, None] & unvisited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], unvisited[child] = parent, False
    return parents
