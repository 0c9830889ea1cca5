"""Batched forward-backward algorithm for two-state linear chains."""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import expand_counts

_MAX_SCORE = 200.0


class Marginals(NamedTuple):
    """P(state 1) at each position, plus the expected transition counts and log normaliser summed over all chains."""

    of_one: np.ndarray
    transitions: np.ndarray
    log_normaliser: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Marginals:
    """Compute marginals for chains of the given `lengths`, concatenated in `scores`.

    A label sequence has weight exp(sum of `scores` at its state-1 positions + sum of its `transitions[from, to]`).
    """
    chain_indices, positions = expand_counts(lengths)
    n_remaining = lengths[chain_indices] - 1 - positions
    potentials = np.where(positions > 0, np.exp(transitions)[..., None], 1.0)
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    forward = _compute_messages(potentials, positions)
    backward_potentials = np.where(
        n_remaining > 0, np.roll(potentials, -1, axis=2).swapaxes(0, 1), 1.0
    )
    backward = _compute_messages(backward_potentials[..., ::-1], n_remaining[::-1])[
        :, ::-1
    ]
    incoming = np.roll(forward, 1, axis=1)[:, None] * potentials
    pairwise = incoming * backward
    pairwise /= pairwise.sum(axis=(0, 1))
    log_normaliser = (
        np.log(incoming.sum(axis=(0, 1))).sum()
        + np.maximum(scores - _MAX_SCORE, 0).sum()
    )
    return Marginals(
        pairwise[:, 1].sum(axis=0),
        (pairwise * (positions > 0)).sum(axis=2),
        log_normaliser,
    )


def _compute_messages(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute messages from the normalised prefix products of each chain's 2x2 `potentials[from, to, position]`.

    Uses a parallel prefix scan: the stride doubles on each pass, so a million lines need only twenty passes.
    """
    products = potentials / potentials.sum(axis=(0, 1))
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0)
