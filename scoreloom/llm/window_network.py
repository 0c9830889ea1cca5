"""A small network that predicts a token's class from its left and right context, excluding the token itself.

The context embeddings are concatenated and passed through one tanh layer into a softmax. Each input packs its id
into the low `ID_BITS` bits and its hash bucket into the higher bits. The id and bucket embeddings are summed.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Input id used to pad the context window at text boundaries. It is never a prediction target.
PADDING = 0
ID_BITS = 16

_ID_MASK = 2**ID_BITS - 1
_STRIP_TOKENS, _STRIPS_PER_STEP = 64, 32
_MIN_STEPS = 100
_EMPTY_CLASS_PSEUDOCOUNT = 1e-9
_MOMENTUM = 0.9
_SQUARES_DECAY = 0.99
_EPSILON = 1e-6


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. `class_of` maps input ids to classes; weights are passed in as one flat array."""

    class_of: np.ndarray
    n_classes: int
    radius: int
    embedding_size: int
    hidden_size: int
    n_buckets: int = 1

    def initial_weights(self, class_counts: np.ndarray) -> np.ndarray:
        """Return initial weights that ignore the context and predict the class priors."""
        weights = np.zeros(
            sum(map(math.prod, self._shapes())) + self.n_buckets * self.embedding_size,
            np.float32,
        )
        layers = self._layers(weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        layers.output_bias[:] = np.log(
            np.maximum(class_counts, _EMPTY_CLASS_PSEUDOCOUNT)
            / max(class_counts.sum(), 1)
        )
        return weights

    def stream(self, ids: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Build a single token stream, padded at text boundaries so that no context window spans two texts."""
        return np.insert(ids, np.repeat(text_offsets, self.radius), PADDING)

    def log_probabilities(self, weights: np.ndarray, stream: np.ndarray) -> np.ndarray:
        """Return the log-probability of the true class of each token in the stream."""
        layers = self._layers(weights)
        sequences = self._strips(stream)
        log_probs = [np.zeros(0, np.float32)]
        for start in range(0, len(sequences), _STRIPS_PER_STEP):
            batch = sequences[start : start + _STRIPS_PER_STEP]
            probs, (rows, classes) = self._forward(layers, batch)[-1], self._targets(
                batch
            )
            log_probs.append(
                np.log(np.maximum(probs[rows, classes], np.finfo(np.float32).tiny))
            )
        return np.concatenate(log_probs)

    def trained(
        self, weights: np.ndarray, stream: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Train with Adam for one epoch, or several if the stream is short, and return the updated weights."""
        sequences = self._strips(stream)
        rng = np.random.default_rng(0)
        n_epochs = math.ceil(
            _MIN_STEPS / max(1, math.ceil(len(sequences) / _STRIPS_PER_STEP))
        )
        starts = range(0, len(sequences), _STRIPS_PER_STEP)
        epoch_orders = [rng.permutation(len(sequences)) for _ in range(n_epochs)]
        batch_indices = [
            order[start : start + _STRIPS_PER_STEP]
            for order in epoch_orders
            for start in starts
        ]
        state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        n_dense = len(weights) - self.n_buckets * self.embedding_size
        dense_state = state[:, :n_dense]
        bucket_state = state[:, n_dense:].reshape(len(state), self.n_buckets, -1)
        for step, indices in enumerate(batch_indices):
            batch = sequences[indices]
            lr = learning_rate * (1 - step / len(batch_indices))
            # Update only the buckets in this batch, so that the cost per step is independent of the bucket count.
            active_buckets, inverse = np.unique(batch >> ID_BITS, return_inverse=True)
            active_state = bucket_state[:, active_buckets]
            remapped = inverse.reshape(batch.shape) << ID_BITS | batch & _ID_MASK
            gradient = self.gradient(
                np.append(dense_state[0], active_state[0]), remapped
            )
            _adam_step(*dense_state, gradient[:n_dense], lr)
            _adam_step(
                *active_state, gradient[n_dense:].reshape(len(active_buckets), -1), lr
            )
            bucket_state[:, active_buckets] = active_state
        return np.append(dense_state[0], bucket_state[0])

    def gradient(self, weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """Return the gradient of the batch's mean negative log-likelihood, excluding each row's context-only edges."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        grads = self._layers(gradient)
        (inputs, hidden, errors), (rows, classes) = self._forward(
            layers, batch
        ), self._targets(batch)
        errors[rows, classes] -= 1
        errors[batch[:, self.radius : -self.radius].ravel() == PADDING] = 0
        hidden_errors = errors @ layers.output.T * (1 - hidden * hidden)
        ones = np.ones(len(errors), errors.dtype)
        grads.output[:], grads.output_bias[:] = hidden.T @ errors, ones @ errors
        grads.hidden[:], grads.hidden_bias[:] = (
            inputs.T @ hidden_errors,
            ones @ hidden_errors,
        )
        input_errors = (hidden_errors @ layers.hidden.T).reshape(
            len(batch), -1, 2 * self.radius, self.embedding_size
        )
        embedding_errors = np.zeros((*batch.shape, self.embedding_size), errors.dtype)
        for position, context_slice in enumerate(self._neighbours(batch)):
            embedding_errors[:, context_slice] += input_errors[:, :, position]
        for table, keys in (grads.embeddings, batch & _ID_MASK), (
            grads.buckets,
            batch >> ID_BITS,
        ):
            flat_indices = keys.astype(np.intp)[
                ..., None
            ] * self.embedding_size + np.arange(self.embedding_size)
            np.add.at(table.reshape(-1), flat_indices.ravel(), embedding_errors.ravel())
        return gradient / max(len(rows), 1)

    def _forward(
        self, layers: _Layers, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embedded = layers.embeddings.take(
            batch & _ID_MASK, axis=0
        ) + layers.buckets.take(batch >> ID_BITS, axis=0)
        contexts = np.stack(
            [embedded[:, context_slice] for context_slice in self._neighbours(batch)],
            axis=2,
        )
        inputs = contexts.reshape(-1, len(layers.hidden))
        hidden = np.tanh(inputs @ layers.hidden + layers.hidden_bias)
        probs = hidden @ layers.output
        probs += layers.output_bias - probs.max()
        np.exp(probs, out=probs)
        probs *= 1 / (probs @ np.ones((self.n_classes, 1), probs.dtype))
        return inputs, hidden, probs

    def _targets(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = batch[:, self.radius : -self.radius].ravel()
        rows = np.flatnonzero(ids != PADDING)
        return rows, self.class_of[ids[rows] & _ID_MASK]

    def _neighbours(self, batch: np.ndarray) -> list[slice]:
        width = batch.shape[1] - 2 * self.radius
        return [
            slice(shift, shift + width)
            for shift in range(2 * self.radius + 1)
            if shift != self.radius
        ]

    def _strips(self, stream: np.ndarray) -> np.ndarray:
        """Split the stream into fixed-length sequences with overlapping context; each token is a target only once."""
        width = _STRIP_TOKENS + 2 * self.radius
        padded = np.pad(stream, (0, width), constant_values=PADDING)
        return np.lib.stride_tricks.sliding_window_view(padded, width)[
            : len(stream) : _STRIP_TOKENS
        ]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (len(self.class_of), self.embedding_size),
            (2 * self.radius * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.hidden_size, self.n_classes),
            (self.n_classes,),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        """Return per-layer views of the flat weight array, which may end with any number of bucket embeddings."""
        *parts, buckets = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes()])
        )
        reshaped = (part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        return _Layers(*reshaped, buckets.reshape(-1, self.embedding_size))


def _adam_step(
    weights: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    grad: np.ndarray,
    lr: float,
) -> None:
    exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
    exp_avg_sq += (1 - _SQUARES_DECAY) * (grad * grad + _EPSILON**2 - exp_avg_sq)
    weights -= lr * exp_avg / np.sqrt(exp_avg_sq)
