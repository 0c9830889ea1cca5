"""Limited-memory BFGS (L-BFGS) optimiser for smooth convex losses (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Optimise the weights from zero until the relative loss decrease is within `tolerance`, for up to `max_steps`."""
    weights = np.zeros(n_weights)
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _newton_step(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + _SUFFICIENT_DECREASE * _dot(gradient, step):
            step /= 2
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if loss_decrease <= tolerance * abs(loss):
            break
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta, _dot(step, grad_delta)))
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.abs(gradient).sum())
    step, alphas = -gradient, []
    for prev_step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(prev_step, step) / curvature)
        step = step - alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    step *= curvature / _dot(grad_delta, grad_delta)
    for prev_step, grad_delta, curvature in history:
        step = step + (alphas.pop() - _dot(grad_delta, step) / curvature) * prev_step
    return step


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead outweighs the speedup at this size."""
    return np.einsum("i,i", left, right)
