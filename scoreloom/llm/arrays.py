"""NumPy idioms that several operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np

# The constants of the SplitMix64 generator: its increment and the multipliers of its output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes: its group, and its position in the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def segment_sum(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sums of the consecutive groups that `bounds` cuts `values` into; 0 for an empty group."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit` each. A heavier element gets a slice of its own."""
    totals, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
