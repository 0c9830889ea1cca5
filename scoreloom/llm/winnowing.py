"""Text fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash is selected from each window of `span_words` words. Identical windows select the
same k-gram, and adjacent windows usually do, so about a quarter of the positions are enough to cover every window.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scoreloom.errors import ConfigError
from scoreloom.llm.arrays import GOLDEN_GAMMA, mix64
from scoreloom.llm.texts import byte_table

WORD_BYTES = byte_table(rb"[0-9a-z\x80-\xff]")


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. Only `span_words` affects the result; the others tune performance.

    A benchmark of up to `broadcast_bytes` is broadcast in full. For a larger one, only a bitmap of `screen_bits`
    bits is broadcast.
    """

    span_words: int = 10
    gram_words: int = 5
    broadcast_bytes: int = 8 * 2**20
    screen_bits: int = 2**27

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.span_words or self.screen_bits < 1:
            raise ConfigError(
                "gram_words must be between 1 and span_words, and screen_bits positive"
            )


def window_minimisers(
    word_hashes: np.ndarray, gram_words: int, span_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's minimum-hash k-gram (leftmost on ties) and the hashes of all k-grams."""
    if len(word_hashes) < span_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram_hashes = np.zeros(len(word_hashes) - gram_words + 1, np.uint64)
    for offset in range(gram_words):
        gram_hashes = (
            gram_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(gram_hashes)]
        )
    gram_hashes = mix64(gram_hashes)
    min_positions = sliding_window_view(
        gram_hashes, span_words - gram_words + 1
    ).argmin(axis=1)
    min_positions += np.arange(len(min_positions))
    return min_positions, gram_hashes


def winnow(
    word_hashes: np.ndarray, gram_words: int, span_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the fingerprints: k-grams with the minimum hash in at least one window."""
    min_positions, gram_hashes = window_minimisers(word_hashes, gram_words, span_words)
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, gram_hashes[positions]
