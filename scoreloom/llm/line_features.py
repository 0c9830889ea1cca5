"""Language-independent features for each line of a text, scaled to roughly [0, 1]."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.arrays import GOLDEN_GAMMA, expand_counts, mix64, segment_sum
from scoreloom.llm.texts import Tokens, byte_table, to_byte_buffer, translate

FEATURE_NAMES = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "length",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_phrases",
    "is_repeated",
    "starts_sentence",
    "ends_sentence",
)

_NOT_WHITE_SPACE = byte_table(rb"\S")
_BYTE_CLASSES = {
    "capitals": byte_table(rb"[A-Z]"),
    "digits": byte_table(rb"[0-9]"),
    "symbols": byte_table(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "punctuation": byte_table(rb"[.,;:!?]"),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


class LineFeatures(NamedTuple):
    """Per-line features. `features` has one row per entry in `FEATURE_NAMES` and one column per line."""

    features: np.ndarray
    n_chars: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    lines_per_text = pc.list_value_length(split).to_numpy()
    data, byte_offsets = to_byte_buffer(lines)
    words = Tokens(lines, _NOT_WHITE_SPACE)
    n_chars = pc.utf8_length(lines).to_numpy()
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    line_indices, positions = expand_counts(words.counts)
    # Salt with the text index so that the same word hashes differently in different texts.
    hashes = mix64(
        words.hashes() + expand_counts(lines_per_text)[0].view(np.uint64)[line_indices]
    )
    prev_hashes = np.roll(hashes, 1)
    trigram_hashes = (hashes * GOLDEN_GAMMA + prev_hashes) * GOLDEN_GAMMA + np.roll(
        hashes, 2
    )
    is_repeated_trigram = np.zeros(len(hashes), bool)
    is_repeated_trigram[positions >= 2] = _is_duplicate(trigram_hashes[positions >= 2])
    line_hashes = segment_sum(
        mix64(hashes + positions.view(np.uint64)), words.bounds, np.uint64
    )

    def mean_over_words(values: np.ndarray, skipped: int = 0) -> np.ndarray:
        return segment_sum(values, words.bounds) / np.maximum(words.counts - skipped, 1)

    def byte_fraction(table: bytes) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(translate(data, table).view(bool)), byte_offsets
                )
            )
            / n_bytes
        )

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    features = {
        name: np.sqrt(byte_fraction(table)) for name, table in _BYTE_CLASSES.items()
    } | {
        "length": n_chars / (n_chars + 100),
        "word_length": mean_over_words(np.minimum(words.lengths, _LONG_WORD_BYTES))
        / 10,
        "short_words": mean_over_words(words.lengths <= _SHORT_WORD_BYTES),
        "doubled_words": mean_over_words(
            (hashes == prev_hashes) & (positions >= 1), skipped=1
        ),
        "repeated_phrases": mean_over_words(is_repeated_trigram, skipped=2),
        "is_repeated": _is_duplicate(line_hashes) & (words.counts > 0),
        "starts_sentence": matches(r"^\p{Lu}"),
        "ends_sentence": matches("[.!?…。！？][\"'”’)]?$"),
    }
    return LineFeatures(
        np.array([features[name] for name in FEATURE_NAMES], np.float64),
        n_chars,
        lines_per_text,
    )


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    return pd.Index(hashes).duplicated(keep=False)
