"""Score document quality with a linear-chain conditional random field over lines (Lafferty et al., 2001).

Each line has a binary label, good or bad. Its score is linear in its own features and those of the previous and
next lines, and transition weights favour consecutive lines with the same label. Document quality is the expected
fraction of characters in good lines, computed from the forward-backward marginals.

Labels are document-level, so each training line inherits its document's label. Examples are concatenated in pairs;
otherwise the model would never see a label change and could not detect a bad span within a good document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count

from scoreloom.llm.arrays import counts_to_offsets, expand_counts, segment_sum
from scoreloom.llm.documents import select_id_and_text
from scoreloom.llm.examples import SampleLimit, sample_examples
from scoreloom.llm.lbfgs import minimise
from scoreloom.llm.line_features import FEATURE_NAMES, extract_line_features
from scoreloom.llm.linear_chain import forward_backward
from scoreloom.llm.texts import Columns, map_chunks, per_text

_PENALTY = 0.1
_MAX_SHARE_OF_LINES = 0.1


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters. `line_weights` covers the previous, current and next line's features, then a bias term."""

    line_weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` from 0 to 1, and `line_scores`, the probability that each line is good.

        Every line contributes, weighted by its trimmed length; null, empty or blank text scores 0. Returns one row
        per input row, including duplicates and rows with a null doc_id. Does not shuffle.
        """
        scored = per_text(
            self._score_texts, "score double, line_scores array<float>"
        ).alias("scored")
        return (
            select_id_and_text(docs)
            .select("doc_id", scored)
            .select("doc_id", "scored.*")
        )

    def _score_texts(self, texts: pa.Array) -> Columns:
        lines = extract_line_features(texts)
        scores = np.einsum(
            "f,fl->l",
            self.line_weights,
            _with_context_features(lines.features, lines.per_text),
        )
        good_probs = forward_backward(scores, self.transitions, lines.per_text).of_one
        offsets = counts_to_offsets(lines.per_text)
        quality = segment_sum(good_probs * lines.n_chars, offsets) / np.maximum(
            segment_sum(lines.n_chars, offsets), 1
        )
        line_scores = pa.ListArray.from_arrays(
            offsets.astype(np.int32), good_probs.astype(np.float32)
        )
        return {"score": quality.clip(0, 1), "line_scores": line_scores}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(4_000),
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF by maximising conditional likelihood on a bounded sample of `labels` (doc_id, label: 1 if good).

    `max_lines` caps the sample's line count because its features are held in a single process. Examples are never
    truncated, and any longer than a tenth of the cap are dropped. See `sample_examples` for null and duplicate
    handling. With no examples, the model assigns every line a probability of 0.5.
    """
    examples = sample_examples(
        docs,
        labels.withColumn("label", (col("label").cast("int") == 1).cast("int")),
        sample_limit,
    )
    schema = "example bigint, place bigint, label int, " + ", ".join(
        f"{name} double" for name in FEATURE_NAMES
    )
    feature_table = map_chunks(
        _limit_total_lines(examples, max_lines), _line_rows, schema
    ).toArrow()
    lines = feature_table.sort_by([("example", "ascending"), ("place", "ascending")])
    pair_starts = np.flatnonzero(lines["place"].to_numpy() == 0)[::2]
    lengths = np.diff(pair_starts, append=len(lines))
    features = _with_context_features(
        np.array([lines[name].to_numpy() for name in FEATURE_NAMES]), lengths
    )
    return _fit(features, lines["label"].to_numpy(), lengths)


def _limit_total_lines(examples: DataFrame, max_lines: int) -> DataFrame:
    n_lines = regexp_count("text", lit("\n")) + 1
    eligible_df = examples.filter(n_lines <= max_lines * _MAX_SHARE_OF_LINES)
    line_counts = (
        eligible_df.select("example", n_lines.alias("n_lines"))
        .toArrow()
        .sort_by("example")
    )
    over_limit_ids = line_counts["example"].filter(
        np.cumsum(line_counts["n_lines"].to_numpy()) > max_lines
    )
    return (
        eligible_df.filter(col("example") < over_limit_ids[0].as_py())
        if len(over_limit_ids)
        else eligible_df
    )


def _line_rows(examples: pa.RecordBatch) -> Columns:
    lines = extract_line_features(examples["text"])
    example_indices, positions = expand_counts(lines.per_text)
    key_columns = {
        "example": examples["example"].take(example_indices),
        "place": positions,
        "label": examples["label"].take(example_indices),
    }
    return key_columns | dict(zip(FEATURE_NAMES, lines.features))


def _with_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Add neighbouring line features and a bias term. At chain boundaries, reuse the line's own features."""
    chain_indices, positions = expand_counts(lengths)
    indices = np.arange(len(positions))
    prev_indices = indices - (positions > 0)
    next_indices = indices + (positions < lengths[chain_indices] - 1)
    return np.vstack(
        [
            features[:, prev_indices],
            features,
            features[:, next_indices],
            np.ones(len(positions)),
        ]
    )


def _fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> QualityModel:
    non_start_indices = np.flatnonzero(expand_counts(lengths)[1] > 0)
    transition_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    ).reshape(2, 2)

    def build_model(weights: np.ndarray) -> QualityModel:
        return QualityModel(weights[:-4], weights[-4:].reshape(2, 2))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(weights)
        scores = np.einsum("f,fl->l", model.line_weights, features)
        marginals = forward_backward(scores, model.transitions, lengths)
        loss = (
            marginals.log_normaliser
            - (scores * labels).sum()
            - (model.transitions * transition_counts).sum()
        )
        gradient = np.append(
            np.einsum("fl,l->f", features, marginals.of_one - labels),
            marginals.transitions - transition_counts,
        )
        return loss + _PENALTY * (weights**2).sum() / 2, gradient + _PENALTY * weights

    return build_model(minimise(loss_and_gradient, len(features) + 4, tolerance=1e-4))
