"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword of +1 and -1. Each bit has a binary naive Bayes classifier over hashed byte n-grams
that separates its +1 languages from its -1 languages. A text is assigned the codeword with the lowest exponential
loss against the classifier outputs, with each bit weighted by its training accuracy for that language (Escalera,
Pujol and Radeva, 2010). The large Hamming distance between codewords tolerates a few bit errors, and a text whose
two best codewords have similar losses is flagged as ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from scoreloom.llm.arrays import segment_sum
from scoreloom.llm.documents import select_id_and_text
from scoreloom.llm.examples import SampleLimit, sample_examples
from scoreloom.llm.texts import Columns, map_chunks, per_text, to_byte_buffer, translate
from scoreloom.operators.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
AMBIGUITY_MARGIN = 0.3

_LONGEST_GRAM = 4
_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table that lowercases A-Z and maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_MAX_EXHAUSTIVE = 6
_SMOOTHING = 0.01
# Shrinks the scores of short texts: a text with this many n-grams gets half the confidence of a long one.
_SHRINKAGE_NGRAMS = 40
_TEMPERATURE = 0.15


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row per language, where any two rows differ in at least half of the bits.

    Uses an exhaustive code for up to `_MAX_EXHAUSTIVE` languages, and the rows of a Hadamard matrix otherwise.
    """
    if n_languages <= _MAX_EXHAUSTIVE:
        splits = [
            (1, *signs)
            for signs in product((-1, 1), repeat=max(n_languages - 1, 0))
            if -1 in signs
        ]
        return np.array(splits, np.int64).reshape(len(splits), n_languages).T
    columns = np.arange(1, 1 << (n_languages - 1).bit_length())
    return np.where(
        np.bitwise_count(np.arange(n_languages)[:, None] & columns) % 2, -1, 1
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `gram_weights` has one row per bit; `code` and `bit_weights` have shape (n_languages, n_bits).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    gram_weights: np.ndarray
    bit_weights: np.ndarray

    def predict(
        self, docs: DataFrame, ambiguity_margin: float = AMBIGUITY_MARGIN
    ) -> DataFrame:
        """Return `doc_id`, `lang_pred`, its `score` from 0 to 1, `runner_up` and `ambiguous` for each document.

        A text is ambiguous if its two lowest losses differ by less than `ambiguity_margin`; ties are broken by
        language sort order. Predictions use the full text and no other input. A text that is null or has no
        letters is `und` with score 0, as is every text if the model has no languages. Each input row produces one
        output row, even if it is a duplicate or its doc_id is null. No shuffle is required.
        """

        def predict_batch(texts: pa.Array) -> Columns:
            losses = self.losses(_bit_outputs(self.gram_weights, texts))
            losses[
                ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            ] = np.inf
            # Prepend two sentinel columns with infinite loss, representing no prediction and no runner-up.
            names = pa.array([UNDETERMINED, None, *self.languages])
            losses = np.hstack([np.full((len(texts), 2), np.inf), losses])
            ranking = np.argsort(losses, axis=1, kind="stable")[:, :2]
            best_loss, runner_up_loss = np.take_along_axis(losses, ranking, axis=1).T
            exp_scores = np.exp(-losses / _TEMPERATURE)
            return {
                "lang_pred": names.take(ranking[:, 0]),
                "score": exp_scores.max(axis=1)
                / np.maximum(exp_scores.sum(axis=1), np.finfo(float).tiny),
                "runner_up": names.take(np.maximum(ranking[:, 1], 1)),
                "ambiguous": runner_up_loss < best_loss + ambiguity_margin,
            }

        prediction = per_text(
            predict_batch,
            "lang_pred string, score double, runner_up string, ambiguous boolean",
        )
        return (
            select_id_and_text(docs)
            .select("doc_id", prediction.alias("predicted"))
            .select("doc_id", "predicted.*")
        )

    def losses(self, outputs: np.ndarray) -> np.ndarray:
        """Compute each codeword's weighted exponential loss from the classifier outputs (one row per text)."""
        pos_weights = self.bit_weights * (self.code > 0)
        neg_weights = self.bit_weights * (self.code < 0)
        return np.einsum("tb,lb->tl", np.exp(-outputs), pos_weights) + np.einsum(
            "tb,lb->tl", np.exp(outputs), neg_weights
        )


def fit_languages(
    docs: DataFrame, labels: DataFrame, sample: SampleLimit = SampleLimit()
) -> LanguageModel:
    """Fit a language classifier on a bounded, class-balanced sample of `labels` (doc_id, label: the language).

    See `sample_examples` for null and duplicate handling. Raises if there are more than `MAX_LANGUAGES` languages.
    """
    examples = sample_examples(
        docs,
        labels.withColumn("label", col("label").cast("string")),
        sample,
        balanced=True,
    )
    examples = examples.filter(col("text").rlike(r"\p{L}"))
    label_rows = collect_bounded(
        examples.select("label").distinct(), "languages", MAX_LANGUAGES
    )
    languages = sorted(row.label for row in label_rows)
    language_idx = (
        array_position(lit(languages).cast("array<string>"), col("label")) - 1
    )
    examples = examples.select(language_idx.alias("language"), "text")
    code = build_codewords(len(languages))
    gram_weights = _fit_bit_classifiers(
        _ngram_distributions(examples, len(languages)), code
    )
    accuracies = _bit_accuracies(examples, gram_weights, code)
    return LanguageModel(
        tuple(languages),
        code,
        gram_weights,
        accuracies / accuracies.sum(axis=1, keepdims=True),
    )


class _ByteNgrams:
    """Byte n-grams for a batch of texts, with each run of non-letter ASCII characters collapsed to one space."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        data = np.insert(translate(data, _LETTERS_ONLY), offsets[1:], 32)
        keep_mask = (data != 32) | (np.roll(data, 1) != 32)
        n_bytes = segment_sum(keep_mask, offsets + np.arange(len(offsets)), np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(n_bytes)])
        self._bytes = data[keep_mask].astype(np.uint32)
        self._n_bytes = n_bytes

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each byte. Texts are left-padded with spaces."""
        grams = np.zeros_like(self._bytes)
        shifted_bytes = self._bytes
        text_starts = self.bounds[:-1][self._n_bytes > 0]
        for _ in range(_LONGEST_GRAM):
            grams = grams << 8 | shifted_bytes
            yield ((grams * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)).astype(np.intp)
            shifted_bytes = np.roll(shifted_bytes, 1)
            shifted_bytes[text_starts] = 32


def _bit_outputs(gram_weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each bit classifier's output for each text, in the range [-1, 1]."""
    grams = _ByteNgrams(texts)
    sums = np.zeros((len(gram_weights), len(texts)))
    for buckets in grams.buckets():
        for total, weights in zip(sums, gram_weights):
            total += segment_sum(weights.take(buckets), grams.bounds, np.float32)
    return np.tanh(sums / (_LONGEST_GRAM * np.diff(grams.bounds) + _SHRINKAGE_NGRAMS)).T


def _ngram_distributions(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Return each language's smoothed distribution over the n-gram hash buckets."""

    def count_ngrams(chunk: pa.RecordBatch) -> Columns:
        grams = _ByteNgrams(chunk["text"])
        chunk_languages, inverse_idx = np.unique(
            chunk["language"].to_numpy(), return_inverse=True
        )
        offsets = np.repeat(inverse_idx << _BUCKET_BITS, np.diff(grams.bounds))
        counts = np.bincount(
            np.concatenate([offsets + buckets for buckets in grams.buckets()])
        )
        language, bucket = np.divmod(np.flatnonzero(counts), 1 << _BUCKET_BITS)
        return {
            "language": chunk_languages[language],
            "bucket": bucket,
            "n": counts[counts > 0],
        }

    counts_df = map_chunks(
        examples, count_ngrams, "language bigint, bucket bigint, n bigint"
    )
    language, bucket, n = (
        column.to_numpy()
        for column in counts_df.groupBy("language", "bucket").sum("n").toArrow()
    )
    counts = np.zeros((n_languages, 1 << _BUCKET_BITS))
    counts[language, bucket] = n
    return (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / counts.shape[1]


def _fit_bit_classifiers(distributions: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return log-likelihood ratios, normalised to a mean of +1 on the positive class and -1 on the negative class."""
    pos_probs, neg_probs = (
        mask.T @ distributions / mask.sum(axis=0)[:, None]
        for mask in (code > 0, code < 0)
    )
    log_ratios = np.log(pos_probs / neg_probs)
    pos_mean, neg_mean = (
        (probs * log_ratios).sum(axis=1, keepdims=True)
        for probs in (pos_probs, neg_probs)
    )
    return (
        (2 * log_ratios - pos_mean - neg_mean) / np.maximum(pos_mean - neg_mean, 1e-9)
    ).astype(np.float32)


def _bit_accuracies(
    examples: DataFrame, gram_weights: np.ndarray, code: np.ndarray
) -> np.ndarray:
    """Count the correct predictions for each language and bit, with add-one smoothing."""

    def find_correct_bits(chunk: pa.RecordBatch) -> Columns:
        languages = chunk["language"].to_numpy()
        example, bit = np.nonzero(
            _bit_outputs(gram_weights, chunk["text"]) * code[languages] > 0
        )
        return {"language": languages[example], "bit": bit}

    counts_df = (
        map_chunks(examples, find_correct_bits, "language bigint, bit bigint")
        .groupBy("language", "bit")
        .count()
    )
    language, bit, n = (column.to_numpy() for column in counts_df.toArrow())
    counts = np.ones(code.shape)
    counts[language, bit] += n
    return counts
