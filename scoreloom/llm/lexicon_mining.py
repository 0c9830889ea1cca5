"""Learn lexicon voters from labelled examples to catch toxic terms that the existing voters miss.

Spark builds an inverted index of the examples' words and stems. Lexicons are selected from the full index by greedy
set cover over the toxic examples, which excludes terms that merely co-occur with a better one, for instance in
near-duplicate texts. The top-scoring terms are collected to the driver and selected until an uncollected term could
score higher. Spark then rescores against the uncovered examples, and this repeats until no term has enough evidence.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    rtrim,
    size,
    when,
)

from scoreloom.llm.arrays import counts_to_offsets, expand_counts, mix64, segment_sum
from scoreloom.llm.components import local_roots
from scoreloom.llm.texts import Columns, map_chunks
from scoreloom.llm.voters import (
    DistinctWords,
    Lexicon,
    Voter,
    matches_any_term,
    lexicon_terms,
)
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.runs import Run

TERMS_PER_FETCH = 5_000

_TOXIC_POSTINGS_PER_FETCH = 2**23
_STEM_LENGTHS = range(3, 10)
_COVERS = 2
# A term's evidence is the log-likelihood ratio of this precision versus the base rate.
_PRECISION = 0.9
# Keyed by the number of distinct words that must share a stem. Higher counts yield fewer candidates and therefore
# fewer chance matches, so they need less evidence.
_MIN_EVIDENCE = {1: 10.0, 2: 7.0, 3: 5.0}
_MIN_SHARE_OF_BEST = 0.02
# Near-duplicates must match on a full LSH band of their word MinHashes, and on this fraction of the whole signature.
_BANDS, _BAND_WIDTH, _MIN_AGREEMENT = 16, 4, 0.6


def prune_voter_terms(voters: Sequence[Voter], examples: DataFrame) -> list[Voter]:
    """Return the voters without the toxic terms that occur mostly in clean examples of this corpus."""
    terms = lexicon_terms([voter for voter in voters if voter.says_toxic])

    def match_terms(chunk: pa.RecordBatch) -> Columns:
        row_indices, words = DistinctWords(chunk["text"]).among(terms)
        term_idx, word_idx = np.nonzero(
            np.reshape(
                [matches_any_term(words, [term]) for term in terms],
                (len(terms), len(words)),
            )
        )
        return {"term": term_idx, "label": chunk["label"].take(row_indices[word_idx])}

    # Smooth with two toxic pseudo-counts so that rare terms are not pruned on little evidence.
    precision = ((F.sum("label") + 2) / (count("*") + 2)).alias("precision")
    term_precision = (
        map_chunks(examples, match_terms, "term bigint, label int")
        .groupBy("term")
        .agg(precision)
    )
    harmless = {
        terms[row.term]
        for row in term_precision.filter(col("precision") < 0.5).collect()
    }
    return [
        (
            replace(
                voter, terms=tuple(term for term in voter.terms if term not in harmless)
            )
            if isinstance(voter, Lexicon) and voter.says_toxic
            else voter
        )
        for voter in voters
    ]


class LexiconMiner:
    """Mines lexicons from (example, text, label) rows. `terms_per_fetch` bounds memory without affecting the result."""

    def __init__(self, examples: DataFrame, terms_per_fetch: int = TERMS_PER_FETCH):
        minhashes = map_chunks(
            examples,
            _minhash_signatures,
            "example bigint, label int, signature array<bigint>",
        )
        table = minhashes.toArrow().sort_by("example")
        self._examples = table["example"].to_numpy()
        toxic = table["label"].to_numpy() == 1
        signatures = (
            table["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _BANDS, _BAND_WIDTH)
        )
        self._scale = _EvidenceScorer(toxic, _near_duplicate_groups(signatures))
        self._terms_per_fetch = max(
            1,
            min(terms_per_fetch, _TOXIC_POSTINGS_PER_FETCH // max(1, int(toxic.sum()))),
        )
        self._index = Run.scratch(examples.sparkSession, "lexicons").table(
            "index", lambda: self._indexed(examples)
        )

    def lexicons(
        self, n_folds: int = 1, without_fold: int | None = None
    ) -> list[Lexicon]:
        """Learn a fixed number of lexicons, some possibly empty, optionally holding out one fold."""
        train_mask = self._examples % n_folds != without_fold
        learned = {min_words: [] for min_words in _MIN_EVIDENCE}
        for cover_number in range(1, _COVERS + 1):
            covers = [
                _Cover(
                    self._scale,
                    min_words,
                    min_evidence,
                    train_mask.copy(),
                    lexicon_terms(learned[min_words]),
                )
                for min_words, min_evidence in _MIN_EVIDENCE.items()
            ]
            pending = covers
            while pending:
                top_terms, upper_bound = self._most_telling(pending)
                pending = [
                    cover
                    for cover in pending
                    if not cover.extend(top_terms, upper_bound)
                ]
            for min_words, cover in zip(learned, covers):
                learned[min_words].append(
                    Lexicon(
                        f"learned_{cover_number}_min_{min_words}",
                        tuple(cover.terms),
                        min_words,
                    )
                )
        return [lexicon for lexicons in learned.values() for lexicon in lexicons]

    def _indexed(self, examples: DataFrame) -> DataFrame:
        """Build the posting list (`holders`) of every term with enough evidence from toxic examples alone."""
        map_args = (
            partial(_build_postings, self._examples),
            "term string, min_words int, holders array<int>",
        )
        toxic_postings = map_chunks(
            examples.filter(col("label") == 1), *map_args
        ).groupBy("term", "min_words")
        upper_bounds = toxic_postings.agg(
            (F.sum(size("holders")) * self._scale.per_toxic).alias("evidence")
        )
        threshold = coalesce(
            *(when(col("min_words") == n, value) for n, value in _MIN_EVIDENCE.items())
        )
        candidates = upper_bounds.filter(col("evidence") >= threshold).select(
            "term", "min_words"
        )
        postings = map_chunks(examples, *map_args).join(
            broadcast_if_small(candidates), ["term", "min_words"], "semi"
        )
        return postings.groupBy("term", "min_words").agg(
            flatten(collect_list("holders")).alias("holders")
        )

    def _most_telling(self, covers: Sequence["_Cover"]) -> tuple[pa.Table, float]:
        """Return the top terms by evidence for the current covers, and an upper bound on any other term's evidence."""

        def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (cover.candidates(batch) for batch in batches for cover in covers)

        scored = self._index.mapInArrow(
            rescore, "term string, min_words int, holders array<int>, evidence double"
        )
        scored = scored.withColumn("length", F.length(rtrim("term", lit("*"))))
        top_terms = (
            scored.orderBy(desc("evidence"), desc("length"), "term")
            .limit(self._terms_per_fetch)
            .toArrow()
        )
        return top_terms, (
            pc.min(top_terms["evidence"]).as_py()
            if len(top_terms) == self._terms_per_fetch
            else 0.0
        )


class _EvidenceScorer:
    """Scores the evidence of sets of examples, identified by their indices when sorted by `example`."""

    def __init__(self, toxic: np.ndarray, groups: np.ndarray):
        self.toxic = toxic
        self._groups = 2 * groups + toxic
        # Near-duplicates of one toxic text must not inflate the base rate and weaken every other toxic example.
        rates = [
            (labels.sum() + 1) / (len(labels) + 2)
            for labels in (toxic, np.unique(self._groups) % 2)
        ]
        base_rate = min(*rates, _PRECISION)
        self.per_toxic = math.log(_PRECISION / base_rate)
        self.per_clean = math.log((1 - _PRECISION) / (1 - base_rate))

    def evidence(self, postings: pa.ListArray, active: np.ndarray) -> np.ndarray:
        """Return the total evidence of the `active` examples in each posting list."""
        indices = postings.flatten().to_numpy()
        offsets = counts_to_offsets(postings.value_lengths().to_numpy())
        n_total, n_toxic = (
            segment_sum(mask[indices], offsets, np.int32)
            for mask in (active, active & self.toxic)
        )
        return n_toxic * self.per_toxic + (n_total - n_toxic) * self.per_clean

    def evidence_without_copies(self, indices: np.ndarray) -> float:
        """Return the total evidence of the given examples, counting near-duplicates with the same label once."""
        return np.where(
            np.unique(self._groups[indices]) % 2, self.per_toxic, self.per_clean
        ).sum()


@dataclass
class _Cover:
    """Greedy set cover state for one lexicon.

    `counted` masks the uncovered examples. No selected term may have a prefix overlap with a term in `taken`.
    """

    scale: _EvidenceScorer
    min_words: int
    needed: float
    counted: np.ndarray
    taken: list[str]
    terms: list[str] = field(default_factory=list)

    def candidates(self, index: pa.RecordBatch) -> pa.RecordBatch:
        """Return the index rows eligible for this cover with an added `evidence` column, keeping positive scores."""
        rows = index.filter(pc.equal(index["min_words"], self.min_words))
        evidence = self.scale.evidence(rows["holders"], self.counted)
        rows = rows.append_column("evidence", pa.array(evidence)).filter(evidence > 0)
        return rows.filter(~_has_prefix_overlap(rows["term"], self.taken))

    def extend(self, top_terms: pa.Table, upper_bound: float) -> bool:
        """Greedily add the best term while it meets the evidence threshold, and return whether the cover is complete.

        `upper_bound` bounds the evidence of unfetched terms. Once one of them could be best, rescoring is required.
        """
        # Break ties by length: the longest term is the least likely to match harmless words.
        rows = top_terms.filter(pc.equal(top_terms["min_words"], self.min_words))
        rows = rows.sort_by([("length", "descending"), ("term", "ascending")])
        postings = rows["holders"].combine_chunks()
        initial_scores = rows["evidence"].to_numpy()
        max_gain = 0.0
        while (scores := self.scale.evidence(postings, self.counted)).max(
            initial=0
        ) >= self.needed:
            best = scores.argmax()
            if scores[best] <= upper_bound + max_gain and (
                max_gain or scores[best] < initial_scores[best]
            ):
                return False
            covered = postings[best].values.to_numpy()
            covered = covered[self.counted[covered]]
            self.terms.append(rows["term"][best].as_py())
            self.needed = max(
                self.needed,
                _MIN_SHARE_OF_BEST * self.scale.evidence_without_copies(covered),
            )
            self.counted[covered] = False
            # Covered clean examples no longer penalise other terms, so their scores can rise.
            max_gain -= self.scale.per_clean * np.count_nonzero(
                ~self.scale.toxic[covered]
            )
        return upper_bound + max_gain < self.needed


def _has_prefix_overlap(terms: pa.Array, selected: Sequence[str]) -> np.ndarray:
    """Return a mask of the terms that start with, or are a prefix of, a selected term."""
    stems, selected = pc.utf8_rtrim(terms, "*"), [term.rstrip("*") for term in selected]
    prefixes = pa.array(
        [term[:end] for term in selected for end in range(1, len(term))], stems.type
    )
    is_prefix = pc.is_in(stems, prefixes).to_numpy(zero_copy_only=False)
    return is_prefix | matches_any_term(stems, [f"{term}*" for term in selected])


def _minhash_signatures(chunk: pa.RecordBatch) -> Columns:
    """Compute the MinHash signature of each example's words."""
    words = DistinctWords(chunk["text"])
    hashes, (nonempty_rows, starts) = words.hashes(), np.unique(
        words.text_numbers, return_index=True
    )
    signatures = np.zeros((len(chunk), _BANDS * _BAND_WIDTH), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(signatures.shape[1], dtype=np.uint64)) | 1
    ):
        signatures[nonempty_rows, i] = np.minimum.reduceat(hashes * multiplier, starts)
    return {
        "example": chunk["example"],
        "label": chunk["label"],
        "signature": list(signatures.view(np.int64)),
    }


def _near_duplicate_groups(signatures: np.ndarray) -> np.ndarray:
    """Map each example to the index of the first example in its near-duplicate group."""

    def find_edges(band: int) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, buckets = np.unique(
            signatures[:, band], axis=0, return_index=True, return_inverse=True
        )
        representatives = first_indices[buckets.ravel()]
        matches = np.flatnonzero(
            (signatures == signatures[representatives]).mean(axis=(1, 2))
            >= _MIN_AGREEMENT
        )
        return matches, representatives[matches]

    return local_roots(len(signatures), map(find_edges, range(_BANDS)))


def _build_postings(examples: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    """Build a posting list per (term, min_words): indices of the `examples` with at least that many matching words."""
    extracted = _extract_terms(chunk)
    max_words = max(_MIN_EVIDENCE)
    terms = pc.dictionary_encode(extracted["term"])
    row_indices, extra_words = expand_counts(
        np.minimum(extracted["n_words"], max_words)
    )
    keys = (
        terms.indices.to_numpy().astype(np.int64)[row_indices] * max_words + extra_words
    )
    pairs = np.sort(
        keys << 32
        | np.searchsorted(examples, extracted["example"].to_numpy())[row_indices]
    )
    keys, sizes = np.unique(pairs >> 32, return_counts=True)
    postings = pa.ListArray.from_arrays(
        counts_to_offsets(sizes).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
    )
    return {
        "term": terms.dictionary.take(keys // max_words),
        "min_words": keys % max_words + 1,
        "holders": postings,
    }


def _extract_terms(chunk: pa.RecordBatch) -> Columns:
    """Extract each example's words and stems, with the number of its distinct words that match each term."""
    words = DistinctWords(chunk["text"])
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.word_numbers]
    row_indices = [words.text_numbers]
    terms = [words.vocabulary.take(words.word_numbers)]
    counts = [np.ones(len(lengths), np.int64)]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_replace_slice(words.vocabulary, length, 2**31, "*")
        )
        pairs = (
            words.text_numbers << 32 | stems.indices.to_numpy()[words.word_numbers]
        )[lengths >= length]
        pairs, n_words = np.unique(pairs, return_counts=True)
        row_indices.append(pairs >> 32)
        terms.append(stems.dictionary.take(pairs & 0xFFFFFFFF))
        counts.append(n_words)
    all_terms = pa.concat_arrays(terms).cast(pa.string())
    return {
        "example": chunk["example"].take(np.concatenate(row_indices)),
        "term": all_terms,
        "n_words": np.hstack(counts),
    }
