"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted, and joining on the fingerprints finds every shared span of
`span_words` words. Each match is then extended word by word, which also rules out hash collisions.

A small benchmark uses a map-side join, which avoids shuffling the corpus and keeps frequently quoted passages from
becoming hot keys. A larger benchmark uses the distributed join in `fingerprint_join`, which produces the same
result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from scoreloom.llm.arrays import counts_to_offsets, expand_counts, batch_slices
from scoreloom.llm.documents import (
    document_key,
    select_id_and_text,
    unwrap_rows,
    wrap_rows,
)
from scoreloom.llm.fingerprint_join import find_shared_spans
from scoreloom.llm.texts import Columns, Tokens, per_text, sanitized_text
from scoreloom.llm.winnowing import WORD_BYTES, WinnowingSettings, winnow
from scoreloom.schemas import require_columns

_SPANS_SCHEMA = "spans array<struct<start: bigint, end: bigint, item_id: string>>"
_HITS_PER_BATCH = 2**17
# Sentinel word IDs for text separators and out-of-vocabulary words. They differ by side so that they never match.
_DOCUMENT_GAP, _ITEM_GAP = -1, -2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids, contaminated and the spans shared with `benchmark` for each document.

    Words are runs of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters. A word is a hit if
    it is part of a match with `span_words` consecutive words of an item (item_id, text), or with an entire shorter
    item. `spans` lists each item's maximal runs of hits as half-open word ranges. Item IDs are cast to strings.

    Null and empty texts have no words, in either table. Long texts are not truncated. Each input row produces one
    output row, even if it is a duplicate or its doc_id is null. Items are deduplicated. An item with a null ID
    still matches but is omitted from `item_ids`. If the benchmark is empty, no document is contaminated.
    """
    matches_df = _with_matches(select_id_and_text(docs), benchmark, settings)
    return matches_df.select(
        "doc_id",
        "n_words",
        _count_covered_words(sort_array("spans")).alias("n_hit"),
        sort_array(array_distinct(array_compact("spans.item_id"))).alias("item_ids"),
        (size("spans") > 0).alias("contaminated"),
        sort_array(array_distinct("spans")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    return unwrap_rows(
        _with_matches(wrap_rows(docs), benchmark, settings).filter(size("spans") == 0)
    )


def _with_matches(
    df: DataFrame, benchmark: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Add `n_words` and the `spans` that each row shares with the benchmark."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    sanitized_df = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    items_df = sanitized_df.filter(F.length("text") > 0).distinct()
    size_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if size_bytes <= settings.broadcast_bytes:
        matches = per_text(
            _BenchmarkIndex(items_df.toArrow(), settings).search,
            f"n_words bigint, {_SPANS_SCHEMA}",
        )
        return df.withColumn("found", matches).select(*df.columns, "found.*")
    n_words = per_text(
        lambda texts: {"n_words": Tokens(texts, WORD_BYTES).counts}, "n_words bigint"
    )["n_words"]
    keyed_df = df.select("*", document_key(), n_words.alias("n_words"))
    joined_df = keyed_df.join(
        find_shared_spans(df, items_df, settings), "document", "left"
    )
    return joined_df.select(
        *df.columns, "n_words", coalesce("spans", array()).alias("spans")
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            end.alias("end"),
            (acc["words"] + end - greatest(acc["end"], span["start"])).alias("words"),
        )

    initial = struct(
        lit(0).cast("bigint").alias("end"), lit(0).cast("bigint").alias("words")
    )
    return aggregate(sorted_spans, initial, add_span)["words"]


class _ConcatenatedWords:
    """A flat array of words from multiple texts, with separators that stop matches at text boundaries."""

    def __init__(self, tokens: Tokens, vocabulary: pa.Array, sentinel: int):
        positions = np.arange(len(tokens.starts)) + tokens.text_numbers() + 1
        self.text_starts = counts_to_offsets(tokens.counts + 1) + 1
        self.hashes = np.zeros(self.text_starts[-1], np.uint64)
        self.hashes[positions] = tokens.hashes()
        self._numbers = np.full(self.text_starts[-1], sentinel, np.int32)
        self._numbers[positions] = (
            pc.index_in(tokens.values(), vocabulary).fill_null(sentinel).to_numpy()
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def words_around(
        self, positions: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        return self._numbers.take(
            positions[:, None] + np.arange(-before, after), mode="clip"
        )


class _FingerprintIndex:
    """Sorted fingerprint index of the items whose required match length is `span_words`."""

    def __init__(
        self,
        items: _ConcatenatedWords,
        selected_items: np.ndarray,
        gram_words: int,
        span_words: int,
    ):
        self._items = items
        self._gram_words = gram_words
        self._span_words = span_words
        self._reach_back = span_words - gram_words
        positions, hashes = winnow(items.hashes, gram_words, span_words)
        is_selected = np.isin(items.text_at(positions), selected_items)
        positions = positions[is_selected]
        hashes = hashes[is_selected]
        # Deduplicate by item and context, or a repetitive item would match each document position once per repetition.
        contexts = items.words_around(positions, self._reach_back, span_words)
        item_idx = items.text_at(positions).astype(np.int32)
        _, unique_idx = np.unique(
            np.column_stack([item_idx, contexts]), axis=0, return_index=True
        )
        order = unique_idx[np.argsort(hashes[unique_idx])]
        self._positions = positions[order]
        self._hashes = hashes[order]

    def shared_runs(self, documents: _ConcatenatedWords) -> Iterator[np.ndarray]:
        """Yield batches of (item, start, end) rows for matching document spans of at least `span_words` words."""
        positions, hashes = winnow(documents.hashes, self._gram_words, self._span_words)
        first_hit = np.searchsorted(self._hashes, hashes)
        has_match = self._hashes.take(first_hit, mode="clip") == hashes
        positions = positions[has_match]
        first_hit = first_hit[has_match]
        n_hits = np.searchsorted(self._hashes, hashes[has_match], "right") - first_hit
        for batch in batch_slices(n_hits, _HITS_PER_BATCH):
            hash_idx, offsets = expand_counts(n_hits[batch])
            yield self._extend(
                documents,
                positions[batch][hash_idx],
                self._positions[first_hit[batch][hash_idx] + offsets],
            )

    def _extend(
        self, documents: _ConcatenatedWords, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Extend hits into spans. Every shared window has a fingerprint, so extending by one window is enough."""
        lookback = self._reach_back
        span = self._span_words
        is_equal = documents.words_around(
            doc_pos, lookback, span
        ) == self._items.words_around(item_pos, lookback, span)
        left = np.logical_and.accumulate(is_equal[:, :lookback][:, ::-1], axis=1).sum(
            axis=1
        )
        right = np.logical_and.accumulate(is_equal[:, lookback:], axis=1).sum(axis=1)
        return _merge_spans(
            np.column_stack(
                [self._items.text_at(item_pos), doc_pos - left, doc_pos + right]
            )[left + right >= span]
        )


class _BenchmarkIndex:
    """In-memory benchmark index with one fingerprint index per required match length."""

    def __init__(self, items: pa.Table, settings: WinnowingSettings):
        tokens = Tokens(items["text"].combine_chunks(), WORD_BYTES)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = pc.unique(tokens.values())
        words = _ConcatenatedWords(tokens, self._vocabulary, _ITEM_GAP)
        lengths = np.minimum(tokens.counts, settings.span_words)
        self._fingerprints = [
            _FingerprintIndex(
                words,
                np.flatnonzero(lengths == length),
                min(settings.gram_words, length),
                length,
            )
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> Columns:
        tokens = Tokens(texts, WORD_BYTES)
        words = _ConcatenatedWords(tokens, self._vocabulary, _DOCUMENT_GAP)
        span_batches = [
            batch for index in self._fingerprints for batch in index.shared_runs(words)
        ]
        merged_spans = _merge_spans(
            np.concatenate([np.zeros((0, 3), np.int64), *span_batches])
        )
        item_idx, start, end = merged_spans[np.argsort(merged_spans[:, 1])].T
        text_start = words.text_starts[words.text_at(start)]
        spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start, self._item_ids.take(item_idx)],
            ["start", "end", "item_id"],
        )
        offsets = np.searchsorted(start, words.text_starts).astype(np.int32)
        return {
            "n_words": tokens.counts,
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, start, end) spans of the same item."""
    if not len(spans):
        return spans
    item_idx, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    item_offset = item_idx * (end.max() + 1)
    running_max_end = np.maximum.accumulate(end + item_offset)
    group_starts = np.flatnonzero(
        np.concatenate([[True], (start + item_offset)[1:] > running_max_end[:-1]])
    )
    return np.column_stack(
        [
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
