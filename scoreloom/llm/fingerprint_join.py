"""Distributed fingerprint join between a corpus and a benchmark that is too large to broadcast.

The corpus is fingerprinted once, regardless of benchmark size. A fixed-size bitmap filter drops most non-matching
fingerprints before the shuffle; its false positive rate grows as it fills, but it has no false negatives.
Each fingerprint stores the words of the windows that selected it, so hits are extended without rereading the texts.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    xxhash64,
)

from scoreloom.llm.arrays import counts_to_offsets, expand_counts
from scoreloom.llm.texts import Columns, Tokens, map_chunks
from scoreloom.llm.winnowing import WORD_BYTES, WinnowingSettings, window_minimisers
from scoreloom.operators.frames import distinct_values
from scoreloom.operators.joins import salted_lookup_join, adaptive_skew_join
from scoreloom.sources.runs import Run

_FINGERPRINTS_SCHEMA = "text_hash bigint, fingerprint bigint, span_words bigint, start bigint, context string"


def find_shared_spans(
    docs: DataFrame, items: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Return the maximal `spans` for each `document` key that shares a window with an item (item_id, text)."""
    run = Run.scratch(docs.sparkSession, "decontamination")
    lookup_df = run.table(
        "wanted",
        lambda: _compute_fingerprints(
            items, "item_id", partial(_item_fingerprints, settings)
        ),
    )
    lengths = [length for (length,) in distinct_values(lookup_df, "span_words")] or [
        settings.span_words
    ]
    fingerprint_docs = partial(
        _document_fingerprints,
        settings,
        lengths,
        _BitmapFilter(lookup_df, settings.screen_bits),
    )
    candidates_df = run.table(
        "suspects", lambda: _compute_fingerprints(docs, "doc_id", fingerprint_docs)
    )
    join_keys = ["fingerprint", "span_words"]
    hits_df = salted_lookup_join(
        candidates_df, lookup_df.select(*join_keys).distinct(), join_keys, "semi"
    )
    # Join to items on full windows; joining on a common k-gram would pair all its documents with all its items.
    windows_df = (
        _expand_to_windows(lookup_df)
        .select("window", "item_id", col("text_hash").alias("item_hash"))
        .distinct()
    )
    return run.table(
        "spans",
        lambda: _merge_spans(
            adaptive_skew_join(_expand_to_windows(hits_df), windows_df, ["window"])
        ),
    )


class _BitmapFilter:
    """An approximate membership filter that sets one bit per fingerprint."""

    def __init__(self, fingerprints: DataFrame, n_bits: int):
        position = pmod("fingerprint", lit(n_bits))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (position % 64).cast("int")
        )
        word_idx, bits = (
            fingerprints.groupBy(shiftright(position, 6))
            .agg(bit_or(bit_mask))
            .toArrow()
        )
        self._n_bits = n_bits
        self._words = np.zeros(n_bits // 64 + 1, np.int64)
        self._words[word_idx.to_numpy()] = bits.to_numpy()

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(fingerprints % self._n_bits, 64)
        return self._words[word_idx] >> bit_idx & 1 == 1


class _Chunk:
    """A batch of tokenised texts that can be fingerprinted at multiple window lengths."""

    def __init__(self, texts: pa.Array):
        tokens = Tokens(texts, WORD_BYTES)
        self.n_words = tokens.counts
        self._bounds = tokens.bounds
        self._owners = tokens.text_numbers()
        self._hashes = tokens.hashes()
        self._words = tokens.values().cast(pa.string())

    def fingerprints(
        self,
        gram_words: int,
        span_words: int,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Return the fingerprints that satisfy `predicate(text_idx, hashes)`.

        `context` holds the words of all windows that selected the fingerprint.
        """
        minimisers, gram_hashes = window_minimisers(
            self._hashes, min(gram_words, span_words), span_words
        )
        windows = np.flatnonzero(
            self._owners[: len(minimisers)] == self._owners[span_words - 1 :]
        )
        group_starts = np.flatnonzero(np.diff(minimisers[windows], prepend=-1))
        starts = windows[group_starts]
        n_windows = np.diff(group_starts, append=len(windows))
        text_idx = self._owners[starts]
        hashes = gram_hashes[minimisers[starts]].view(np.int64)
        is_selected = predicate(text_idx, hashes)
        starts = starts[is_selected]
        text_idx = text_idx[is_selected]
        lengths = n_windows[is_selected] + span_words - 1
        context_idx, offsets = expand_counts(lengths)
        words = pa.LargeListArray.from_arrays(
            counts_to_offsets(lengths), self._words.take(starts[context_idx] + offsets)
        )
        return pa.table(
            {
                "owner": text_idx,
                "fingerprint": hashes[is_selected],
                "span_words": np.full(len(starts), span_words),
                "start": starts - self._bounds[text_idx],
                "context": pc.binary_join(words, " "),
            }
        )


def _item_fingerprints(settings: WinnowingSettings, items: _Chunk) -> list[pa.Table]:
    """Fingerprint benchmark items, treating an item shorter than `span_words` as one window of its own length."""
    lengths = np.clip(items.n_words, 1, settings.span_words)

    def fingerprint_at_length(length: int) -> pa.Table:
        return items.fingerprints(
            settings.gram_words, length, lambda text_idx, _: lengths[text_idx] == length
        )

    return list(map(fingerprint_at_length, np.unique(lengths).tolist()))


def _document_fingerprints(
    settings: WinnowingSettings, lengths: list[int], screen: _BitmapFilter, docs: _Chunk
) -> list[pa.Table]:
    def is_candidate(_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return screen.passes(hashes)

    return [
        docs.fingerprints(settings.gram_words, length, is_candidate)
        for length in lengths
    ]


def _compute_fingerprints(
    df: DataFrame, id_column: str, fingerprint_fn: Callable[[_Chunk], list[pa.Table]]
) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        fingerprints = pa.concat_tables(fingerprint_fn(_Chunk(chunk["text"])))
        columns = {
            name: fingerprints[name].combine_chunks()
            for name in fingerprints.column_names
        }
        return columns | {
            name: chunk[name].take(columns["owner"])
            for name in (id_column, "text_hash")
        }

    texts_df = df.select(id_column, "text", xxhash64("text").alias("text_hash"))
    return map_chunks(
        texts_df,
        fingerprint_chunk,
        f"{id_column} {dict(texts_df.dtypes)[id_column]}, {_FINGERPRINTS_SCHEMA}",
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with the `window` text and its `start` and `end` offsets."""
    words = col("words")
    shift = col("shift")
    length = col("span_words").cast("int")
    words_df = fingerprints.withColumn("words", split("context", " "))
    return words_df.withColumn(
        "shift", explode(sequence(lit(0), size(words) - length))
    ).withColumns(
        {
            "window": concat_ws(" ", F.slice(words, shift + 1, length)),
            "start": col("start") + shift,
            "end": col("start") + shift + length,
        }
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows per document and item. Duplicates are reduced before the shuffle."""
    group_keys = ["document", "item_id", "item_hash"]
    windows_df = (
        matches.withColumn("document", struct("doc_id", "text_hash"))
        .select(*group_keys, "start", "end")
        .distinct()
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("start")
    flagged_df = windows_df.withColumn(
        "after_gap", col("start") > lag("end").over(window_spec)
    )
    numbered_df = flagged_df.withColumn(
        "number", count_if("after_gap").over(window_spec)
    )
    spans_df = numbered_df.groupBy(*group_keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("document").agg(
        collect_list(struct("start", "end", "item_id")).alias("spans")
    )
