"""Utilities for running NumPy code on whole texts in Spark tasks, in chunks of bounded byte size."""

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    expand_counts,
    mix64,
    batch_slices,
    segment_sum,
)

# Intermediate arrays are a few dozen times the chunk size. A text that exceeds this limit gets its own chunk.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 32

Columns = Mapping[str, ArrayLike]

_SEPARATOR, _WORD_PART = 0, 1


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def per_text(func: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Return a struct column computed by applying `func` to chunks of `sanitized_text`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    @arrow_udf(spark_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(dict(func(texts[chunk]))).to_struct_array()
            for chunk in chunk_slices(texts)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return process_texts(sanitized_text())


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Replace `text` with `sanitized_text`, then map each chunk of rows to any number of output rows with `func`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.record_batch(dict(func(batch[chunk])), schema=arrow_schema)

    return df.withColumn("text", sanitized_text()).mapInArrow(process_batches, schema)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                index
                for index, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Tokens:
    """Tokens for a batch of texts, with A-Z lowercased.

    `class_table` is a `byte_table` built from a pattern for word bytes and, optionally, one for single-byte tokens.
    """

    def __init__(self, texts: pa.Array, class_table: bytes):
        self.data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
        byte_classes = translate(self.data, class_table)
        self._in_token = byte_classes != _SEPARATOR
        in_word = byte_classes == _WORD_PART
        continues_word = np.zeros(len(byte_classes) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._in_token & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self._in_token & ~continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        return from_byte_buffer(
            self.data[self._in_token], counts_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full token, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                (blocks[starts] << unused_bits)
                + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_tokens = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_tokens] - 1) // 8
        segment_indices, block_indices = expand_counts(extra_block_counts)
        token_indices = long_tokens[segment_indices]
        byte_offsets = 8 * block_indices + 8
        extra_hashes = hash_blocks(
            self.starts[token_indices] + byte_offsets,
            self.lengths[token_indices] - byte_offsets,
        )
        hashes[long_tokens] += segment_sum(
            extra_hashes, counts_to_offsets(extra_block_counts), np.uint64
        )
        return hashes
