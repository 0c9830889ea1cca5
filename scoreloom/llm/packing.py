"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Each document is split into full-length sequences and one shorter piece. Pieces are hash-partitioned into groups
of a few thousand, so long documents and large sources do not cause skew, and a single shuffle sends each group to
a task. The task uses differencing to distribute the short pieces across windows of near-equal size. The window
count starts at its lower bound and increases whenever a window exceeds the capacity. If that would exceed the
padding limit, the longest pieces are split again and the group is repacked.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from scoreloom.errors import ConfigError
from scoreloom.llm.differencing import pack_windows
from scoreloom.llm.documents import select_id_and_text
from scoreloom.llm.texts import chunk_slices, sanitized_text
from scoreloom.llm.tokenization import Encoder

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_TEXT_BYTES_PER_BATCH = 4 * 2**20
# Only used to estimate the number of pieces.
_BYTES_PER_TOKEN = 3
_SEQUENCE_BITS = 32
_MAX_TRACKED_IDS = 500_000


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. `max_padding` is the fraction of extra sequences a group may use to avoid splitting pieces."""

    capacity: int = 1_024
    end_id: int = 0
    max_padding: float = 0.01
    pieces_per_group: int = 2_000

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pieces_per_group < 1 or self.max_padding < 0:
            raise ConfigError(
                "capacity and pieces_per_group must be positive, and max_padding not negative"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def cut(self, max_length: int) -> Iterator["_Piece"]:
        bytes_per_id = len(self.token_ids) // self.length
        for offset in range(0, self.length, max_length):
            ids = self.token_ids[
                offset * bytes_per_id : (offset + max_length) * bytes_per_id
            ]
            yield _Piece(
                self.doc_id,
                self.start + offset,
                len(ids) // bytes_per_id,
                self.doc_tokens,
                ids,
            )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per packed piece: doc_id, start, length, doc_tokens, token_ids, sequence_id and offset.

    Each document is tokenised in full and terminated with `end_id`, giving `doc_tokens` tokens that each belong to
    exactly one piece. `start` is the piece's position in its document and `offset` is its position in its sequence,
    which is filled contiguously from 0. `token_ids` holds little-endian unsigned 32-bit integers. Sequence ids are
    unique but not consecutive, and are independent of the input partitioning.

    Null or empty text is encoded as just `end_id`. Every input row is packed, including duplicates and rows with a
    null doc_id; only the sequence ids of those rows depend on the partitioning. Empty input returns no rows.
    """
    texts_df = select_id_and_text(docs).withColumn("text", sanitized_text())
    estimated_pieces = F.sum(
        1 + floor(octet_length("text") / (_BYTES_PER_TOKEN * settings.capacity))
    )
    n_groups = math.ceil(
        (texts_df.agg(estimated_pieces).first()[0] or 1) / settings.pieces_per_group
    )
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    id_dtype = np.min_scalar_type(
        max(settings.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    duplicate_salt = when(col("repeat") > 0, xxhash64("repeat", spark_partition_id()))
    group_id = pmod(
        xxhash64("doc_id", "start", "token_ids", duplicate_salt), lit(n_groups)
    )
    return _pack_pieces(
        _split_into_pieces(texts_df, tokenizer_json, id_dtype, settings).withColumn(
            "group", group_id
        ),
        id_dtype,
        settings,
    )


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int = PackingSettings.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, `token_ids` padded to `capacity`, and the ordered piece lengths."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _split_into_pieces(
    df: DataFrame, tokenizer_json: str, id_dtype: np.dtype, settings: PackingSettings
) -> DataFrame:
    """Tokenise into pieces that fit one sequence. `repeat` counts recent prior occurrences of the doc_id in the task."""
    spark_schema = StructType.fromDDL(f"{_PIECES_SCHEMA}, repeat bigint")
    arrow_schema = to_arrow_schema(spark_schema)
    end_bytes = np.array(settings.end_id, id_dtype).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        doc_id_counts = Counter()
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            if len(doc_id_counts) > _MAX_TRACKED_IDS:
                doc_id_counts.clear()
            ids, offsets = encoder.encode(chunk["text"])
            pieces = []
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids.astype(id_dtype), offsets[1:-1]),
            ):
                document = _Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    len(token_ids) + 1,
                    token_ids.tobytes() + end_bytes,
                )
                pieces += [
                    (*piece, doc_id_counts[doc_id])
                    for piece in document.cut(settings.capacity)
                ]
                doc_id_counts[doc_id] += 1
            yield pa.record_batch(list(zip(*pieces)), schema=arrow_schema)

    return df.mapInArrow(tokenize, spark_schema)


def _pack_pieces(
    pieces_df: DataFrame, id_dtype: np.dtype, settings: PackingSettings
) -> DataFrame:
    spark_schema = StructType.fromDDL(
        f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_pieces = group.select(_Piece._fields).sort_by(
            [(name, "ascending") for name in _Piece._fields]
        )
        sequences = _build_sequences(
            [_Piece(**piece) for piece in sorted_pieces.to_pylist()], settings
        )
        packed_rows = [
            (
                *piece[:-1],
                np.frombuffer(piece.token_ids, id_dtype).astype("<u4").tobytes(),
                sequence_id,
                offset,
            )
            for sequence_id, sequence in enumerate(
                sequences, group["group"][0].as_py() << _SEQUENCE_BITS
            )
            for piece, offset in zip(
                sequence, accumulate((piece.length for piece in sequence), initial=0)
            )
        ]
        return pa.table(list(zip(*packed_rows)), schema=arrow_schema)

    return pieces_df.groupBy("group").applyInArrow(pack_group, spark_schema)


def _build_sequences(
    pieces: list[_Piece], settings: PackingSettings
) -> list[list[_Piece]]:
    capacity = settings.capacity
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / capacity)
    max_windows, max_length = (
        int(min_sequences * (1 + settings.max_padding)) - len(full_sequences),
        capacity,
    )
    while (
        windows := pack_windows(
            [piece.length for piece in short_pieces], capacity, max_windows
        )
    ) is None:
        max_length = math.ceil(max_length / 2)
        short_pieces = [
            part for piece in short_pieces for part in piece.cut(max_length)
        ]
    return full_sequences + [
        [short_pieces[index] for index in sorted(window)] for window in windows
    ]
