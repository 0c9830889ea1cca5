import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm import queries
from scoreloom.llm.differencing import balanced_partition, pack_windows
from scoreloom.llm.packing import (
    PackingSettings,
    pack_documents,
    build_padded_sequences,
)
from scoreloom.llm.tokenization import Encoder, read_tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

FRAGMENTS = [*"  \n\n\t\xa0\u2003\x1c'aя1!.,😀", "'s", "Bé", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_json(spark):
    return read_tokenizer(spark, queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def both_ways(request, spark):
    serialized_tokenizer = read_tokenizer(spark, request.param)
    return Encoder(serialized_tokenizer), Tokenizer.from_str(serialized_tokenizer)


def encode_texts(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def compute_padding_ratio(pieces, capacity):
    """Return the padding ratio, asserting that each sequence is contiguous from offset 0 and within capacity."""
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        (end_offsets - pieces.length == pieces.offset).all()
        and end_offsets.max() <= capacity
        and pieces.length.min() > 0
    )
    return 1 - pieces.length.sum() / (capacity * pieces.sequence_id.nunique())


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["a\n\n", "b"])
@settings(deadline=None, database=None, max_examples=1_000)
def test_word_cache_does_not_change_token_ids(both_ways, texts):
    encoder, tokenizer = both_ways
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in balanced_partition([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in balanced_partition([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_windows_are_added_until_none_overflows():
    assert len(pack_windows([8, 7, 6, 5, 4], 15, max_windows=5)) == 3
    assert pack_windows([8, 7, 6, 5, 4], 15, max_windows=2) is None
    assert pack_windows([], 15, max_windows=0) == []


def test_every_token_of_edge_case_rows_is_packed_exactly_once(odd_docs, tokenizer_json):
    pieces = pack_documents(
        odd_docs, tokenizer_json, PackingSettings(pieces_per_group=100)
    ).toArrow()
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in pieces.to_pylist()
        for token in enumerate(
            np.frombuffer(piece["token_ids"], "<u4").tolist(), piece["start"]
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    encoded_docs = zip(doc_ids, encode_texts(tokenizer_json, texts))
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids.tolist())
    )
    assert compute_padding_ratio(pieces.to_pandas(), 1_024) < 0.03


def test_equal_length_documents_are_split_to_reduce_padding_regardless_of_partitioning(
    spark, tokenizer_json
):
    docs_df = documents(spark, [(doc_id, " a" * 39) for doc_id in range(400)])
    packing_settings = PackingSettings(64, pieces_per_group=200)
    pieces_df = pack_documents(docs_df.coalesce(1), tokenizer_json, packing_settings)
    assert compute_padding_ratio(pieces_df.toArrow().to_pandas(), 64) < 0.02
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        pack_documents(docs_df.repartition(3), tokenizer_json, packing_settings)
    )


@pytest.mark.parametrize(
    ("text", "n_tasks"), [("'the same text'", 1), ("concat('text number ', id)", 16)]
)
def test_null_doc_ids_are_distributed_across_groups(
    spark, tokenizer_json, text, n_tasks
):
    docs_df = spark.range(16, numPartitions=n_tasks).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", f"{text} AS text"
    )
    pieces_df = pack_documents(
        docs_df, tokenizer_json, PackingSettings(pieces_per_group=2)
    )
    pieces_per_sequence = Counter(collect_sorted_rows(pieces_df, "sequence_id"))
    assert pieces_per_sequence.total() == 16 and max(pieces_per_sequence.values()) < 8


def test_sequences_are_assembled_and_padded(spark, no_docs, tokenizer_json):
    texts = [generate_text(1, 3), generate_text(2, 4)]
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_json, PackingSettings(64)
    )
    (sequence,) = build_padded_sequences(pieces_df, 64, pad_id=7).collect()
    ids = np.concatenate(encode_texts(tokenizer_json, texts)).tolist()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids + [7] * (
        64 - len(ids)
    )
    assert pack_documents(no_docs, tokenizer_json).collect() == []


def test_query_covers_the_corpus_with_little_padding(
    spark, corpus_dir, corpus_db, tokenizer_json
):
    doc_ids, texts = zip(
        *corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    token_ids_by_doc = dict(zip(doc_ids, encode_texts(tokenizer_json, texts)))
    pieces = (
        queries.packed_pieces(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "start"])
    )
    assert (
        pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start
    ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert compute_padding_ratio(pieces, 1_024) < 0.012
