"""Tokenization with a `tokenizers` file, caching token ids so that each task encodes a distinct word only once."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scoreloom.errors import ConfigError, TooLargeError
from scoreloom.llm.arrays import counts_to_offsets
from scoreloom.llm.texts import (
    byte_table,
    chunk_slices,
    from_byte_buffer,
    to_byte_buffer,
    translate,
)
from scoreloom.sources.files import StorageFolder

MAX_TOKENIZER_BYTES = 64 * 2**20

_MAX_CACHED_WORDS = 1_000_000
_BYTES_PER_CALL = 2**16
_UNKNOWN, _SPACE, _LINE_FEED, _LETTER, _PUNCTUATION = range(5)
# Ordered like the byte kinds above. The last pattern covers the other leading bytes that never start whitespace.
_BYTE_KINDS = byte_table(
    rb" ", rb"\n", rb"[A-Za-z]", rb"[.,;:!?]", rb"[\x21-\x7e\xc3-\xe0\xe4-\xf4]"
)


def read_tokenizer(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> str:
    """Read a tokenizer's JSON. `folder` defaults to the local directory set in TOKENIZER_DIR."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigError("name the tokenizer's folder, or set TOKENIZER_DIR")
    storage = StorageFolder(
        spark, folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    if storage.size(file_name) > MAX_TOKENIZER_BYTES:
        raise TooLargeError(
            f"{storage.child(file_name)} has more than {MAX_TOKENIZER_BYTES} bytes"
        )
    return storage.read_bytes(file_name).decode()


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE never merges across word boundaries, so texts are split into words and each word's token ids
    are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._byte_kinds = _byte_kinds(config)
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for added_token in config["added_tokens"]:
            self._token_bytes[added_token["id"]] = len(added_token["content"].encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._byte_kinds is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return pa.array(
                ids, pa.large_list(pa.uint32())
            ).flatten().to_numpy(), counts_to_offsets(list(map(len, ids)))
        data, text_offsets = to_byte_buffer(texts)
        split_mask = _safe_split_points(translate(data, self._byte_kinds))
        # A split before a text's last byte would be based on lookahead into the next text, so discard it.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        cache_indices = self._remember(from_byte_buffer(data, word_offsets))
        ids = self._word_ids.take(cache_indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _remember(self, words: pa.Array) -> pa.Array:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *self._encode_words(self._words[n_cached:])]
        )
        return dict_encoded.indices[n_cached:]

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words in chunks. For speed, concatenate words that the tokenizer is guaranteed to split again."""
        for chunk in chunk_slices(words, _BYTES_PER_CALL):
            data, offsets = to_byte_buffer(words[chunk])
            kinds = translate(data, self._byte_kinds)
            candidates = np.flatnonzero(np.diff(offsets) > 1)[1:]
            mergeable = candidates[
                (kinds[offsets[candidates]] == _SPACE)
                & (kinds[offsets[candidates] + 1] >= _LETTER)
            ]
            strings = (
                from_byte_buffer(data, np.delete(offsets, mergeable))
                .cast(pa.large_string())
                .to_pylist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            yield pa.LargeListArray.from_arrays(
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
            )


def _safe_split_points(kinds: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer always splits and both sides are independent."""
    split_mask = np.zeros(len(kinds) + 1, bool)
    next_is_non_space = kinds[1:] >= _LETTER
    last_line_feed = (kinds[:-1] == _LINE_FEED) & next_is_non_space
    split_mask[:-2] = last_line_feed | ((kinds[:-1] == _SPACE) & next_is_non_space)
    split_mask[1:-1] |= last_line_feed | (
        (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    )
    return split_mask


def _byte_kinds(config: dict) -> bytes | None:
    """Build the lookup table for `_safe_split_points`, preserving added tokens; return None if splitting is unsafe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or config["normalizer"]
        or model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["rstrip"] or re.search(r"[\s.,;:!?]", token["content"])
            for token in added_tokens
        )
    ):
        return None
    kinds = bytearray(_BYTE_KINDS)
    for token in added_tokens:
        kinds[token["content"].encode()[0]] = _UNKNOWN
    return bytes(kinds)
