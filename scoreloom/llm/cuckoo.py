"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) that operates on arrays of keys."""

import math
from typing import Self

import numpy as np

from scoreloom.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD = 0.75
_MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint (tag) of each key in one of two buckets. Keys must be well-mixed 64-bit integers.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, data: bytes):
        self._slots = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> Self:
        """Build a filter from distinct keys, leaving spare capacity."""
        n_buckets = (
            1 << math.ceil(len(keys) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD)).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other_bucket(buckets, tags)]]
        )
        return (candidates == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, which must be new. Return False if the filter is full: it has lost keys and must be rebuilt."""
        tags, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                break
            # Insert one tag per bucket, using a free slot or evicting a tag that must then be relocated.
            targets, tag_idx = np.unique(buckets, return_index=True)
            free = self._slots[targets] == 0
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(0, _SLOTS_PER_BUCKET, len(free)),
            )
            tags[tag_idx], self._slots[targets, slots] = (
                self._slots[targets, slots],
                tags[tag_idx],
            )
            tags, buckets = (
                tags[tags != 0],
                self._other_bucket(buckets, tags)[tags != 0],
            )
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must be present in the filter."""
        tags, buckets = self._locate(keys)
        while len(tags):
            in_bucket = (self._slots[buckets] == tags[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other_bucket(buckets, tags))
            targets, tag_idx = np.unique(buckets, return_index=True)
            matches = self._slots[targets] == tags[tag_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key that was never inserted cannot be deleted")
            self._slots[targets, matches.argmax(axis=1)] = 0
            tags = np.delete(tags, tag_idx)
            buckets = np.delete(buckets, tag_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's tag and primary bucket. Tags are never 0, since 0 marks an empty slot."""
        keys = keys.view(np.uint64)
        return np.maximum(keys >> 48, 1).astype(np.uint16), keys % len(self._slots)

    def _other_bucket(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(tags.astype(np.uint64))) % len(self._slots)
