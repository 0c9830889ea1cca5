"""A hierarchical index for Hamming-distance search over fingerprints in Gray order (Tang et al., EDBT 2015)."""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_PATHS_PER_BATCH = 2**15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in reflected Gray order, where neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over fingerprints that are sorted by bucket and then by Gray rank, so that neighbours share bits.

    Each node stores a mask and a pattern for the bits common to its subtree, excluding those already stored by
    its ancestors. A search accumulates the Hamming distance along each path, comparing every bit once, and prunes
    a subtree as soon as the distance exceeds the limit.
    """

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._fingerprints = fingerprints[self._order]
        self._bucket_ends = np.searchsorted(
            buckets[self._order], buckets[self._order], "right"
        )
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        all_ones, all_zeros = self._fingerprints, ~self._fingerprints
        while len(all_ones) > _FANOUT:
            shared_mask, pattern, child_offsets = (
                all_ones | all_zeros,
                all_ones,
                np.arange(0, len(all_ones), _FANOUT),
            )
            all_ones, all_zeros = (
                np.bitwise_and.reduceat(bits, child_offsets)
                for bits in (all_ones, all_zeros)
            )
            parent_mask = np.repeat(all_ones | all_zeros, _FANOUT)[: len(shared_mask)]
            self._levels.append((shared_mask & ~parent_mask, pattern))
        self._levels.append((all_ones | all_zeros, all_ones))

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input indices of each same-bucket pair within `max_distance` exactly once, in bounded batches."""
        queries = np.flatnonzero(self._bucket_ends > np.arange(len(self._order)) + 1)
        roots = np.zeros(len(queries), np.int64)
        return self._descend(
            len(self._levels) - 1, queries, roots, roots + max_distance
        )

    def _descend(
        self, level: int, queries: np.ndarray, parents: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the nodes at `level` and below, tracking each path's remaining Hamming distance budget."""
        masks, patterns = self._levels[level]
        leaves_per_node = _FANOUT**level
        for start in range(0, len(queries), _PATHS_PER_BATCH):
            batch = slice(start, start + _PATHS_PER_BATCH)
            query = queries[batch]
            children = parents[batch, None] * _FANOUT + np.arange(_FANOUT)
            first_node = (query + 1) // leaves_per_node
            last_node = (self._bucket_ends[query] - 1) // leaves_per_node
            path, child = np.nonzero(
                (first_node[:, None] <= children) & (children <= last_node[:, None])
            )
            query, node = query[path], children[path, child]
            remaining = budgets[batch][path] - np.bitwise_count(
                (self._fingerprints[query] ^ patterns[node]) & masks[node]
            )
            within_budget = remaining >= 0
            if level:
                yield from self._descend(
                    level - 1,
                    query[within_budget],
                    node[within_budget],
                    remaining[within_budget],
                )
            else:
                yield self._order[query[within_budget]], self._order[
                    node[within_budget]
                ]
