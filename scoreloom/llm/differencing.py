"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

Window = tuple[int, tuple[int, ...]]


class _PartialPartition(NamedTuple):
    """A partition of a subset of the items. Only non-empty windows (load, items) are stored, in a min-heap."""

    negative_spread: int
    tie_break: int
    heaviest: int
    windows: list[Window]


def pack_windows(
    sizes: Sequence[int], capacity: int, max_windows: int
) -> list[tuple[int, ...]] | None:
    """Pack item indices into balanced windows, adding windows until none exceeds `capacity`.

    Returns None if no packing is found within `max_windows` windows.
    """
    n_windows = math.ceil(sum(sizes) / capacity)
    while True:
        windows = balanced_partition(sizes, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        if n_windows >= max_windows:
            return None
        n_windows = min(max_windows, n_windows + math.ceil(overflow / capacity))


def balanced_partition(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Start with one partition per item, then merge the two with the largest spread until one remains."""
    partials = [
        _PartialPartition(-size, index, size, [(size, (index,))])
        for index, size in enumerate(sizes)
    ]
    heapify(partials)
    while len(partials) > 1:
        heappush(partials, _merge(heappop(partials), heappop(partials), n_windows))
    return partials[0].windows if partials else []


def _merge(
    first: _PartialPartition, second: _PartialPartition, n_windows: int
) -> _PartialPartition:
    """Merge two partitions, pairing their windows in opposite load order to reduce the spread.

    The most loaded windows on each side pair with empty ones, so only the least loaded need updating.
    """
    smaller, larger = sorted([first.windows, second.windows], key=len)
    n_pairs = len(smaller) + len(larger) - n_windows
    ascending = [heappop(larger) for _ in range(n_pairs)]
    descending = reversed([heappop(smaller) for _ in range(n_pairs)])
    paired = [
        (load_a + load_b, items_a + items_b)
        for (load_a, items_a), (load_b, items_b) in zip(
            ascending, descending, strict=True
        )
    ]
    for window in smaller + paired:
        heappush(larger, window)
    max_load = max(first.heaviest, second.heaviest, *(load for load, _ in paired))
    min_load = larger[0][0] if len(larger) == n_windows else 0
    return _PartialPartition(min_load - max_load, first.tie_break, max_load, larger)
