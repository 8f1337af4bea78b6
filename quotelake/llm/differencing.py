"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

import numpy as np


def partition_by_differencing(sizes: Sequence[int], window_count: int) -> np.ndarray:
    """Assign each positive size a zero-based window index so that window totals are nearly equal.

    With fewer sizes than windows, the last windows are unused.

    Each size starts as its own partial partition. The two partitions with the widest gap between their largest and
    smallest totals are merged, pairing the largest window of one with the smallest of the other, until one remains.

    A partition is a heap of its non-empty windows, stored as (total, root item) pairs. The smaller partition is
    merged into the larger, so the cost of a merge scales with the smaller partition, not the window count.
    """
    parents = list(range(len(sizes)))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_total, windows = heapq.heappop(partitions)
        _, _, other_max_total, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort()
        # The largest windows on each side pair with empty ones, so only the rest need merging.
        to_merge = [
            heapq.heappop(windows)
            for _ in range(len(windows) + len(other_windows) - window_count)
        ]
        for total, root in other_windows:
            if to_merge:
                child_total, child = to_merge.pop()
                total, parents[child] = total + child_total, root
            max_total = max(max_total, other_max_total, total)
            heapq.heappush(windows, (total, root))
        min_total = windows[0][0] if len(windows) == window_count else 0
        heapq.heappush(
            partitions, (min_total - max_total, tiebreaker, max_total, windows)
        )

    roots = np.array(parents, np.int64)
    while not np.array_equal(roots[roots], roots):
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]
