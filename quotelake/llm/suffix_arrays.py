"""Bounded-depth suffix arrays and the longest previous factor (LPF) arrays derived from them (Crochemore and Ilie)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotelake.llm.words import sliding_uint64


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts``, and the length of each suffix's longest common prefix (LCP)
    with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)
    # Presorting by the first eight bytes as integers is fast, and gives the merge sort nearly sorted input.
    order = np.argsort(sliding_uint64(data.tobytes())[starts].byteswap())
    order = order[
        np.argsort(prefixes[starts[order]].view(f"V{depth}").ravel(), kind="stable")
    ]
    sorted_prefixes = prefixes[starts[order]]
    differs = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    return order, np.concatenate(
        [
            [0],
            np.where(
                differs[np.arange(len(first_diff)), first_diff], first_diff, depth
            ),
        ]
    )


def _lcp_with_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each rank's LCP with the nearest lower rank that has a smaller suffix index, by pointer jumping."""
    lcp = lcp.copy()
    nearest = np.arange(len(suffix_array)) - 1
    active = np.flatnonzero(lcp)
    while len(
        active := active[
            (lcp[active] > 0) & (suffix_array[nearest[active]] > suffix_array[active])
        ]
    ):
        skipped = nearest[active]
        lcp[active], nearest[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            nearest[skipped],
        )
    return lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each suffix from :func:`sort_suffixes`, return its maximum LCP with any suffix of a smaller index.

    The best match is the previous or next smaller index in the suffix array. Matches shorter than ``min_length``
    bytes count as 0 and are not traversed.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.roll(lcp[::-1], 1))[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def longest_next_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Like :func:`longest_previous_factors`, but match against suffixes with a greater index."""
    return longest_previous_factors(
        len(suffix_array) - 1 - suffix_array, lcp, min_length
    )[::-1]
