"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays for a text shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long.

    Returns:
        Indices into ``starts`` in suffix order (ties in text order), and the LCP array: the length
        of the prefix that each suffix shares with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(text, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and index of each suffix's longest earlier match, in text order.

    The best match is the nearest earlier suffix in suffix order, i.e. the previous or next smaller
    position (Crochemore and Ilie, 2008). The index is -1 if the match length is 0.
    """
    prev_smaller, prev_lcp = _previous_smaller_values(order, lcp)
    next_smaller, next_lcp = _previous_smaller_values(
        order[::-1], np.concatenate([[0], lcp[:0:-1]])
    )
    next_smaller = next_smaller[::-1]
    next_lcp = next_lcp[::-1]
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, np.where(lengths > 0, sources, -1)


def _previous_smaller_values(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's previous smaller value and the minimum ``lcp`` between the two.

    Uses vectorized pointer jumping. An entry stops early once its common prefix length reaches
    zero.
    """
    pointers = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        is_larger = positions[pointers[active]] > positions[active]
        active = active[is_larger & (min_lcp[active] > 0)]
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return positions[pointers], min_lcp
