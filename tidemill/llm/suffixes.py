"""Suffix sorting and longest previous factors (LPF) for the text within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes; each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) length of each sorted suffix with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller text position.

    The search is vectorized over all suffixes and uses pointer jumping to skip entries already ruled out.
    """
    candidates = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[candidates[active]] >= positions[active]]):
        skipped = candidates[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also occurs earlier, or 0 if below ``min_length``.

    Among suffixes with a smaller position, the longest match is the previous or next one in suffix
    order (Crochemore and Ilie, 2008). ``lcp`` is the LCP array returned by :func:`sort_suffixes`.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)
