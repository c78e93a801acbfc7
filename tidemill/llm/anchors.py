"""Group sliding text windows by minimizer, so that identical windows always share a group.

A window is a string of ``width`` bytes, and its anchor is the minimum hash among its substrings of
about half that width (a minimizer). Adjacent windows usually share an anchor, so they can be
shuffled as a single run of text instead of individually.
"""

from typing import NamedTuple

import numpy as np

from tidemill.llm.arrays import sliding_uint64, concat_ranges, mix64

MAX_RUN_LENGTH = 64

# Number of windows hashed at a time, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, each with its start offset, window count and text index."""

    start: np.ndarray
    windows: np.ndarray
    owner: np.ndarray
    anchor: np.ndarray

    def pick(self, selection: np.ndarray) -> "Runs":
        return Runs(*(column[selection] for column in self))

    def cut(self, max_windows: int) -> "Runs":
        """Split the runs so that each has at most ``max_windows`` windows."""
        num_splits = -(-self.windows // max_windows)
        repeated = Runs(*(np.repeat(column, num_splits) for column in self))
        offsets = concat_ranges(0, num_splits) * max_windows
        return repeated._replace(
            start=repeated.start + offsets,
            windows=np.minimum(repeated.windows - offsets, max_windows),
        )


def _window_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum substring hash of each window."""
    ngram_size = max(1, width // 2 - 1)
    num_ngrams = len(data) - ngram_size + 1
    chunks = sliding_uint64(data) & np.uint64((1 << 8 * min(ngram_size, 8)) - 1)
    hashes = np.full(num_ngrams, _HASH_MULTIPLIER)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes ^= chunks[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    num_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while step := min(num_covered, ngrams_per_window - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, num_anchors: int
) -> Runs:
    """Return ordered runs of all windows that do not cross a text boundary, with anchors below ``num_anchors``."""
    num_windows = max(len(data) - width + 1, 0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[np.maximum(offsets[1:] - width + 1, offsets[:-1])] = (
        is_start[::_CHUNK_SIZE]
    ) = True
    run_hashes = [np.empty(0, np.uint64)]
    for chunk_offset in range(0, num_windows, _CHUNK_SIZE):
        min_hashes = _window_min_hashes(
            data[chunk_offset : chunk_offset + _CHUNK_SIZE + width - 1], width
        )
        chunk_mask = is_start[chunk_offset : chunk_offset + len(min_hashes)]
        chunk_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
        run_hashes.append(min_hashes[np.flatnonzero(chunk_mask)])
    starts = np.flatnonzero(is_start[:num_windows])
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    anchors = (mix64(np.concatenate(run_hashes)) % np.uint64(num_anchors)).astype(
        np.int64
    )
    runs = Runs(starts, np.diff(starts, append=num_windows), text_indices, anchors)
    return runs.pick(starts + width <= offsets[text_indices + 1]).cut(MAX_RUN_LENGTH)
