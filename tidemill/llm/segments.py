"""Fit segment boundaries to groups of similar lines so that every segment is selective.

Any split into ``max_edits + 1`` segments satisfies the pigeonhole principle, even for lines that end
before a segment does. The boundaries affect the number of candidate pairs, but never which pairs match.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from functools import cache
from math import comb

# Re-segmenting multiplies a bucket's entries, so it must reduce candidate pairs by more than this factor.
MIN_GAIN = 2


def allowed_shifts(segment_index: int, max_edits: int) -> list[int]:
    """Return the nonzero shifts an unedited segment can have in a similar line of equal or greater length.

    At least one unedited segment has at most one edit per preceding segment and one per following segment.
    """
    return [
        shift
        for shift in range(
            -min(segment_index, max_edits - segment_index), segment_index + 1
        )
        if shift
    ]


def probes(line: str, starts: Sequence[int]) -> list[tuple[int, str]]:
    """Return (segment index, substring) probes: the line's own segments, then their shifted variants."""
    spans = list(enumerate(zip(starts, [*starts[1:], len(line)])))
    segments = [(index, line[start:end]) for index, (start, end) in spans]
    shifted = [
        (index, line[start + shift : end + shift])
        for index, (start, end) in spans
        for shift in allowed_shifts(index, len(starts) - 1)
    ]
    return list(dict.fromkeys(segments + shifted))


def _pairs(sizes: Counter) -> int:
    return sum(comb(size, 2) for size in sizes.values())


def _count_candidate_pairs(lines: Collection[str], starts: Sequence[int]) -> int:
    """Count the pairs that share a bucket, excluding those where both lines only probe it."""
    sizes, indexed_sizes = Counter(), Counter()
    for line in lines:
        sizes.update(line_probes := probes(line, starts))
        indexed_sizes.update(line_probes[: len(starts)])
    return _pairs(sizes) - _pairs(sizes - indexed_sizes)


def fit_segment_starts(lines: Collection[str], max_edits: int) -> Sequence[int] | None:
    """Choose segment start offsets that reduce candidate pairs among distinct lines, or None if the gain is too small.

    Tries decreasing pair limits, making each segment just long enough that its collisions stay within the limit.
    """
    if len(lines) < 2:
        return None
    total_pairs = comb(len(lines), 2)
    ends = range(max(map(len, lines)))

    @cache
    def count_collisions(start: int, end: int) -> int:
        return _pairs(Counter(line[start:end] for line in lines))

    def find_starts(max_pairs: int) -> tuple[int, ...]:
        starts = [0]
        for _ in range(max_edits):
            starts.append(
                bisect_left(
                    ends,
                    True,
                    starts[-1] + 1,
                    key=lambda end: count_collisions(starts[-1], end) <= max_pairs,
                )
            )
        return tuple(starts)

    candidates = {
        find_starts(total_pairs >> halvings)
        for halvings in range(1, total_pairs.bit_length() + 1)
    }
    remaining_pairs, best_starts = min(
        (_count_candidate_pairs(lines, starts), starts) for starts in candidates
    )
    return best_starts if MIN_GAIN * remaining_pairs < total_pairs else None
