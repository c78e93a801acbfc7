"""Bounded edit distance checks on code point sequences, for use on executors."""

import numpy as np

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def bigram_sketches(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit sketch of each non-empty text, in which every character bigram toggles one bit."""
    bit_indices = (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:]) * np.uint32(
        0x85EBCA6B
    ) >> 26
    prefix_xor = np.zeros(len(codes), np.uint64)
    np.left_shift(np.uint64(1), bit_indices, out=prefix_xor[1:])
    np.bitwise_xor.accumulate(prefix_xor, out=prefix_xor)
    return prefix_xor[offsets[1:] - 1] ^ prefix_xor[offsets[:-1]]


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    mismatches = np.flatnonzero(shorter != longer[: len(shorter)])
    return mismatches[0] if len(mismatches) else len(shorter)


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Uses a banded bit-parallel algorithm (Hyyrö, 2003), since only the ``2 * max_edits + 1`` central diagonals
    matter. Each column of the band is encoded as delta bit vectors, and the band shifts down one row per column.
    """
    shorter, longer = sorted((first, second), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    prefix_len = _common_prefix_length(shorter, longer)
    suffix_len = _common_prefix_length(
        shorter[prefix_len:][::-1], longer[prefix_len:][::-1]
    )
    columns = shorter[prefix_len : len(shorter) - suffix_len].tolist()
    rows = longer[prefix_len : len(longer) - suffix_len].tolist()

    # In column j, bit b represents row j + b - max_edits. Virtual rows above the matrix decrease towards its origin.
    band_mask = (1 << 2 * max_edits + 1) - 1
    bottom_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + length_diff
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = length_diff
    # Maps each character to the column where it last entered the band and its match mask at that column.
    char_masks: dict[int, tuple[int, int]] = {}

    def get_match_mask(character: int, column: int) -> int:
        last_column, mask = char_masks.get(character, (column, 0))
        return mask >> column - last_column

    for column in range(-max_edits, len(columns)):
        if column + max_edits < len(rows):
            next_char = rows[column + max_edits]
            char_masks[next_char] = (
                column,
                get_match_mask(next_char, column) | bottom_bit,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(columns[column], column)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
