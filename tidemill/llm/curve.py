"""Map documents onto a Hilbert curve, so that documents with nearby keys have similar tokens."""

import numpy as np

from tidemill.functions.matrices import hashed_uniforms, sigmoid

FEATURE_BITS = 10
DIMENSIONS = 4
AXIS_BITS = 15

_DIRECTION_RANGE = 1000
# With its input scaled by this factor, the logistic function approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previously decoded bit.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def project_to_grid_cells(
    token_ids: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Project each document's hashed, log-scaled token counts to a cell of the curve's grid.

    Counts and projection directions are integers, so the result does not depend on the rest of the batch.
    """
    num_docs = len(offsets) - 1
    num_features = 1 << FEATURE_BITS
    feature_ids = token_ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> (
        32 - FEATURE_BITS
    )
    counts = np.bincount(
        np.repeat(np.arange(num_docs) * num_features, np.diff(offsets)) + feature_ids,
        minlength=num_docs * num_features,
    )
    vectors = (
        np.frexp(counts.astype(np.float32))[1]
        .reshape(num_docs, num_features)
        .astype(np.float64)
    )
    # Mean-centring removes the component that only reflects document length.
    vectors = vectors * num_features - vectors.sum(axis=1, keepdims=True)
    directions = np.rint(
        _DIRECTION_RANGE * hashed_uniforms(np.arange(num_features), DIMENSIONS, seed)
    )
    stddev = (
        np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        * _DIRECTION_RANGE
        / np.sqrt(3)
    )
    unit_coords = sigmoid(_NORMAL_SLOPE * (vectors @ directions) / stddev)
    return (unit_coords * ((1 << AXIS_BITS) - 1)).astype(np.int64)


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and the document offsets."""
    return hilbert_keys(project_to_grid_cells(token_ids, offsets, seed), AXIS_BITS)
