"""NumPy helpers for processing Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# Prevents ``exp`` from overflowing in single precision.
_MAX_EXPONENT = 60


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn, dim: int = -1) -> np.ndarray:
    """Convert equal-length, non-null vectors to matrix rows. ``dim`` is required if the column is empty."""
    return to_numpy(to_contiguous_array(vectors).flatten()).reshape(len(vectors), dim)


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column, with nulls where ``missing`` is true."""
    num_rows, dim = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * dim, pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine consecutive batches until ``size_fn`` totals ``target_size``; never yield a zero-size table."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)


def hashed_uniforms(ids: np.ndarray, dim: int, seed: int) -> np.ndarray:
    """Generate a row of uniform values in [-1, 1] per id, determined only by id and seed (SplitMix64)."""
    state = (ids[:, None] * dim + np.arange(1, dim + 1) + (seed << 40)).astype(
        np.uint64
    )
    state *= np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)) / 2.0**63 - 1


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by(group_ids: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    """Return a matrix of ``num_groups`` rows, where row i is the sum of the ``rows`` with group id i."""
    dim = rows.shape[1]
    flat_indices = (group_ids.astype(np.int64)[:, None] * dim + np.arange(dim)).ravel()
    return np.bincount(flat_indices, rows.ravel(), num_groups * dim).reshape(
        num_groups, dim
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, _MAX_EXPONENT)))
