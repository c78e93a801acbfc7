"""Distributed sparse matrices and their truncated singular value decomposition (SVD)."""

from collections.abc import Callable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.matrices import (
    to_contiguous_array,
    hashed_uniforms,
    coalesce_batches,
    to_numpy,
    to_vectors,
)
from tidemill.operators.weights import Block, Weights, make_blocks
from tidemill.plans.lineage import IterationMaterializer

# With this few ids, every block can afford to reference all of them, so repartitioning the cells is skipped.
SMALL_ID_COUNT = 4096

CELLS_PER_BLOCK = 1_000_000
OVERSAMPLING_DIMENSIONS = 12
RESIDUAL_TOLERANCE = 0.01
MAX_PRODUCTS = 60
PRODUCTS_PER_STATE = 10

# Norms are derived from inner products, so they are only accurate to about the square root of machine epsilon.
RANK_TOLERANCE = 1e-6


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    count: int,
) -> np.ndarray:
    """Multiply a sparse matrix with ``count`` rows, in coordinate (COO) format, by a dense matrix."""
    rows = rows.astype(np.intp)
    columns = columns.astype(np.intp)
    result = np.empty((dense.shape[1], count))
    buffer = np.empty(len(values))
    for index, vector in enumerate(dense.T):
        # Reuse one buffer for all vectors, since allocation would cost more than the arithmetic.
        vector.take(columns, out=buffer, mode="clip")
        buffer *= values
        result[index] = np.bincount(rows, buffer, count)
    return result.T


def partition_by_high_id(cells: DataFrame) -> DataFrame:
    """Partition and sort cells by ``high`` id. If frequent ids are low, each rare id then appears in few blocks."""
    return cells.repartition("high").sortWithinPartitions("high", "low")


class SymmetricMatrix:
    """A sparse symmetric matrix defined by its upper-triangular cells (``low``, ``high``, ``value``)."""

    def __init__(self, cells: DataFrame, size: int):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for chunk in coalesce_batches(batches, CELLS_PER_BLOCK):
                ids, local_indices = np.unique(
                    [to_numpy(chunk["low"]), to_numpy(chunk["high"])],
                    return_inverse=True,
                )
                yield Block(
                    ids,
                    {
                        "cells": local_indices.astype(np.int32),
                        "values": to_numpy(chunk["value"]),
                    },
                )

        cells = cells.select("low", "high", "value")
        self.size = size
        self.blocks = make_blocks(
            partition_by_high_id(cells) if size > SMALL_ID_COUNT else cells,
            build_blocks,
        )

    def times(self, dense: Weights) -> Weights:
        def multiply(block: Block, rows: np.ndarray) -> np.ndarray:
            cells = block.arrays["cells"]
            values = block.arrays["values"]
            mirrored_values = np.tile(
                np.where(cells[0] == cells[1], values / 2, values), 2
            )
            return _sparse_dense_matmul(
                cells.ravel(), cells[::-1].ravel(), mirrored_values, rows, len(rows)
            )

        return dense.sweep(self.blocks, multiply, dense.width)

    def decompose(self, rank: int) -> tuple[np.ndarray, DataFrame]:
        """Return the top singular values and, for each ``id``, its ``row`` of the singular vectors scaled by them."""
        values, vectors = leading_eigenvectors(
            self.blocks.spark, self.times, self.size, rank
        )
        return (
            np.abs(values),
            vectors.map(lambda rows: rows * np.abs(values)).to_frame(),
        )


class TallMatrix:
    """A sparse matrix with any number of rows, each an ``id`` with non-empty ``columns`` and ``values`` arrays."""

    def __init__(self, rows: DataFrame, width: int):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for chunk in coalesce_batches(
                batches, CELLS_PER_BLOCK, lambda batch: len(batch["columns"].flatten())
            ):
                columns = to_contiguous_array(chunk["columns"])
                ids, local_indices = np.unique(
                    to_numpy(columns.flatten()), return_inverse=True
                )
                cells = np.array(
                    [to_numpy(pc.list_parent_indices(columns)), local_indices], np.int32
                )
                values = to_numpy(pc.list_flatten(chunk["values"]))
                yield Block(
                    ids,
                    {
                        "row_ids": to_numpy(chunk["id"]),
                        "cells": cells,
                        "values": values,
                    },
                )

        self.width = width
        self.blocks = make_blocks(rows.select("id", "columns", "values"), build_blocks)

    def decompose(self, rank: int) -> tuple[np.ndarray, DataFrame, DataFrame]:
        """Return the top singular values, the left singular vectors scaled by them, and the right singular vectors.

        The iteration uses only the right vectors, so data with an entry per matrix row is never shuffled.
        """

        def project(block: Block, right: np.ndarray) -> np.ndarray:
            return _sparse_dense_matmul(
                *block.arrays["cells"],
                block.arrays["values"],
                right,
                len(block.arrays["row_ids"]),
            )

        def multiply_block_gram(block: Block, right: np.ndarray) -> np.ndarray:
            return _sparse_dense_matmul(
                *block.arrays["cells"][::-1],
                block.arrays["values"],
                project(block, right),
                len(right),
            )

        def compute_left_vectors(block: Block, right: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "id": block.arrays["row_ids"],
                    "row": to_vectors(project(block, right)),
                }
            )

        def multiply_gram(dense: Weights) -> Weights:
            return dense.sweep(self.blocks, multiply_block_gram, dense.width)

        eigenvalues, right = leading_eigenvectors(
            self.blocks.spark, multiply_gram, self.width, rank
        )
        left = right.apply(
            self.blocks, compute_left_vectors, "id bigint, row array<double>"
        )
        return np.sqrt(np.abs(eigenvalues)), left, right.to_frame()


def _orthonormalizing_transform(gram: np.ndarray) -> np.ndarray:
    """Return the linear transform that orthonormalizes columns of at most unit norm, given their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    independent = eigenvalues > RANK_TOLERANCE
    return eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])


def _extend_krylov_basis(
    state: Weights,
    kept: np.ndarray,
    new_coeffs: np.ndarray,
    multiply: Callable[[Weights], Weights],
) -> Weights:
    """Build the next state from linear combinations of the current columns, given by ``kept`` and ``new_coeffs``.

    A state is ``[V, A @ V]``: basis vectors followed by their products with the matrix. ``kept`` combines only ``V``.
    """
    transform = np.hstack([kept, new_coeffs, np.roll(kept, len(kept) // 2, axis=0)])
    products = multiply(state.map(lambda rows: rows @ new_coeffs))
    return state.map(
        lambda rows, product_rows: np.hstack([rows @ transform, product_rows]), products
    )


def leading_eigenvectors(
    spark: SparkSession, multiply: Callable[[Weights], Weights], size: int, count: int
) -> tuple[np.ndarray, Weights]:
    """Return the ``count`` largest-magnitude eigenvalues of a symmetric matrix and their eigenvectors.

    Uses restarted block Krylov iteration: the current Ritz vectors are extended with their residuals
    until all relative residuals are within 1%. The state holds the vectors and their products with the
    matrix, and everything else is derived from its Gram matrix. Each iteration therefore needs one pass over
    the matrix, one sum and one materialized table. That table holds only the new products (a sixth of the state);
    tasks rebuild the rest on read. The full state is materialized every ``PRODUCTS_PER_STATE`` iterations.
    Eigenvalues and eigenvectors beyond the matrix's rank are zero.
    """
    block_size = count + OVERSAMPLING_DIMENSIONS
    state_materializer = IterationMaterializer()
    state = Weights.generate(
        spark,
        size,
        lambda ids: hashed_uniforms(ids, block_size, 0) / np.sqrt(size),
        6 * block_size,
    )
    if size == 0:
        return np.zeros(count), state.map(lambda rows: rows[:, :count])
    ritz_coeffs, new_coeffs = np.zeros((block_size, 0)), np.eye(block_size)
    product_materializers = cycle(
        [IterationMaterializer() for _ in range(PRODUCTS_PER_STATE)]
    )
    for iteration in range(MAX_PRODUCTS):
        if iteration and iteration % PRODUCTS_PER_STATE == 0:
            state = state.stored(state_materializer)
        state = _extend_krylov_basis(
            state,
            ritz_coeffs,
            new_coeffs,
            lambda vectors: multiply(vectors).stored(next(product_materializers)),
        )
        gram = state.total(lambda rows: rows.T @ rows)
        basis_size = state.width // 2
        basis = _orthonormalizing_transform(gram[:basis_size, :basis_size])
        values, rotation = np.linalg.eigh(
            basis.T @ gram[:basis_size, basis_size:] @ basis
        )
        top_indices = np.argsort(-np.abs(values))[: 2 * block_size]
        values, ritz_coeffs = values[top_indices], np.pad(
            basis @ rotation[:, top_indices], [(0, basis_size), (0, 0)]
        )

        residuals = (np.roll(ritz_coeffs, basis_size, axis=0) - ritz_coeffs * values)[
            :, :block_size
        ]
        norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
        noise_floor = RANK_TOLERANCE * abs(values[0])
        if np.all(
            norms[:count] <= RESIDUAL_TOLERANCE * np.abs(values[:count]) + noise_floor
        ):
            selector = (
                np.eye(len(values), count) * (np.abs(values) > noise_floor)[:, None]
            )
            return values @ selector, state.map(
                lambda rows: rows @ (ritz_coeffs @ selector)
            )
        directions = residuals[:, norms > noise_floor] / norms[norms > noise_floor]
        new_coeffs = directions @ _orthonormalizing_transform(
            directions.T @ gram @ directions
        )
    raise ArithmeticError(
        f"the decomposition has not converged after {MAX_PRODUCTS} passes"
    )
