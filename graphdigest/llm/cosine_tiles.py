"""NumPy routines for embedding deduplication: PCA projection and cosine similarity search within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from graphdigest.llm.batches import slice_by_bytes

# Dot products are accumulated in steps over at most this many principal axes. After each step, pairs that cannot
# reach the threshold are pruned.
MAX_AXES = 128
AXES_PER_STEP = 16

# Slack added to every bound so that rounding error never prunes a pair at the threshold.
TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's unit vectors, each augmented with a 1, and yield the lower triangle."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        for vectors in slice_by_bytes(batch["vector"]):
            augmented = np.column_stack(
                [_normalize_rows(as_matrix(vectors)), np.ones(len(vectors))]
            )
            moments += augmented.T @ augmented
    rows, columns = np.nonzero(np.tril(moments))
    yield pa.record_batch(
        {"row": rows, "column": columns, "moment": moments[rows, columns]}
    )


def _pair_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the dot products of the given index pairs, using whichever method needs less memory."""
    if len(rows) * left.shape[1] > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


@dataclass(frozen=True)
class PrincipalAxes:
    """An orthonormal basis with columns in descending variance order. Vectors of other dimensions are not projected."""

    basis: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> PrincipalAxes:
        """Compute the axes by eigendecomposition of the covariance derived from the summed ``second_moments``."""
        sums, count = moments[-1, :-1], moments[-1, -1]
        _, eigenvectors = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(sums, sums) / count, UPLO="L"
        )
        return cls(np.ascontiguousarray(eigenvectors[:, ::-1][:, :MAX_AXES]))

    def _coordinates(self, matrix: np.ndarray) -> np.ndarray:
        unit_vectors = _normalize_rows(matrix)
        return (
            unit_vectors @ self.basis
            if matrix.shape[1] == len(self.basis)
            else unit_vectors[:, :MAX_AXES]
        )

    def leading(self, num_axes: int, vectors: pa.Array) -> pa.Array:
        """Return the first ``num_axes`` coordinates of each normalised vector, padded with zeros."""
        projected = np.zeros((len(vectors), num_axes))
        widths = vectors.value_lengths().to_numpy()
        for width in np.unique(widths):
            coordinates = self._coordinates(as_matrix(vectors.filter(widths == width)))[
                :, :num_axes
            ]
            projected[widths == width, : coordinates.shape[1]] = coordinates
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_axes, projected.ravel()
        )

    def hopeful_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``left`` and ``right`` row indices of candidate pairs that may reach the cosine threshold.

        Pairs are pruned by partial dot product: the remaining axes add at most the product of the two suffix norms.
        """
        left_coords = self._coordinates(left)
        right_coords = self._coordinates(right)
        left_suffix_norms, right_suffix_norms = (
            np.sqrt(np.maximum(1 - np.cumsum(coords**2, axis=1), 0))
            for coords in (left_coords, right_coords)
        )
        stop = min(AXES_PER_STEP, left_coords.shape[1])
        partial_dots = left_coords[:, :stop] @ right_coords[:, :stop].T
        rows, columns = np.nonzero(
            partial_dots
            + np.outer(left_suffix_norms[:, stop - 1], right_suffix_norms[:, stop - 1])
            >= threshold - TOLERANCE
        )
        partial_dots = partial_dots[rows, columns]
        while len(rows) and stop < left_coords.shape[1]:
            start = stop
            stop = min(stop + AXES_PER_STEP, left_coords.shape[1])
            partial_dots += _pair_dot_products(
                left_coords[:, start:stop], right_coords[:, start:stop], rows, columns
            )
            is_candidate = (
                partial_dots
                + left_suffix_norms[rows, stop - 1]
                * right_suffix_norms[columns, stop - 1]
                >= threshold - TOLERANCE
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            partial_dots = partial_dots[is_candidate]
        return rows, columns

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose cosine similarity on the original vectors meets the threshold."""
        rows, columns = self.hopeful_pairs(left, right, threshold)
        norms = np.sqrt((left**2).sum(axis=1)[rows] * (right**2).sum(axis=1)[columns])
        is_similar = _pair_dot_products(left, right, rows, columns) / norms >= threshold
        return rows[is_similar], columns[is_similar]
