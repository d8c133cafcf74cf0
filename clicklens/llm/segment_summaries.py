"""Bounds on the inner product of two integer vectors, from per-segment means and standard deviations.

For a segment of width w, the inner product is w times the product of the means, plus the inner product of the
mean-centred residuals. The latter's absolute value is at most w times the product of the standard deviations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clicklens.llm.batches import to_list_array, to_padded_matrix

# Summaries are stored as float32. This fraction of the product of the two norms covers their total rounding error.
_ROUNDING_TOLERANCE = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52
# At or above this fraction of all pairs, one matrix multiplication is faster than per-pair inner products.
_DENSE_THRESHOLD = 1 / 64


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def summarise(vectors: np.ndarray, widths: Sequence[int]) -> dict[str, pa.ListArray]:
    """Compute the ``means_<width>`` and ``deviations_<width>`` columns, zero-padding the last segment."""
    columns = {}
    for width in widths:
        padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % width)])
        segments = padded.reshape(len(padded), padded.shape[1] // width, width)
        columns[f"means_{width}"] = matrix_to_list_array(
            segments.mean(axis=2).astype(np.float32)
        )
        columns[f"deviations_{width}"] = matrix_to_list_array(
            segments.std(axis=2).astype(np.float32)
        )
    return columns


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[i]`` and ``right[j]`` for each pair in ``zip(left_idx, right_idx)``."""
    common_dims = min(left.shape[1], right.shape[1])
    left = left[:, :common_dims]
    right = right[:, :common_dims]
    if len(left_idx) >= _DENSE_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum("ij,ij->i", left[left_idx], right[right_idx])


@dataclass(frozen=True)
class Summaries:
    """A matrix of vectors with their weighted segment means and deviations, ordered from coarsest level to finest."""

    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, widths: Sequence[int]) -> "Summaries":
        levels = []
        for width in widths:
            means, deviations = (
                to_padded_matrix(batch[f"{name}_{width}"]) * width**0.5
                for name in ("means", "deviations")
            )
            rounding_margin = np.sqrt(
                _ROUNDING_TOLERANCE * (means**2 + deviations**2).sum(axis=1)
            )
            levels.append((means, np.column_stack([rounding_margin, deviations])))
        return cls(to_padded_matrix(batch["vector"]), levels)

    def scores_within(
        self,
        other: "Summaries",
        pair_mask: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left indices, right indices and exact scores for the pairs whose bounds overlap ``[low, high]``.

        ``pair_mask`` is a Boolean matrix of candidate pairs; ``low`` and ``high`` hold one value per row of ``self``.
        Each level checks only the pairs that the coarser levels did not prune.
        """
        left_idx, right_idx = np.nonzero(pair_mask)
        for (means, deviations), (other_means, other_deviations) in zip(
            self.levels, other.levels, strict=True
        ):
            centre = _pair_inner_products(means, other_means, left_idx, right_idx)
            radius = _pair_inner_products(
                deviations, other_deviations, left_idx, right_idx
            )
            is_candidate = (centre + radius >= low[left_idx]) & (
                centre - radius <= high[left_idx]
            )
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
        matrices = self.vectors, other.vectors
        if (
            np.prod(
                [np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices]
            )
            > _EXACT_DOUBLE_LIMIT
        ):
            matrices = [matrix.astype(np.int64) for matrix in matrices]
        return (
            left_idx,
            right_idx,
            _pair_inner_products(*matrices, left_idx, right_idx).astype(np.int64),
        )
