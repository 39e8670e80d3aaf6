"""Sparse feature matrices, and solvers that fit linear models to a bounded sample of rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stepwell.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    value_counts,
)

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with :data:`NUM_FEATURES` columns. A row may have duplicate column indices."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = value_counts(rows << FEATURE_BITS | columns)
        offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) << FEATURE_BITS)
        return cls(
            (flat_indices & NUM_FEATURES - 1).astype(np.int32),
            counts.astype(np.float32),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.columns[positions], self.values[positions], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        return row_sums(
            weights.take(self.columns) * self.values, self.offsets, np.float64
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, each scaled by its weight."""
        weighted_values = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, weighted_values, NUM_FEATURES)


def hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to a feature index."""
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def fit_svm(
    examples: SparseRows, signs: np.ndarray, cost: float, epochs: int = 8
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced classes, and return its weights.

    Uses dual coordinate descent (Hsieh et al., ICML 2008). Rows must not have duplicate columns.
    """
    columns = np.split(examples.columns.astype(np.intp), examples.offsets[1:-1])
    values = np.split(examples.values, examples.offsets[1:-1])
    class_frequencies = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    diag_penalty = (class_frequencies / cost).tolist()
    hessian_diag = (
        row_sums(examples.values**2, examples.offsets, np.float64) + diag_penalty
    ).tolist()
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    labels = signs.tolist()
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(examples)).tolist():
            margin = labels[row] * float(weights[columns[row]] @ values[row])
            step = max(
                (1 - margin - diag_penalty[row] * duals[row]) / hessian_diag[row],
                -duals[row],
            )
            if step:
                duals[row] += step
                weights[columns[row]] += step * labels[row] * values[row]
    return weights


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        if not value - new_value > 1e-8:
            break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        value = new_value
        gradient = new_gradient
    return x
