"""Gradient-boosted trees for binary classification, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stepwell.llm.kernels.arrays import sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored in four parallel node arrays to vectorize traversal over rows and trees.

    A row moves to node ``child``, or to ``child + 1`` if its ``feature`` exceeds ``threshold``. A
    leaf is its own child and has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix by summing its leaf values."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(rows, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return self.value[nodes].sum(axis=1)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    monotone_constraints: Sequence[int],
    *,
    trees: int,
    depth: int,
    rate: float,
) -> Forest:
    """Fit histogram-based boosted trees on the logistic loss, with Newton steps as leaf values.

    The prediction is non-decreasing in features with a monotone constraint of 1 and non-increasing
    in those with -1. Splits on such features must respect the constraint, and they bound the leaf
    values of both subtrees.
    """
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    cuts = (
        np.quantile(rows, quantiles, axis=0)
        if len(rows)
        else np.zeros((_NUM_BINS - 1, rows.shape[1]))
    )
    cuts = np.column_stack(
        [_move_cuts_to_midpoints(*feature) for feature in zip(cuts.T, rows.T)]
    )
    bins = np.column_stack(
        [np.searchsorted(*feature) for feature in zip(cuts.T, rows.T)]
    )
    prior = np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))
    nodes = [(0, np.inf, 0, prior)]
    roots = [0]
    log_odds = np.full(len(rows), prior)

    for _ in range(trees):
        probs = sigmoid(log_odds)
        grad_hess = np.stack(
            (weights * (labels - probs), weights * probs * (1 - probs))
        )
        roots.append(len(nodes))
        nodes.append(None)
        pending = [(roots[-1], np.arange(len(rows)), (-np.inf, np.inf), depth)]
        while pending:
            node, indices, bounds, remaining_depth = pending.pop()
            split = remaining_depth and _find_best_split(
                bins[indices], grad_hess[:, indices], monotone_constraints, bounds
            )
            if not split:
                value = rate * _newton_step(grad_hess[:, indices].sum(axis=1), bounds)
                nodes[node] = (0, np.inf, node, value)
                log_odds[indices] += value
                continue
            feature, split_bin, split_bounds = split
            nodes[node] = (feature, cuts[split_bin, feature], len(nodes), 0.0)
            goes_left = bins[indices, feature] <= split_bin
            for child_indices, child_bounds in zip(
                (indices[goes_left], indices[~goes_left]), split_bounds
            ):
                pending.append(
                    (len(nodes), child_indices, child_bounds, remaining_depth - 1)
                )
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), depth)


def _move_cuts_to_midpoints(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Move each cut point to the midpoint of the observed values on either side of it."""
    distinct = np.unique(values)
    if not len(distinct):
        return cuts
    upper = np.searchsorted(distinct, cuts, "right")
    return (
        distinct[np.maximum(upper - 1, 0)]
        + distinct[np.minimum(upper, len(distinct) - 1)]
    ) / 2


def _newton_step(sums: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
    return np.clip(sums[0] / (sums[1] + _L2_PENALTY), *bounds)


def _loss_reduction(sums: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step * (sums[0] - step * (sums[1] + _L2_PENALTY) / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    monotone_constraints: Sequence[int],
    bounds: tuple[float, float],
) -> tuple[int, int, tuple] | None:
    """Return the feature, last left bin and child bounds of the best valid split, or ``None``."""
    num_features = bins.shape[1]
    flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
    hist_weights = (*np.repeat(grad_hess, num_features, axis=1), None)
    histogram = np.stack(
        [
            np.bincount(flat_bins, weights, num_features * _NUM_BINS)
            for weights in hist_weights
        ]
    )
    cumulative = histogram.reshape(3, num_features, _NUM_BINS).cumsum(axis=2)
    total = cumulative[:, :, -1:]
    left = cumulative[:, :, :-1]
    right = total - left
    left_value = _newton_step(left, bounds)
    right_value = _newton_step(right, bounds)
    gain = (
        _loss_reduction(left, left_value)
        + _loss_reduction(right, right_value)
        - _loss_reduction(total, _newton_step(total, bounds))
    )
    gain[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
    gain[np.array(monotone_constraints)[:, None] * (right_value - left_value) < 0] = 0
    best = feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best] < 1e-6:
        return None
    if not monotone_constraints[feature]:
        return feature, split_bin, (bounds, bounds)
    midpoint = (left_value[best] + right_value[best]) / 2
    return (
        feature,
        split_bin,
        ((bounds[0], midpoint), (midpoint, bounds[1]))[
            :: monotone_constraints[feature]
        ],
    )
