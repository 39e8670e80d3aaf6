"""Exact pairwise intersection sizes between two bounded blocks of sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stepwell.llm.kernels.arrays import (
    find_sorted_indices,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

_LONG_LIST_BATCH_SIZE = 2048


class PackedSets(NamedTuple):
    """Sets of integers, stored as a flat token array with per-set offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        """The number of sets."""
        return len(self.offsets) - 1


def count_overlaps(left: PackedSets, right: PackedSets) -> np.ndarray:
    """Return the intersection size of every pair of a left set and a right set.

    Each left set probes an inverted index of the right side and counts hits per right set. Posting
    lists that cover much of the block, as with near-duplicates, use a matrix product instead.
    """
    order = np.argsort(right.tokens)
    postings = offsets_to_row_indices(right.offsets)[order]
    list_offsets = run_offsets(right.tokens[order])
    lengths = np.diff(list_offsets)
    list_ids = find_sorted_indices(right.tokens[order[list_offsets[:-1]]], left.tokens)
    left_rows = offsets_to_row_indices(left.offsets)[list_ids >= 0]
    list_ids = list_ids[list_ids >= 0]
    is_long = 32 * lengths[list_ids] >= right.count
    counts = np.zeros((left.count, right.count), np.int32)

    rows = left_rows[~is_long]
    short_lists = list_ids[~is_long]
    row_offsets = run_offsets(rows)
    for start, end in zip(row_offsets, row_offsets[1:]):
        hits = postings[
            concat_ranges(
                list_offsets[short_lists[start:end]], lengths[short_lists[start:end]]
            )
        ]
        counts[rows[start]] = np.bincount(hits, minlength=right.count)

    rows, (long_lists, columns) = left_rows[is_long], np.unique(
        list_ids[is_long], return_inverse=True
    )
    for start in range(0, len(long_lists), _LONG_LIST_BATCH_SIZE):
        batch = long_lists[start : start + _LONG_LIST_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch))
        left_matrix = np.zeros((left.count, len(batch)), np.float32)
        left_matrix[rows[in_batch], columns[in_batch] - start] = 1
        right_matrix = np.zeros((len(batch), right.count), np.float32)
        right_rows = postings[concat_ranges(list_offsets[batch], lengths[batch])]
        right_matrix[np.repeat(np.arange(len(batch)), lengths[batch]), right_rows] = 1
        counts += (left_matrix @ right_matrix).astype(np.int32)
    return counts


def min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id in the connected component of each node of a bipartite graph."""
    left_roots = left_ids.copy()
    right_roots = right_ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros(len(left_ids), bool)
        columns = np.zeros(len(right_ids), bool)
        frontier = np.arange(len(left_ids)) == unvisited.argmax()
        while frontier.any():
            rows |= frontier
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            columns |= new_columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
        root = min(left_ids[rows].min(), right_ids[columns].min())
        left_roots[rows] = right_roots[columns] = root
        unvisited &= ~rows
    return left_roots, right_roots
