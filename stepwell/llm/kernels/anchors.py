"""Anchors (minimizers), which co-locate identical windows without shuffling every window.

A window's anchor is the minimum hash of the shorter n-grams it contains (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Identical windows have the same
anchor, and adjacent windows usually do too, so a run of them can be shuffled as a single row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stepwell.llm.kernels.arrays import mix64, run_offsets, value_counts


class AnchorRuns(NamedTuple):
    """Runs of ``count`` windows in one ``row`` that share an anchor, from flat index ``start``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> AnchorRuns:
        """Return the runs selected by ``mask``."""
        return AnchorRuns(*(column[mask] for column in self))


def find_anchor_runs(
    ngram_hashes: np.ndarray, ngram_size: int, offsets: np.ndarray, window: int
) -> AnchorRuns:
    """Split each row's windows into runs that share an anchor, given the hash of every n-gram."""
    min_hashes, covered = ngram_hashes, ngram_size
    while covered < window:
        step = min(covered - ngram_size + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    row_splits = np.clip(
        np.concatenate((offsets, offsets - window + 1)), 0, len(min_hashes)
    )
    boundaries, _ = value_counts(np.concatenate((run_offsets(min_hashes), row_splits)))
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    runs = AnchorRuns(
        mix64(min_hashes[starts]).view(np.int64), rows, starts, np.diff(boundaries)
    )
    return runs.where(starts + window <= offsets[rows + 1])
