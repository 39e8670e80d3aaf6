"""Policy for when a rollup's queues are merged into its totals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class FlushPolicy:
    """Flush a level once its queue length reaches a threshold.

    Queue lengths are the only state the policy uses, so the schedule survives restarts.

    Attributes:
        every: Number of batches between flushes of all levels, or a threshold per level.
            ``{"hourly": 10, "daily": 6}`` flushes the hourly level every ten batches and the daily
            level on every sixth hourly flush. Omitted levels flush with the next finer level.
        defer_late: Merge only the newest partitions, as many as it takes to cover half of the
            queued rows. Late-arriving rows stay queued, and visible in every view, until there are
            enough of them to justify rewriting old partitions.
    """

    every: int | Mapping[str, int]
    defer_late: bool = False

    def due_levels(self, queue_lengths: Mapping[str, int]) -> list[str]:
        """Return the levels to flush, given the number of queued batches per level, finest first."""
        finest = next(iter(queue_lengths))
        thresholds = (
            self.every if isinstance(self.every, Mapping) else {finest: self.every}
        )
        if unknown_levels := thresholds.keys() - queue_lengths.keys():
            raise ValueError(
                f"the flush policy names unknown levels: {', '.join(sorted(unknown_levels))}"
            )
        levels_to_flush, should_flush = [], False
        for level, length in queue_lengths.items():
            should_flush = length + should_flush >= thresholds.get(level, 1)
            if should_flush:
                levels_to_flush.append(level)
        return levels_to_flush


FlushSchedule = FlushPolicy | int | Mapping[str, int]
"""A :class:`FlushPolicy`, or its ``every`` value as shorthand."""

DEFAULT_FLUSH_SCHEDULE = 16
