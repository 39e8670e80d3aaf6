"""Alignment of time ranges to the bucket boundaries of a rollup."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from stepwell.functions.buckets import ceil_time, floor_time
from stepwell.functions.sqltext import literal
from stepwell.plans.definition import RollupDefinition


class Span(NamedTuple):
    """A range ``[start, end)`` of whole buckets at one level. A ``None`` endpoint is unbounded."""

    level: str
    start: datetime | None
    end: datetime | None

    def holds(self, time_column: str) -> str:
        """Return a SQL predicate that tests whether ``time_column`` falls within the span."""
        start_predicate = (
            f"{time_column} >= {literal(self.start)}" if self.start else "true"
        )
        end_predicate = f"{time_column} < {literal(self.end)}" if self.end else "true"
        return f"{start_predicate} AND {end_predicate}"


def get_enclosing_span(
    definition: RollupDefinition,
    level: str,
    start: datetime | None,
    end: datetime | None,
) -> Span:
    """Return the span of all buckets at ``level`` that overlap ``[start, end)``."""
    unit = definition.unit(level)
    if start and end and end <= start:
        return Span(level, start, start)
    return Span(level, start and floor_time(unit, start), end and ceil_time(unit, end))


def split_range_into_spans(
    definition: RollupDefinition, start: datetime, end: datetime
) -> list[Span]:
    """Split ``[start, end)`` exactly into disjoint spans, each at the coarsest level that fits."""
    finest_unit = definition.unit(definition.finest)
    for bound in (start, end):
        if floor_time(finest_unit, bound) != bound:
            raise ValueError(
                f"{bound} is finer than the rollup, which resolves a {finest_unit}"
            )

    def split_range(
        range_start: datetime, range_end: datetime, levels: list[str]
    ) -> list[Span]:
        if range_start >= range_end:
            return []
        *finer_levels, level = levels
        unit = definition.unit(level)
        inner = Span(level, ceil_time(unit, range_start), floor_time(unit, range_end))
        if inner.start >= inner.end:
            return split_range(range_start, range_end, finer_levels)
        return [
            *split_range(range_start, inner.start, finer_levels),
            inner,
            *split_range(inner.end, range_end, finer_levels),
        ]

    return split_range(start, end, definition.in_order())
