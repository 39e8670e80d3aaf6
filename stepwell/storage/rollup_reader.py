"""Read access to a persisted rollup."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stepwell.functions.sqltext import literal_list, quoted
from stepwell.operators.aggregate import merge_partials, finalize_measures
from stepwell.operators.views import (
    RollupState,
    as_queue,
    as_totals,
    compute_live_views,
    compute_range_totals,
)
from stepwell.plans.definition import GRAIN_COLUMN, RollupDefinition
from stepwell.plans.ranges import Span, get_enclosing_span, split_range_into_spans
from stepwell.storage.housekeeping import find_mergeable_parts
from stepwell.storage.layout import (
    may_overlap_span,
    get_queue_parts,
    get_totals_parts,
    find_affected_parts,
)
from stepwell.storage.store import Part, Store


class RollupReader:
    """Reads a rollup's views from the store's latest commit or from a fixed list of ``parts``.

    Every returned DataFrame is a snapshot as of the time it was created.
    """

    def __init__(
        self,
        store: Store,
        definition: RollupDefinition,
        parts: Iterable[Part] | None = None,
    ) -> None:
        self.store = store
        self.definition = definition
        self.name = definition.name
        self._fixed_parts = None if parts is None else list(parts)

    def parts(self) -> list[Part]:
        """Return the parts that store the totals and queues."""
        if self._fixed_parts is None:
            return self.store.snapshot().parts(self.name)
        return self._fixed_parts

    def pinned(self, parts: Iterable[Part] | None = None) -> RollupReader:
        """Return a reader pinned to ``parts`` (the current ones by default), ignoring later commits."""
        return RollupReader(
            self.store, self.definition, self.parts() if parts is None else parts
        )

    def state(self, *levels: str) -> RollupState:
        """Return the totals and queues of the given levels (all by default)."""
        parts = self.parts()
        levels = self.definition.in_order(levels)
        totals_parts = get_totals_parts(parts, levels)
        queue_parts = get_queue_parts(parts, levels)
        return RollupState(
            self.definition, self._read(totals_parts), self._read(queue_parts)
        )

    def totals(self, *levels: str) -> DataFrame:
        """Return the flushed totals, excluding pending deltas: grain, keys, bucket and measures."""
        totals_parts = get_totals_parts(self.parts(), self.definition.in_order(levels))
        totals_df = self._read(
            sorted(set(totals_parts) - set(_find_parts_needing_merge(totals_parts)))
        )
        if parts_to_merge := _find_parts_needing_merge(totals_parts):
            totals_df = totals_df.unionByName(
                merge_partials(self._read(parts_to_merge), self.definition)
            )
        return finalize_measures(totals_df, self.definition)

    def pending(self, *levels: str) -> DataFrame:
        """Return the net queued deltas per group: grain, keys, bucket and ``<measure>_diff`` columns."""
        definition = self.definition
        queue_df = self._read(
            get_queue_parts(self.parts(), definition.in_order(levels))
        )
        diff_exprs = [
            f"{quoted(name)} AS {quoted(name + '_diff')}"
            for name in definition.measures
        ]
        return merge_partials(queue_df, definition).selectExpr(
            GRAIN_COLUMN, *definition.group_columns, *diff_exprs
        )

    def views(self, *levels: str) -> DataFrame:
        """Return exact results for the given levels (all by default): grain, keys, bucket and measures."""
        return self._live(self.definition.in_order(levels))

    def view(
        self, level: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return exact results for one level: keys, bucket and measures.

        If bounds are given, partitions outside the range are pruned, and every bucket that overlaps
        ``[start, end)`` is returned in full.
        """
        levels = self.definition.in_order([level])
        if start is None and end is None:
            return self._live(levels).drop(GRAIN_COLUMN)
        span = get_enclosing_span(self.definition, level, start, end)
        span_predicate = span.holds(quoted(self.definition.bucket))
        return self._pruned_to([span])._live(levels, span_predicate).drop(GRAIN_COLUMN)

    def total_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the measures per key over ``[start, end)``, using the coarsest levels possible."""
        spans = split_range_into_spans(self.definition, start, end)
        return compute_range_totals(self._pruned_to(spans).state(), spans)

    def register_views(
        self, view_names: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Register levels as temporary views and return the mapping from level to view name.

        Names default to ``<rollup>_<level>``. The views refresh after every commit made through this
        rollup's store instance. Call this again to pick up commits from other processes.
        """
        view_names = dict(view_names or self.definition.view_names)
        registered_parts: list[Part] | None = None

        def refresh() -> None:
            nonlocal registered_parts
            if (parts := self.parts()) != registered_parts:
                registered_parts = parts
                for level, name in view_names.items():
                    self.pinned(parts).view(level).createOrReplaceTempView(quoted(name))

        refresh()
        self.store.after_commit(self.name, refresh)
        return view_names

    def _read(self, parts: Iterable[Part]) -> DataFrame:
        """Read ``parts`` as partial aggregates. A shared part is one level of an external table."""
        managed_parts = []
        levels_by_source = defaultdict(list)
        for part in parts:
            kind, level, _ = part.label.split(".")
            if part.is_shared:
                levels_by_source[
                    as_totals if kind == "totals" else as_queue, part.path
                ].append(level)
            else:
                managed_parts.append(part)
        df = self.store.read(self.name, managed_parts)
        for (to_partial, path), levels in levels_by_source.items():
            shared_df = to_partial(self.store.read_shared(path), self.definition)
            df = df.unionByName(
                shared_df.where(f"{GRAIN_COLUMN} IN ({literal_list(levels)})")
            )
        return df

    def _pruned_to(self, spans: list[Span]) -> RollupReader:
        return self.pinned(
            part
            for part in self.parts()
            if any(may_overlap_span(self.definition, part, span) for span in spans)
        )

    def _live(self, levels: list[str], condition: str | None = None) -> DataFrame:
        """Re-aggregate periods with multiple layers or pending deltas; read the rest without a shuffle."""
        definition, parts = self.definition, self.parts()
        queue_parts = get_queue_parts(parts, definition.up_to(levels[-1]))
        totals_parts = get_totals_parts(parts, levels)
        has_unaligned_buckets = (
            self.store.snapshot().settings[self.name].get("has_uncut_buckets")
        )
        dirty_parts = sorted(
            {
                *find_affected_parts(queue_parts, totals_parts),
                *_find_parts_needing_merge(totals_parts),
            }
        )
        parts_to_merge = totals_parts if has_unaligned_buckets else dirty_parts
        clean_parts = sorted(set(totals_parts) - set(parts_to_merge))

        def read(selected_parts: list[Part]) -> DataFrame:
            return (
                self._read(selected_parts).where(condition)
                if condition
                else self._read(selected_parts)
            )

        if not (queue_parts or parts_to_merge):
            return finalize_measures(read(clean_parts), definition)
        merged_df = compute_live_views(
            RollupState(definition, read(parts_to_merge), read(queue_parts)), levels
        )
        return (
            merged_df.unionByName(finalize_measures(read(clean_parts), definition))
            if clean_parts
            else merged_df
        )


def _find_parts_needing_merge(totals_parts: Sequence[Part]) -> list[Part]:
    """Return the totals parts that may have multiple rows per group, within or across parts."""
    return sorted(
        {
            *find_mergeable_parts(totals_parts, 2),
            *(part for part in totals_parts if part.is_shared),
        }
    )
