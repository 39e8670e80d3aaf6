"""Exact rollup views that merge stored totals with queued deltas on read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import literal, literal_list, quoted
from stepwell.operators.aggregate import (
    merge_partials,
    copy_to_levels,
    truncate_to_grain,
    finalize_measures,
)
from stepwell.plans.definition import DELTA_COUNT_COLUMN, GRAIN_COLUMN, RollupDefinition
from stepwell.plans.ranges import Span

STORED_COLUMN = "_stored"
"""Boolean column that marks rows and groups that come from stored totals."""


@dataclass(frozen=True)
class RollupState:
    """The totals and queued deltas of a rollup, both as partial aggregates.

    A delta starts in the finest queue. Flushing a level merges it into that level's totals and
    forwards it to the next queue. For any level, a delta is therefore either in the totals or in
    one of the queues up to that level, never both.
    """

    definition: RollupDefinition
    totals: DataFrame
    queue: DataFrame

    @classmethod
    def from_tables(
        cls, definition: RollupDefinition, totals: DataFrame, queue: DataFrame
    ) -> RollupState:
        """Build the state from externally maintained totals and queue tables.

        Both tables have the keys, the bucket and, for multi-level rollups, ``grain``. Measure
        columns are named ``<measure>`` in the totals and ``<measure>_diff`` in the queue.
        """
        if [column.name for column in definition.accumulators] != [
            *definition.measures,
            DELTA_COUNT_COLUMN,
        ]:
            raise ValueError(
                f"rollup {definition.name!r} needs counts that plain tables do not have; "
                "only counts and sums with keep_empty=True can be taken over"
            )
        return cls(
            definition, as_totals(totals, definition), as_queue(queue, definition)
        )

    def where(self, condition: str) -> RollupState:
        """Filter the totals and queue by a condition on grain, keys or bucket."""
        return replace(
            self, totals=self.totals.where(condition), queue=self.queue.where(condition)
        )

    def at(self, *levels: str) -> RollupState:
        """Filter the totals and queue to the given levels."""
        return self.where(
            f"{GRAIN_COLUMN} IN ({literal_list(self.definition.in_order(levels))})"
        )

    def rows(self) -> DataFrame:
        """Return the union of the totals and queue, flagged by :data:`STORED_COLUMN`."""
        totals = self.totals.selectExpr("*", f"true AS {STORED_COLUMN}")
        return totals.unionByName(
            self.queue.selectExpr("*", f"false AS {STORED_COLUMN}")
        )


def as_totals(table: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Convert an external totals table (see :meth:`RollupState.from_tables`) to partial aggregates."""
    return _as_partial(table, definition, "", 0)


def as_queue(table: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Convert an external table of deltas to partial aggregates."""
    return _as_partial(table, definition, "_diff", 1)


def get_view_partials(state: RollupState, levels: Sequence[str]) -> DataFrame:
    """Return the partial aggregates for the views of ``levels``, flagged by :data:`STORED_COLUMN`.

    Each level reads its own totals, its own queue and all finer queues. Finer totals are skipped
    because their deltas have already been forwarded.
    """
    definition = state.definition
    target_levels = {
        grain: [level for level in levels if grain in definition.up_to(level)]
        for grain in definition.levels
    }
    totals = state.totals.where(f"{GRAIN_COLUMN} IN ({literal_list(levels)})")
    pending_deltas = copy_to_levels(state.queue, target_levels)
    return truncate_to_grain(
        RollupState(definition, totals, pending_deltas).rows(), definition
    )


def compute_live_views(state: RollupState, levels: Sequence[str] = ()) -> DataFrame:
    """Return the grain, keys, bucket and current measures for the given levels (default: all).

    The totals and queue are scanned once and shuffled once, regardless of the number of levels.
    """
    definition = state.definition
    partials = get_view_partials(state, definition.in_order(levels))
    return finalize_measures(merge_partials(partials, definition), definition)


def compute_live_view(state: RollupState, level: str) -> DataFrame:
    """Return the keys, bucket and current measures for one level."""
    return compute_live_views(state, [level]).drop(GRAIN_COLUMN)


def compute_live_view_for_span(state: RollupState, span: Span) -> DataFrame:
    """Return :func:`compute_live_view` restricted to a span of whole buckets.

    A filter on the view would apply to the truncated bucket and could not be pushed down to the
    scan. The span is bucket-aligned, so filtering the stored column selects the same rows before
    the shuffle.
    """
    return compute_live_view(
        state.where(span.holds(quoted(state.definition.bucket))), span.level
    )


def compute_range_totals(state: RollupState, spans: Sequence[Span]) -> DataFrame:
    """Aggregate the measures per key over disjoint spans, reading each span at its own level."""
    definition = state.definition
    bucket = quoted(definition.bucket)
    totals_predicates = ["false"]
    queue_predicates = ["false"]
    for span in spans:
        queue_levels_sql = literal_list(definition.up_to(span.level))
        totals_predicates.append(
            f"({GRAIN_COLUMN} = {literal(span.level)} AND {span.holds(bucket)})"
        )
        queue_predicates.append(
            f"({GRAIN_COLUMN} IN ({queue_levels_sql}) AND {span.holds(bucket)})"
        )
    partials = state.totals.where(" OR ".join(totals_predicates)).unionByName(
        state.queue.where(" OR ".join(queue_predicates))
    )
    keys = definition.key_columns
    return finalize_measures(
        merge_partials(partials, definition, by=keys), definition, by=keys
    )


def compute_measure_breakdown(
    state: RollupState, measure: str, levels: Sequence[str] = ()
) -> DataFrame:
    """Break down a count or sum into its ``stored`` and ``queued`` parts and their ``live`` total."""
    definition = state.definition
    measure_column = quoted(measure)
    partials = get_view_partials(state, definition.in_order(levels))
    return partials.groupBy(GRAIN_COLUMN, *definition.group_columns).agg(
        F.expr(f"sum({measure_column}) FILTER (WHERE {STORED_COLUMN}) AS stored"),
        F.expr(f"sum({measure_column}) FILTER (WHERE NOT {STORED_COLUMN}) AS queued"),
        F.expr(f"sum({measure_column}) AS live"),
    )


def compute_cascade_status(
    state: RollupState, measure: str, keys: Sequence[str], per: str
) -> DataFrame:
    """Pivot a count or sum across the cascade, grouped by ``keys`` and the bucket at level ``per``.

    Every level gets a ``<level>_stored`` and a ``<level>_queued`` column, which is 0 if empty.
    """
    definition = state.definition
    agg_exprs = [
        f"coalesce(sum({quoted(measure)}) FILTER (WHERE {GRAIN_COLUMN} = '{level}' AND {condition}), 0) "
        f"AS {quoted(f'{level}_{suffix}')}"
        for suffix, condition in (
            ("stored", STORED_COLUMN),
            ("queued", f"NOT {STORED_COLUMN}"),
        )
        for level in definition.levels
    ]
    partials = state.at(*definition.levels).rows()
    bucket_sql = definition.bound(definition.cut(per), partials.sparkSession)
    return (
        partials.withColumn(definition.bucket, F.expr(bucket_sql))
        .groupBy(*map(quoted, [*keys, definition.bucket]))
        .agg(*map(F.expr, agg_exprs))
    )


def _as_partial(
    table: DataFrame, definition: RollupDefinition, suffix: str, delta_count: int
) -> DataFrame:
    return table.selectExpr(
        (
            GRAIN_COLUMN
            if GRAIN_COLUMN in table.columns
            else f"{literal(definition.finest)} AS {GRAIN_COLUMN}"
        ),
        *definition.group_columns,
        *(f"{quoted(name + suffix)} AS {quoted(name)}" for name in definition.measures),
        f"{delta_count}L AS {DELTA_COUNT_COLUMN}",
    )
