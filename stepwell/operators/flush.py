"""Merge queued deltas into totals.

The upsert is implemented as one union and one aggregation. Unlike a join, this matches null keys,
ignores null deltas and does not fan out on duplicate stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import quoted
from stepwell.operators.aggregate import (
    merge_partials,
    copy_to_levels,
    truncate_to_grain,
)
from stepwell.operators.views import STORED_COLUMN, RollupState
from stepwell.plans.definition import GRAIN_COLUMN, RollupDefinition


def get_reached_levels(
    definition: RollupDefinition, flushed_levels: Sequence[str], start_level: str
) -> list[str]:
    """Return the coarser levels that a delta queued at ``start_level`` propagates to.

    It passes through consecutive ``flushed_levels`` and stops in the first unflushed level's queue.
    """
    reached_levels = []
    for level in definition.above(start_level):
        reached_levels.append(level)
        if level not in flushed_levels:
            break
    return reached_levels


def merge_queues(
    state: RollupState,
    levels: Sequence[str],
    untouched_totals: DataFrame | None = None,
    *,
    broadcast_deltas: bool = False,
) -> DataFrame:
    """Flush ``levels`` from finest to coarsest in a single shuffle.

    Returns partial rows plus :data:`STORED_COLUMN`, which flags groups that already had a total.
    Rows at the flushed levels are their new totals; rows at other levels belong in their queues.

    ``untouched_totals`` are additional totals that are not rewritten. Only their keys are read, to
    set :data:`STORED_COLUMN`, and ``broadcast_deltas`` avoids shuffling them.
    """
    definition = state.definition
    flushed_state = state.at(*levels)
    target_levels = {
        level: get_reached_levels(definition, levels, level) for level in levels
    }
    propagated_deltas = truncate_to_grain(
        copy_to_levels(flushed_state.queue, target_levels), definition
    )
    deltas = flushed_state.queue.unionByName(propagated_deltas)
    rows = RollupState(definition, flushed_state.totals, deltas).rows()
    if untouched_totals is not None:
        join_keys = [GRAIN_COLUMN, *definition.group_columns]
        delta_keys = deltas.selectExpr(
            *(f"{name} AS _key{i}" for i, name in enumerate(join_keys))
        )
        join_condition = " AND ".join(
            f"{name} <=> _key{i}" for i, name in enumerate(join_keys)
        )
        existing_keys = untouched_totals.selectExpr(
            *join_keys, f"true AS {STORED_COLUMN}"
        ).join(
            F.broadcast(delta_keys) if broadcast_deltas else delta_keys.distinct(),
            F.expr(join_condition),
            "semi",
        )
        rows = rows.unionByName(existing_keys, allowMissingColumns=True)
    return merge_partials(rows, definition, f"max({STORED_COLUMN}) AS {STORED_COLUMN}")


def preview_flush(state: RollupState, measure: str) -> DataFrame:
    """Preview how flushing each grain independently would change a count or sum, per group.

    ``action`` is ``updated``, ``inserted`` or ``kept``; ``net_diff`` is the change from
    ``old_value`` to ``new_value``.
    """
    measure_column = quoted(measure)
    action = f"""CASE
        WHEN bool_and({STORED_COLUMN}) THEN 'kept' WHEN bool_or({STORED_COLUMN}) THEN 'updated' ELSE 'inserted'
    END"""
    return (
        state.rows()
        .groupBy(GRAIN_COLUMN, *state.definition.group_columns)
        .agg(
            F.expr(f"{action} AS action"),
            F.expr(
                f"sum({measure_column}) FILTER (WHERE {STORED_COLUMN}) AS old_value"
            ),
            F.expr(
                f"sum({measure_column}) FILTER (WHERE NOT {STORED_COLUMN}) AS net_diff"
            ),
            F.expr(f"sum({measure_column}) AS new_value"),
        )
    )
