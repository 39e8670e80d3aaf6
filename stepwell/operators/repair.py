"""Auditing, repair and downsampling of rollup state."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.buckets import floor_time
from stepwell.functions.sqltext import literal, literal_list, quoted
from stepwell.operators.aggregate import (
    merge_partials,
    copy_to_levels,
    truncate_to_grain,
    finalize_measures,
    compute_net_deltas,
)
from stepwell.operators.changes import as_additions
from stepwell.operators.views import STORED_COLUMN, RollupState, get_view_partials
from stepwell.plans.definition import DELTA_COUNT_COLUMN, GRAIN_COLUMN, RollupDefinition


def find_level_mismatches(state: RollupState, measure: str) -> DataFrame:
    """Return the groups where a level does not reconcile with the next finer level's totals.

    ``expected`` is the sum of the finer totals and ``found`` is the sum of the level's own totals
    and queue. The result is empty for a consistent rollup.
    """
    definition = state.definition
    target_levels = {finer: [coarser] for finer, coarser in pairwise(definition.levels)}
    expected_df = copy_to_levels(state.totals, target_levels).selectExpr(
        "*", "true AS _sent"
    )
    coarser_levels_sql = f"array({literal_list(definition.above(definition.finest))})"
    actual_df = (
        state.where(f"array_contains({coarser_levels_sql}, {GRAIN_COLUMN})")
        .rows()
        .selectExpr(f"* EXCEPT ({STORED_COLUMN})", "false AS _sent")
    )
    measure_column = quoted(measure)
    return (
        truncate_to_grain(expected_df.unionByName(actual_df), definition)
        .groupBy(GRAIN_COLUMN, *definition.group_columns)
        .agg(
            F.expr(
                f"coalesce(sum({measure_column}) FILTER (WHERE _sent), 0) AS expected"
            ),
            F.expr(
                f"coalesce(sum({measure_column}) FILTER (WHERE NOT _sent), 0) AS found"
            ),
        )
        .where("expected <> found")
    )


def compute_correction_deltas(state: RollupState, source: DataFrame) -> DataFrame:
    """Return the deltas that reconcile the finest view with ``source``, as partial aggregates."""
    definition = state.definition
    if any(
        accumulator.merge_function != "sum" for accumulator in definition.accumulators
    ):
        raise ValueError(
            f"the sketches of rollup {definition.name!r} cannot be corrected"
        )
    sum_columns = [
        quoted(column.name)
        for column in definition.accumulators
        if column.name != DELTA_COUNT_COLUMN
    ]
    negated_df = get_view_partials(state, [definition.finest]).selectExpr(
        GRAIN_COLUMN,
        *definition.group_columns,
        *(f"-{name} AS {name}" for name in sum_columns),
        DELTA_COUNT_COLUMN,
    )
    return (
        merge_partials(
            compute_net_deltas(as_additions(source), definition).unionByName(
                negated_df
            ),
            definition,
        )
        .where(" OR ".join(f"{name} <> 0" for name in sum_columns))
        .withColumn(DELTA_COUNT_COLUMN, F.expr("1L"))
    )


def recompute_coarser_totals(state: RollupState) -> DataFrame:
    """Recompute the partial aggregates of every coarser level from the finest totals."""
    definition = state.definition
    replicated_df = copy_to_levels(
        state.totals, {definition.finest: definition.above(definition.finest)}
    )
    return merge_partials(truncate_to_grain(replicated_df, definition), definition)


def merge_duplicate_groups(
    partials: DataFrame, definition: RollupDefinition
) -> DataFrame:
    """Merge partial aggregates by grain and group, counting the input rows in ``merged_rows``."""
    return merge_partials(partials, definition, "count(1) AS merged_rows")


def tier_by_age(state: RollupState, older_than: Mapping[str, datetime]) -> DataFrame:
    """Return the finest view with buckets before ``older_than[level]`` rolled up to that level.

    If several cutoffs apply, the coarsest level takes precedence. Each cutoff must be aligned to a
    bucket boundary of its level, otherwise two tiers would overlap in time.
    """
    definition = state.definition
    tier_sql = literal(definition.finest)
    for level in definition.in_order(list(older_than)):
        cutoff = older_than[level]
        if floor_time(definition.unit(level), cutoff) != cutoff:
            raise ValueError(
                f"{cutoff} is not the start of a bucket at level {level!r}"
            )
        tier_sql = f"if({quoted(definition.bucket)} < {literal(cutoff)}, {literal(level)}, {tier_sql})"
    tiered_df = (
        state.at(definition.finest).rows().withColumn(GRAIN_COLUMN, F.expr(tier_sql))
    )
    return finalize_measures(
        merge_partials(truncate_to_grain(tiered_df, definition), definition), definition
    )
