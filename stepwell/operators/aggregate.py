"""Aggregate source rows into accumulators, roll them up to coarser levels and finalize measures.

Totals and queues share one schema, called partial rows here: grain, keys, bucket and the
definition's accumulators. Every step is a plain aggregation with a map-side combine, so a hot
key reaches its reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from stepwell.functions.buckets import local_time_exprs
from stepwell.functions.sqltext import case_when, literal, literal_list, quoted
from stepwell.operators.changes import as_additions
from stepwell.operators.nesting import require_nesting
from stepwell.plans.definition import GRAIN_COLUMN, ROW_COUNT_COLUMN, RollupDefinition
from stepwell.plans.measures import SIGN_COLUMN


def roll_up(source: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Compute all rollup levels in one pass over ``source``: grain, keys, bucket and measures."""
    return finalize_measures(aggregate_all_levels(source, definition), definition)


def roll_up_level(
    source: DataFrame, definition: RollupDefinition, level: str
) -> DataFrame:
    """Compute one rollup level directly from ``source``: keys, bucket and measures."""
    return finalize_measures(
        compute_net_deltas(as_additions(source), definition, level=level), definition
    ).drop(GRAIN_COLUMN)


def aggregate_all_levels(source: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Return partial rows for every level, deriving the coarser levels from the finest."""
    finest = compute_net_deltas(as_additions(source), definition)
    if len(definition.levels) == 1:
        return finest
    # A separate branch for the finest level would save it a shuffle, but scan the source twice.
    replicated = copy_to_levels(finest, {definition.finest: definition.in_order()})
    return merge_partials(truncate_to_grain(replicated, definition), definition)


def compute_net_deltas(
    signed_rows: DataFrame,
    definition: RollupDefinition,
    *,
    level: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate signed rows into one partial row per group at ``level`` (default: the finest).

    The columns in ``by`` are additional grouping keys and are included in the output.
    """
    grain = literal(level or definition.finest)
    bucket_sql = definition.bound(definition.cut_by(grain), signed_rows.sparkSession)
    rows = _project_rollup_inputs(signed_rows, definition, by).withColumns(
        {GRAIN_COLUMN: F.expr(grain), definition.bucket: F.expr(bucket_sql)}
    )
    aggregates = [
        F.expr(f"{column.aggregate} AS {quoted(column.name)}")
        for column in definition.accumulators
    ]
    return rows.groupBy(*by, GRAIN_COLUMN, *definition.group_columns).agg(*aggregates)


def copy_to_levels(
    partials: DataFrame, targets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row to every target level of its grain; drop rows with no targets."""
    level_arrays = {
        grain: f"array({literal_list(levels)})"
        for grain, levels in targets.items()
        if levels
    }
    if not level_arrays:
        return partials.limit(0)
    return partials.where(
        f"{GRAIN_COLUMN} IN ({literal_list(level_arrays)})"
    ).withColumn(
        GRAIN_COLUMN, F.expr(f"explode({case_when(GRAIN_COLUMN, level_arrays)})")
    )


def truncate_to_grain(partials: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Truncate each row's bucket to the level named in its grain column."""
    truncated_bucket = F.expr(
        definition.bound(definition.cut_by(GRAIN_COLUMN), partials.sparkSession)
    )
    if not definition.is_calendar:
        truncated_bucket = truncated_bucket.cast(
            partials.schema[definition.bucket].dataType
        )
    return partials.withColumn(definition.bucket, truncated_bucket)


def merge_partials(
    partials: DataFrame,
    definition: RollupDefinition,
    *extra_aggregates: str,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Merge partial rows into one per grain and group, or one per value of ``by``.

    ``extra_aggregates`` are additional SQL expressions to compute in the same aggregation.
    """
    merge_exprs = [
        f"{column.merge_function}({quoted(column.name)}) AS {quoted(column.name)}"
        for column in definition.accumulators
    ]
    group_columns = [GRAIN_COLUMN, *definition.group_columns] if by is None else by
    return partials.groupBy(*group_columns).agg(
        *map(F.expr, [*merge_exprs, *extra_aggregates])
    )


def finalize_measures(
    merged: DataFrame, definition: RollupDefinition, *, by: Sequence[str] | None = None
) -> DataFrame:
    """Convert the accumulators from :func:`merge_partials` into final measure values."""
    if not definition.keep_empty:
        merged = merged.where(f"{ROW_COUNT_COLUMN} > 0")
    group_columns = [GRAIN_COLUMN, *definition.group_columns] if by is None else by
    measure_exprs = [
        f"{measure.result(name, definition.keep_empty)} AS {quoted(name)}"
        for name, measure in definition.measures.items()
    ]
    return merged.selectExpr(*group_columns, *measure_exprs)


def _project_rollup_inputs(
    signed_rows: DataFrame, definition: RollupDefinition, by: Sequence[str]
) -> DataFrame:
    """Project source rows to their sign, keys, untruncated bucket and measure inputs."""
    bucket = quoted(definition.bucket)
    input_exprs = [
        *(
            f"({expression}) AS {quoted(name)}"
            for name, expression in definition.keys.items()
        ),
        f"({definition.bucket_source or bucket}) AS {bucket}",
        *(
            f"({expression}) AS {name}"
            for expression, name in definition.measure_inputs.items()
        ),
    ]
    bound_exprs = [
        definition.bound(expression, signed_rows.sparkSession)
        for expression in input_exprs
    ]
    rows = _convert_time_zone(
        _convert_time_zone(signed_rows, definition).selectExpr(
            *by, SIGN_COLUMN, *bound_exprs
        ),
        definition,
    )
    if (
        definition.is_calendar
        and rows.schema[definition.bucket].dataType != TimestampNTZType()
    ):
        rows = rows.withColumn(
            definition.bucket, F.expr(f"CAST({bucket} AS TIMESTAMP_NTZ)")
        )
    # Each sum widens a decimal, so start at maximum precision to keep the stored type stable.
    for name in definition.measure_inputs.values():
        if isinstance(data_type := rows.schema[name].dataType, DecimalType):
            rows = rows.withColumn(
                name, F.col(name).cast(DecimalType(38, data_type.scale))
            )
    return rows if definition.is_calendar else require_nesting(rows, definition)


def _convert_time_zone(rows: DataFrame, definition: RollupDefinition) -> DataFrame:
    time_exprs = local_time_exprs(rows.schema, definition.zone)
    return (
        rows.withColumns(
            {name: F.expr(expression) for name, expression in time_exprs.items()}
        )
        if time_exprs
        else rows
    )
