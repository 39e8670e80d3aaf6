"""Per-batch reports on a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.buckets import truncate_time
from stepwell.functions.sqltext import quoted
from stepwell.operators.aggregate import finalize_measures, compute_net_deltas
from stepwell.operators.changes import as_additions, to_signed_rows
from stepwell.plans.definition import RollupDefinition


def compute_running_accumulators(
    batch_partials: DataFrame, definition: RollupDefinition
) -> DataFrame:
    """Turn one partial row per group and ``batch_no`` into the group's state after each batch.

    A row with a null ``batch_no`` is the initial state. ``next_batch_no`` is the next batch that
    affects the group. A window partition holds at most one row per batch, even for a hot key.
    """
    window = Window.partitionBy(*definition.group_columns).orderBy("batch_no")
    running_columns = {
        column.name: F.expr(f"{column.merge_function}({quoted(column.name)})").over(
            window
        )
        for column in definition.accumulators
    }
    return batch_partials.withColumns(
        {**running_columns, "next_batch_no": F.lead("batch_no").over(window)}
    )


def compute_view_history(
    source: DataFrame, changes: DataFrame, definition: RollupDefinition, level: str
) -> DataFrame:
    """Return a full snapshot of ``level`` after each ``batch_no``, without replaying batches."""
    initial_state = compute_net_deltas(as_additions(source), definition, level=level)
    batch_deltas = compute_net_deltas(
        to_signed_rows(changes), definition, level=level, by=["batch_no"]
    )
    states = compute_running_accumulators(
        initial_state.unionByName(batch_deltas, allowMissingColumns=True), definition
    )
    all_batches = changes.agg(F.collect_set("batch_no")).scalar()
    in_validity_range = (
        "n -> (n >= batch_no) IS NOT FALSE AND (n < next_batch_no) IS NOT FALSE"
    )
    snapshots = states.withColumn("batches", all_batches).withColumn(
        "batch_no", F.expr(f"explode(filter(batches, {in_validity_range}))")
    )
    return finalize_measures(
        snapshots, definition, by=["batch_no", *definition.group_columns]
    )


def profile_lateness(changes: DataFrame, time_column: str = "created_at") -> DataFrame:
    """Count the ``deltas`` and the time buckets they touch, per batch and ``lateness`` category.

    Lateness is the delay between a row image's event time and ``changed_at``. Late data spread
    over many periods makes a flush expensive, since each affected period is rewritten.
    """
    lateness = f"""CASE
        WHEN {time_column} IS NULL THEN 'unknown'
        WHEN {time_column} > changed_at - INTERVAL 1 HOUR THEN 'within_hour'
        WHEN {time_column} > changed_at - INTERVAL 24 HOURS THEN 'within_day'
        WHEN {time_column} > changed_at - INTERVAL 168 HOURS THEN 'within_week'
        ELSE 'older'
    END"""
    hourly_counts = (
        to_signed_rows(changes)
        .selectExpr(
            "batch_no",
            f"{lateness} AS lateness",
            f"{truncate_time('hour', time_column)} AS bucket",
        )
        .groupBy("batch_no", "lateness", "bucket")
        .agg(F.expr("count(1) AS deltas"))
    )
    return hourly_counts.groupBy("batch_no", "lateness").agg(
        F.expr("sum(deltas) AS deltas"),
        F.expr("count(bucket) AS touched_hours"),
        F.expr(f"count(DISTINCT {truncate_time('day', 'bucket')}) AS touched_days"),
        F.expr(f"count(DISTINCT {truncate_time('month', 'bucket')}) AS touched_months"),
    )
