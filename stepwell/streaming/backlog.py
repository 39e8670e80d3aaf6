"""Monitoring of the lag between a rollup's stored totals and its change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stepwell.functions.sqltext import literal_list
from stepwell.operators.changes import prune_image_fields, to_signed_rows
from stepwell.plans.definition import DELTA_COUNT_COLUMN, GRAIN_COLUMN
from stepwell.plans.flush_policy import DEFAULT_FLUSH_SCHEDULE, FlushSchedule
from stepwell.sources.tables import create_empty_df
from stepwell.storage.housekeeping import compact_log
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Batch
from stepwell.streaming.deliveries import Trigger, for_each_micro_batch


def maintain_and_monitor(
    changes: DataFrame,
    rollup: Rollup,
    checkpoint: str,
    *,
    flush_every: FlushSchedule = DEFAULT_FLUSH_SCHEDULE,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain ``rollup``, and sample its queues after each micro-batch and any resulting flush."""
    samples_table = _get_samples_table_name(rollup)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        rollup.apply(batch_df, batch)
        rollup.flush_due(flush_every)
        with rollup.store.begin() as txn:
            if txn.claim(samples_table, batch):
                sample_no = txn.settings(samples_table).get("samples", 0) + 1
                txn.revise(samples_table, samples=sample_no)
                txn.write(samples_table, _sample_backlog(rollup, batch_df, sample_no))
        compact_log(rollup.store, samples_table)

    empty_df = create_empty_df(changes.sparkSession, changes.schema)
    rollup.store.declare(samples_table, _sample_backlog(rollup, empty_df, 0).schema)
    pruned_df = prune_image_fields(changes, [rollup.definition])
    return for_each_micro_batch(pruned_df, checkpoint, process_batch, trigger)


def build_backlog_report(rollup: Rollup) -> DataFrame:
    """Return the backlog of each level after each micro-batch.

    ``queue_rows`` counts the rows in the level's own queue. ``pending_deltas`` counts the row-level
    deltas not yet merged into its totals, across its own and all finer queues. ``feed_time`` is the
    time of the latest change received, and ``totals_age_seconds`` is the gap between the oldest
    pending change and ``feed_time``. The backlog affects only read cost; views are always exact.
    """
    running_window = f"OVER (PARTITION BY {GRAIN_COLUMN} ORDER BY delivery_no)"
    samples_df = rollup.store.read(_get_samples_table_name(rollup)).selectExpr(
        "*",
        f"sum(new_deltas) {running_window} AS received",
        f"max(last_change) {running_window} AS feed_time",
    )
    # Deltas are merged in arrival order, so the oldest pending micro-batch is the one whose
    # starting offset (the number of deltas received before it) equals the number merged so far.
    batch_offsets_df = samples_df.where("new_deltas > 0").selectExpr(
        GRAIN_COLUMN,
        "received - new_deltas AS merged",
        "first_change AS oldest_pending",
    )
    age_sql = "CAST(CAST(feed_time - oldest_pending AS INTERVAL SECOND) AS BIGINT)"
    return (
        samples_df.selectExpr("*", "received - nullif(pending_deltas, 0) AS merged")
        .join(batch_offsets_df, [GRAIN_COLUMN, "merged"], "left")
        .selectExpr(
            "delivery_no",
            GRAIN_COLUMN,
            "new_deltas",
            "queue_rows",
            "pending_deltas",
            "feed_time",
            f"if(pending_deltas = 0, 0, {age_sql}) AS totals_age_seconds",
        )
    )


def _get_samples_table_name(rollup: Rollup) -> str:
    return f"{rollup.name}-backlog"


def _sample_backlog(rollup: Rollup, batch_df: DataFrame, sample_no: int) -> DataFrame:
    """Return one row per level, from a single aggregation over the micro-batch and the queues."""
    new_deltas_df = to_signed_rows(rollup.not_yet_held(batch_df)).select("changed_at")
    combined_df = (
        rollup.state()
        .queue.select(GRAIN_COLUMN, DELTA_COUNT_COLUMN)
        .unionByName(new_deltas_df, allowMissingColumns=True)
    )
    levels_up_to = rollup.definition.up_to
    level_structs = [f"""struct(
            '{level}' AS {GRAIN_COLUMN},
            count_if({GRAIN_COLUMN} = '{level}') AS queue_rows,
            coalesce(sum({DELTA_COUNT_COLUMN}) FILTER (WHERE {GRAIN_COLUMN} IN ({literal_list(levels_up_to(level))})), 0)
                AS pending_deltas
        )""" for level in rollup.definition.levels]
    return combined_df.selectExpr(
        f"{sample_no} AS delivery_no",
        f"count_if({GRAIN_COLUMN} IS NULL) AS new_deltas",
        "min(changed_at) AS first_change",
        "max(changed_at) AS last_change",
        f"array({', '.join(level_structs)}) AS levels",
    ).selectExpr("* EXCEPT (levels)", "inline(levels)")
