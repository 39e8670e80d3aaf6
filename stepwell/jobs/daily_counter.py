"""Jobs that maintain the daily event counter, either eagerly or through a delta queue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stepwell.jobs.inputs import get_or_create_rollup_from_state, read_counter_state
from stepwell.operators.aggregate import compute_net_deltas
from stepwell.operators.changes import to_signed_rows
from stepwell.operators.flush import preview_flush
from stepwell.operators.views import compute_measure_breakdown, compute_live_view
from stepwell.plans.flush_policy import FlushSchedule
from stepwell.plans.presets import DAILY_COUNTS
from stepwell.sources.tables import read_table
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Store

VIEW_NAME = "daily_counts"


def daily_counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of stored daily totals plus pending deltas, without flushing."""
    compute_live_view(
        read_counter_state(spark, data_dir), "daily"
    ).createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def daily_counts_flush(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Merge queued deltas into the totals and return each date's value and merge action."""
    counter = get_or_create_rollup_from_state(
        read_counter_state(spark, data_dir), store_path
    )
    actions_df = preview_flush(counter.state(), "value").select(
        "created_date", "action"
    )
    counter.flush()
    return (
        counter.totals()
        .join(actions_df, "created_date")
        .select("created_date", "value", "action")
    )


def daily_counts_eager(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Apply each batch's inserts directly to the stored counts, ignoring updates and deletes."""
    state = read_counter_state(spark, data_dir)
    counter = get_or_create_rollup_from_state(
        replace(state, queue=state.queue.limit(0)), store_path
    )
    changes_df = read_table(spark, data_dir, "event_changes")
    counter.absorb_batches(
        changes_df.where("op = 'INSERT' AND new_row.created_at IS NOT NULL")
    )
    return counter.totals().select("created_date", "value")


def daily_counts_queued(
    spark: SparkSession,
    data_dir: str,
    *,
    flush_every: FlushSchedule = 4,
    store_path: str | None = None,
) -> DataFrame:
    """Update the counter through a periodically flushed queue and return its live view."""
    counter = get_or_create_rollup_from_state(
        read_counter_state(spark, data_dir), store_path
    )
    counter.apply_batches(read_table(spark, data_dir, "event_changes"), flush_every)
    counter.register_views({"daily": VIEW_NAME})
    return spark.table(VIEW_NAME)


def flush_during_appends(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Enqueue the change feed during a flush and return the stored, pending and live counts."""
    counter = Rollup.adopt(
        Store(spark, store_path), read_counter_state(spark, data_dir)
    )
    pending_flush = counter.prepare_flush()
    counter.apply(read_table(spark, data_dir, "event_changes"))
    pending_flush.commit()
    return compute_measure_breakdown(counter.state(), "value").selectExpr(
        "created_date",
        "coalesce(stored, 0) AS stored_value",
        "coalesce(queued, 0) AS queued_diff",
        "live AS value",
    )


def eager_counter_drift(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Enqueue and return corrections for the dates on which an insert-only counter has drifted."""
    images_df = to_signed_rows(read_table(spark, data_dir, "event_changes"))
    all_inserts_df = (
        read_table(spark, data_dir, "repo_events")
        .select("created_at")
        .unionByName(images_df.where("op = 'INSERT'").select("created_at"))
    )
    counter = Rollup.create(Store(spark, store_path), DAILY_COUNTS, all_inserts_df)
    corrections_df = compute_net_deltas(
        images_df.where("op <> 'INSERT'"), DAILY_COUNTS
    ).where("value <> 0")
    with counter.store.begin() as txn:
        txn.add(counter.stage_deltas(corrections_df))
    return (
        compute_measure_breakdown(counter.state(), "value")
        .where("queued IS NOT NULL")
        .selectExpr(
            "created_date",
            "coalesce(stored, 0) AS eager_value",
            "live AS true_value",
            "queued AS correction",
        )
    )
