"""Jobs that read and flush the commit rollup state persisted by previous runs."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stepwell.jobs.inputs import get_or_create_commit_rollup, read_commit_state
from stepwell.operators.flush import preview_flush
from stepwell.operators.views import (
    compute_live_view_for_span,
    compute_live_view,
    compute_live_views,
    compute_cascade_status,
)
from stepwell.plans.definition import GRAIN_COLUMN
from stepwell.plans.ranges import get_enclosing_span
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Store


def commit_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose exact commit totals per grain from stored totals and queues, without flushing."""
    state = read_commit_state(spark, data_dir)
    for level, view_name in state.definition.view_names.items():
        compute_live_view(state, level).createOrReplaceTempView(view_name)
    return compute_live_views(state)


def commit_view_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    event_type: str = "PushEvent",
    start: datetime = datetime(2024, 3, 20, 9, 30),
    end: datetime = datetime(2024, 3, 30, 14),
) -> DataFrame:
    """Read one event type from the live daily view, for every day that overlaps a time range."""
    state = read_commit_state(spark, data_dir)
    daily_view = compute_live_view_for_span(
        state, get_enclosing_span(state.definition, "daily", start, end)
    )
    return daily_view.where(daily_view["type"] == event_type).drop("type")


def commit_flush_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a flush would update or insert each pending group, and its new value."""
    return (
        preview_flush(read_commit_state(spark, data_dir), "num_commits")
        .where("action <> 'kept'")
        .selectExpr(
            GRAIN_COLUMN,
            "type",
            "reponame",
            "created_at",
            "action = 'updated' AS does_exist",
            "old_value AS old_commits",
            "net_diff",
            "new_value AS new_commits",
        )
    )


def commit_flush_hourly(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Flush the hourly queue and return the stored hourly totals."""
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    rollup.flush("hourly")
    return rollup.totals("hourly").drop(GRAIN_COLUMN)


def commit_flush_cascade(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Drain the hourly, daily and monthly queues in order and return all stored totals."""
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    rollup.flush()
    return rollup.totals()


def commit_flush_propagation(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Flush the hourly queue and return the daily queue, including the propagated deltas."""
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    rollup.flush("hourly")
    return rollup.pending("daily").drop(GRAIN_COLUMN)


def commit_flush_daily_only(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Flush only the daily queue; report each grain's stored and queued commits by type and month."""
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    rollup.flush("daily")
    return compute_cascade_status(
        rollup.state(), "num_commits", ["type"], per="monthly"
    )


def commit_flush_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2024, 3, 1),
    store_path: str | None = None,
) -> DataFrame:
    """Flush only recent deltas to avoid rewriting old months; report stored and queued commits."""
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    rollup.flush(since=since)
    return compute_cascade_status(
        rollup.state(), "num_commits", ["type"], per="monthly"
    )


def commit_flush_statistics(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Flush each grain separately, twice; report inserts, updates and consumed deltas per attempt.

    Deltas only propagate to coarser grains, so flushing from coarsest to finest measures each
    grain in its initial state.
    """
    rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    reports = [
        {"attempt": attempt, **report._asdict()}
        for level in reversed(rollup.definition.in_order())
        for attempt in (1, 2)
        for report in rollup.flush(level)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(reports)).selectExpr(
        GRAIN_COLUMN, "CAST(attempt AS INT)", "flushed", "inserts", "updates", "prunes"
    )


def flush_crash_recovery(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Simulate a flush that crashes before commit; report hourly state before and after a retry."""
    crashed_rollup = get_or_create_commit_rollup(spark, data_dir, store_path)
    crashed_rollup.prepare_flush("hourly")
    rollup = Rollup.open(Store(spark, crashed_rollup.store.path), crashed_rollup.name)

    def get_hourly_status(phase: str) -> DataFrame:
        return compute_cascade_status(
            rollup.state("hourly"), "num_commits", ["type"], per="daily"
        ).selectExpr(
            f"'{phase}' AS phase",
            "type",
            "created_at",
            "hourly_stored AS stored_commits",
            "hourly_queued AS queued_commits",
            "hourly_stored + hourly_queued AS live_commits",
        )

    status_after_crash = get_hourly_status("stopped")
    rollup.flush("hourly")
    return status_after_crash.unionByName(get_hourly_status("recovered"))
