"""Jobs that backfill a rollup from the event table and then apply the change feed incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.events import ACTOR_LOGIN, COMMITS, ORG_LOGIN
from stepwell.jobs.inputs import get_or_backfill_rollup
from stepwell.operators.aggregate import compute_net_deltas
from stepwell.operators.changes import to_signed_rows
from stepwell.operators.history import apply_changes_to_table, filter_valid_changes
from stepwell.operators.transactions import find_aborted_transactions, split_by_outcome
from stepwell.operators.views import compute_measure_breakdown
from stepwell.plans.definition import RollupDefinition
from stepwell.plans.flush_policy import FlushSchedule
from stepwell.plans.measures import Average, Count, Sum
from stepwell.plans.presets import COMMITS_BY_REPO, COUNTS_BY_TYPE, DAY_MONTH
from stepwell.sources.tables import read_table
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Batch, Store

STAGGERED_FLUSHES = {"hourly": 2, "daily": 2, "monthly": 2}
"""Flush the hourly grain every second batch, daily every fourth and monthly every eighth."""


def type_counts_maintain(
    spark: SparkSession,
    data_dir: str,
    *,
    flush_every: FlushSchedule = 3,
    store_path: str | None = None,
) -> DataFrame:
    """Maintain hourly, daily and monthly counts by type, retaining empty groups as zeros."""
    return _catch_up_rollup(
        spark, data_dir, COUNTS_BY_TYPE, store_path, flush_every
    ).views()


def repo_commits_maintain(
    spark: SparkSession,
    data_dir: str,
    *,
    flush_every: FlushSchedule = STAGGERED_FLUSHES,
    store_path: str | None = None,
) -> DataFrame:
    """Maintain commit totals by type and repository, with a separate flush interval per grain."""
    return _catch_up_rollup(
        spark, data_dir, COMMITS_BY_REPO, store_path, flush_every
    ).views()


def repo_commits_live_groups(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Maintain commit totals, dropping empty groups to match a full recompute of current rows."""
    definition = replace(COMMITS_BY_REPO, keep_empty=False)
    return _catch_up_rollup(spark, data_dir, definition, store_path).views()


def several_measures_maintain(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Maintain two counts, a sum and an average per organization in a single rollup."""
    definition = RollupDefinition(
        name="by_org",
        keys={"org_login": ORG_LOGIN},
        bucket="created_at",
        levels=DAY_MONTH,
        measures={
            "countstar": Count(),
            "sized_events": Count(COMMITS),
            "num_commits": Sum(COMMITS),
            "avg_commits": Average(COMMITS),
        },
    )
    return _catch_up_rollup(spark, data_dir, definition, store_path).views()


def rollup_added_mid_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_batch: int = 4,
    store_path: str | None = None,
) -> DataFrame:
    """Backfill monthly counts by actor from a table snapshot, then apply later change batches.

    ``backfilled`` is each group's count in the snapshot and ``countstar`` is its current count.
    """
    definition = RollupDefinition(
        name="by_actor",
        keys={"actor_login": ACTOR_LOGIN},
        bucket="created_at",
        levels={"monthly": "month"},
        measures={"countstar": Count()},
        keep_empty=True,
    )
    changes = filter_valid_changes(read_table(spark, data_dir, "event_changes"))
    snapshot = apply_changes_to_table(
        read_table(spark, data_dir, "repo_events"),
        changes.where(f"batch_no <= {snapshot_batch}"),
    )
    store = Store(spark, store_path)
    last_applied_batch = Batch(snapshot_batch)
    rollup = Rollup.create(
        store, definition, snapshot, source_holds=last_applied_batch, exist_ok=True
    )
    rollup.apply_batches(changes)
    return compute_measure_breakdown(rollup.state(), "countstar").selectExpr(
        "actor_login",
        "created_at",
        "coalesce(stored, 0) AS backfilled",
        "live AS countstar",
    )


def truncate_aborts_transaction(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Maintain daily counts by type, excluding transactions that tried to truncate the table.

    ``withheld`` is the net delta those transactions would have applied to each group.
    """
    definition = replace(COUNTS_BY_TYPE, levels={"daily": "day"})
    store = Store(spark, store_path)
    rollup = Rollup.create(
        store, definition, read_table(spark, data_dir, "repo_events")
    )
    changes = read_table(spark, data_dir, "event_changes")
    aborted_transactions = store.append(
        "aborted-transactions", find_aborted_transactions(changes)
    )
    committed_changes, aborted_changes = split_by_outcome(changes, aborted_transactions)
    rollup.apply(committed_changes)
    aborted_deltas = compute_net_deltas(
        to_signed_rows(aborted_changes), definition
    ).selectExpr("type", "created_at", "countstar AS withheld")
    return (
        rollup.view("daily")
        .unionByName(aborted_deltas, allowMissingColumns=True)
        .groupBy("type", "created_at")
        .agg(
            F.expr("coalesce(sum(countstar), 0) AS countstar"),
            F.expr("coalesce(sum(withheld), 0) AS withheld"),
        )
    )


def type_counts_reconcile(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Reconcile counts maintained from the change feed's row images with the table's actual rows.

    ``maintained`` is each month's count before reconciliation and ``countstar`` is the corrected
    count.
    """
    rollup = _catch_up_rollup(spark, data_dir, COUNTS_BY_TYPE, store_path)
    rollup.flush()
    events = read_table(spark, data_dir, "repo_events")
    rollup.reconcile(
        apply_changes_to_table(events, read_table(spark, data_dir, "event_changes"))
    )
    return compute_measure_breakdown(
        rollup.state(), "countstar", ["monthly"]
    ).selectExpr(
        "type",
        "created_at",
        "coalesce(stored, 0) AS maintained",
        "coalesce(queued, 0) AS correction",
        "live AS countstar",
    )


def _catch_up_rollup(
    spark: SparkSession,
    data_dir: str,
    definition: RollupDefinition,
    store_path: str | None,
    flush_every: FlushSchedule | None = None,
) -> Rollup:
    rollup = get_or_backfill_rollup(spark, data_dir, definition, store_path)
    rollup.apply_batches(read_table(spark, data_dir, "event_changes"), flush_every)
    return rollup
