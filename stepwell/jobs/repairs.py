"""Jobs that audit, repair and compact the existing state of the commit rollup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stepwell.jobs.inputs import get_or_create_rollup_from_state, read_commit_state
from stepwell.operators.repair import (
    find_level_mismatches,
    merge_duplicate_groups,
    tier_by_age,
)
from stepwell.operators.views import compute_measure_breakdown
from stepwell.sources.tables import SCHEMAS, table_path
from stepwell.storage.store import Store

_GROUP_KEYS = ("grain", "type", "reponame", "created_at")


def cascade_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups where a coarser level does not match its source level."""
    return find_level_mismatches(
        read_commit_state(spark, data_dir), "num_commits"
    ).selectExpr(
        *_GROUP_KEYS,
        "expected AS expected_commits",
        "found AS found_commits",
        "expected - found AS missing_commits",
    )


def cascade_rebuild(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Rebuild daily and monthly totals from hourly totals; return the stored and live values."""
    rollup = get_or_create_rollup_from_state(
        read_commit_state(spark, data_dir), store_path
    )
    rollup.rebuild()
    return compute_measure_breakdown(
        rollup.state(), "num_commits", ["daily", "monthly"]
    ).selectExpr(*_GROUP_KEYS, "stored AS stored_commits", "live AS live_commits")


def commit_queue_compaction(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Compact the queue to one net row per group; ``queue_rows`` counts the merged rows."""
    store = _create_store_with_table_copy(spark, data_dir, "commit_queue", store_path)
    state = read_commit_state(spark, data_dir)
    compacted_df = merge_duplicate_groups(state.queue, state.definition).selectExpr(
        *_GROUP_KEYS, "num_commits AS num_commits_diff", "merged_rows AS queue_rows"
    )
    return store.replace("commit_queue", compacted_df)


def stored_totals_merge_repeats(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Rewrite the totals with one row per group, and return the groups that had duplicates."""
    store = _create_store_with_table_copy(spark, data_dir, "commit_totals", store_path)
    state = read_commit_state(spark, data_dir)
    merged_df = merge_duplicate_groups(state.totals, state.definition).selectExpr(
        *_GROUP_KEYS, "merged_rows AS stored_rows", "num_commits"
    )
    return store.replace("commit_totals", merged_df).where("stored_rows > 1")


def rollup_age_tiering(
    spark: SparkSession,
    data_dir: str,
    *,
    hours_from: datetime = datetime(2024, 3, 1),
    days_from: datetime = datetime(2024, 1, 1),
    store_path: str | None = None,
) -> DataFrame:
    """Downsample the hourly level by age: hourly for recent data, then daily, then monthly."""
    tiered_df = tier_by_age(
        read_commit_state(spark, data_dir), {"daily": hours_from, "monthly": days_from}
    )
    return Store(spark, store_path).replace("tiered-commit-totals", tiered_df)


def _create_store_with_table_copy(
    spark: SparkSession, data_dir: str, table: str, store_path: str | None
) -> Store:
    store = Store(spark, store_path)
    with store.begin() as txn:
        txn.drop(txn.base.parts(table))
        txn.add(store.share(table, SCHEMAS[table], table_path(data_dir, table)))
    return store
