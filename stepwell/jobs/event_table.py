"""Jobs that modify the stored event table and keep its rollups in sync."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.sqltext import literal
from stepwell.jobs.inputs import get_or_create_event_table
from stepwell.operators.duplicates import find_redundant_row_ids, find_duplicate_events
from stepwell.plans.presets import COMMITS_BY_REPO, COUNTS_BY_TYPE
from stepwell.sources.tables import read_table


def event_table_upsert(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the event table, and return the table."""
    table = get_or_create_event_table(spark, data_dir, store_path)
    table.merge_changes(read_table(spark, data_dir, "event_changes"))
    return table.read().drop("file_name")


def event_table_commit_views(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Merge the change feed into the event table and return the attached commit rollup's views.

    The table and rollup are updated in one atomic commit. The rollup retracts the rows actually
    stored in the table, so the views are correct even when the feed's before-images are wrong.
    """
    table = get_or_create_event_table(spark, data_dir, store_path)
    rollup = table.add_rollup(replace(COMMITS_BY_REPO, keep_empty=False), exist_ok=True)
    table.merge_changes(read_table(spark, data_dir, "event_changes"))
    return rollup.views()


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events duplicated in the event table by repeated loads."""
    return find_duplicate_events(read_table(spark, data_dir, "repo_events"))


def duplicate_events_retract(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Deduplicate events, keeping the first copy; return daily event and removed-row counts."""
    table = get_or_create_event_table(spark, data_dir, store_path)
    rollup = table.add_rollup(COUNTS_BY_TYPE, exist_ok=True)
    counts_before = rollup.view("daily").withColumnRenamed("countstar", "former")
    table.delete_ids(find_redundant_row_ids(table.read()))
    rollup.flush()
    return (
        rollup.view("daily")
        .join(counts_before, ["type", "created_at"])
        .selectExpr(
            "type", "created_at", "countstar", "former - countstar AS removed_rows"
        )
    )


def event_retention_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_from: datetime = datetime(2023, 12, 15),
    store_path: str | None = None,
) -> DataFrame:
    """Expire old events from the table and the commit rollup, and return the monthly view."""
    table = get_or_create_event_table(spark, data_dir, store_path)
    rollup = table.add_rollup(replace(COMMITS_BY_REPO, keep_empty=False), exist_ok=True)
    table.delete(f"created_at < {literal(keep_from)}")
    rollup.flush()
    return rollup.view("monthly")
