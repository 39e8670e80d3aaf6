"""Input readers and setup helpers shared across jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.sqltext import literal, quoted
from stepwell.operators.views import RollupState
from stepwell.plans.definition import GRAIN_COLUMN, RollupDefinition
from stepwell.plans.presets import COMMITS_BY_REPO, DAILY_COUNTS
from stepwell.sources.archive_folder import Archives
from stepwell.sources.archive_names import DayRange
from stepwell.sources.tables import read_table, table_path
from stepwell.storage.event_table import EventTable
from stepwell.storage.rollup import Rollup
from stepwell.storage.store import Store

FIRST_DAY, LAST_DAY = "2024-03-27", "2024-04-02"
"""Default one-week date range for the archive jobs."""


def read_commit_state(spark: SparkSession, data_dir: str) -> RollupState:
    """Read the persisted commit rollup state from ``commit_totals`` and ``commit_queue``."""
    totals = read_table(spark, data_dir, "commit_totals")
    queue = read_table(spark, data_dir, "commit_queue")
    return RollupState.from_tables(COMMITS_BY_REPO, totals, queue)


def read_counter_state(spark: SparkSession, data_dir: str) -> RollupState:
    """Read the daily counter state from ``daily_counts_cached`` and ``daily_counts_queue``."""
    totals = read_table(spark, data_dir, "daily_counts_cached")
    queue = read_table(spark, data_dir, "daily_counts_queue").toDF(
        "created_date", "value_diff"
    )
    return RollupState.from_tables(DAILY_COUNTS, totals, queue)


def read_unpacked_archives(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> Archives:
    """Read archives from ``archive_files`` and ``archive_lines``, optionally filtered by day."""
    archives = Archives(
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "archive_lines"),
    )
    return archives if days is None else archives.where(days.covers())


def get_or_create_event_table(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> EventTable:
    """Return the store's event table, creating it as a copy of ``repo_events`` if missing."""
    source_path = table_path(data_dir, "repo_events")
    return EventTable.create(
        Store(spark, store_path), copy_of=source_path, exist_ok=True
    )


def get_or_backfill_rollup(
    spark: SparkSession,
    data_dir: str,
    definition: RollupDefinition,
    store_path: str | None = None,
) -> Rollup:
    """Return the rollup for ``definition``, backfilling it from ``repo_events`` if missing."""
    events = read_table(spark, data_dir, "repo_events")
    return Rollup.create(Store(spark, store_path), definition, events, exist_ok=True)


def get_or_create_rollup_from_state(
    state: RollupState, store_path: str | None
) -> Rollup:
    """Return the rollup for ``state.definition``, initializing it from ``state`` if missing."""
    return Rollup.adopt(
        Store(state.totals.sparkSession, store_path), state, exist_ok=True
    )


def get_or_create_commit_rollup(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> Rollup:
    """Return the commit rollup, which initially shares the tables of :func:`read_commit_state`."""
    paths = [table_path(data_dir, name) for name in ("commit_totals", "commit_queue")]
    return Rollup.share(
        Store(spark, store_path), COMMITS_BY_REPO, *paths, exist_ok=True
    )


def read_views(spark: SparkSession, view_names: dict[str, str]) -> DataFrame:
    """Union the views in a level-to-name mapping, adding the level as a ``grain`` column."""
    views = [
        spark.table(quoted(name)).selectExpr(f"{literal(level)} AS {GRAIN_COLUMN}", "*")
        for level, name in view_names.items()
    ]
    return reduce(DataFrame.unionByName, views)
