"""Jobs on hourly archives whose listing and lines are at hand as tables.

For a folder of gzip files, see :func:`stepwell.ingest.loader.load_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.events import REPO_NAME
from stepwell.ingest.loader import ArchiveLoader
from stepwell.ingest.outcomes import get_invalid_lines, add_file_outcomes
from stepwell.ingest.reports import summarize_growth_by_day, build_hourly_report
from stepwell.jobs.inputs import (
    FIRST_DAY,
    LAST_DAY,
    get_or_create_event_table,
    read_unpacked_archives,
)
from stepwell.sources.archive_lines import parse_lines
from stepwell.sources.archive_names import (
    DayRange,
    classify_listing,
    find_missing_archives,
)
from stepwell.sources.tables import JSON_FIELDS, REQUIRED_FIELDS, read_table
from stepwell.storage.store import Store


def archive_file_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Parse the hour from each listed file name and classify the file against the date range."""
    listing_df = read_table(spark, data_dir, "archive_files")
    return classify_listing(listing_df, DayRange.parse(first_day, last_day))


def archive_missing_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """List the hours in the date range whose archive has not been downloaded."""
    listing_df = read_table(spark, data_dir, "archive_files")
    return find_missing_archives(listing_df, DayRange.parse(first_day, last_day))


def archive_normalise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed events, distinguishing absent JSON fields from JSON nulls."""
    field_state_exprs = [
        f"CASE WHEN {name} IS NULL THEN 'absent' WHEN {name} = 'null' THEN 'json_null' "
        f"ELSE 'present' END AS {name}_state"
        for name in JSON_FIELDS
    ]
    return (
        parse_lines(read_table(spark, data_dir, "archive_lines"))
        .where("reason IS NULL")
        .selectExpr(
            "line_id", *REQUIRED_FIELDS, *field_state_exprs, f"{REPO_NAME} AS reponame"
        )
    )


def archive_line_quarantine(
    spark: SparkSession, data_dir: str, *, store_path: str | None = None
) -> DataFrame:
    """Quarantine lines that are skipped or reject their file, storing the raw text and reason."""
    lines_df = read_table(spark, data_dir, "archive_lines")
    return (
        Store(spark, store_path)
        .append("quarantined-lines", get_invalid_lines(lines_df))
        .drop("line")
    )


def archive_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """Report the load outcome of each hourly archive in the date range, with a total row."""
    days = DayRange.parse(first_day, last_day)
    archives = read_unpacked_archives(spark, data_dir, days)
    outcomes_df = add_file_outcomes(archives.files, parse_lines(archives.lines))
    return Store(spark, store_path).append(
        "load-reports", build_hourly_report(outcomes_df, days)
    )


def archive_append_to_events(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """Append archives to a copy of the event table, keeping duplicates, and report daily growth."""
    table = get_or_create_event_table(spark, data_dir, store_path)
    previous_last_id = table.last_id
    days = DayRange.parse(first_day, last_day)
    ArchiveLoader(table).load(read_unpacked_archives(spark, data_dir, days))
    return summarize_growth_by_day(table.read(), previous_last_id)


def archive_merge_new_events(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """Insert only new archived events into a copy of the event table and return those events."""
    loader = ArchiveLoader(
        get_or_create_event_table(spark, data_dir, store_path), new_events_only=True
    )
    inserted_df = loader.load(
        read_unpacked_archives(spark, data_dir, DayRange.parse(first_day, last_day))
    )
    return inserted_df.select("github_id", "file_name", "type", "public", "created_at")
