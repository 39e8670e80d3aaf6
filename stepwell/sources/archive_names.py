"""Parse archive file names and match them against a date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.sqltext import literal

ARCHIVE_SUFFIX = ".json.gz"

# Archives are named YYYY-MM-DD-H.json.gz: month and day are zero-padded, the hour is not.
_NAME_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})-(1?[0-9]|2[0-3])\.json\.gz\z"

FILE_HOUR_SQL = f"""(
    try_cast(regexp_extract(file_name, {literal(_NAME_PATTERN)}, 1) AS TIMESTAMP_NTZ)
    + make_dt_interval(0, try_cast(regexp_extract(file_name, {literal(_NAME_PATTERN)}, 2) AS INT))
)"""
"""SQL for the start of the hour encoded in ``file_name``; null for an invalid archive name."""


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of full days from ``first`` to ``last``; empty if ``last`` is earlier."""

    first: date
    last: date

    @classmethod
    def parse(cls, start_date: str, end_date: str) -> DayRange:
        """Parse a range from two dates in ``YYYY-MM-DD`` format."""
        return cls(date.fromisoformat(start_date), date.fromisoformat(end_date))

    @property
    def hours(self) -> int:
        """The number of hours in the range, which equals the number of expected archives."""
        return max(0, (self.last - self.first).days + 1) * 24

    def covers(self, hour_sql: str = FILE_HOUR_SQL) -> str:
        """Build a SQL predicate that checks if an hour (default: the file's) is in the range."""
        return f"CAST({hour_sql} AS DATE) BETWEEN DATE '{self.first}' AND DATE '{self.last}'"


def list_expected_archives(spark: SparkSession, day_range: DayRange) -> DataFrame:
    """Return ``file_hour`` and ``file_name`` for every hour in the range."""
    start_sql = literal(datetime.combine(day_range.first, time.min))
    hours_df = spark.range(day_range.hours, numPartitions=1).selectExpr(
        f"{start_sql} + make_dt_interval(0, CAST(id AS INT)) AS file_hour"
    )
    file_name_sql = (
        f"concat(CAST(file_hour AS DATE), '-', hour(file_hour), '{ARCHIVE_SUFFIX}')"
    )
    return hours_df.selectExpr("file_hour", f"{file_name_sql} AS file_name")


def find_missing_archives(listing_df: DataFrame, day_range: DayRange) -> DataFrame:
    """Return the expected archives whose ``file_name`` is missing from the folder listing."""
    expected_df = list_expected_archives(listing_df.sparkSession, day_range)
    return expected_df.join(listing_df, "file_name", "left_anti").select(
        "file_hour", "file_name"
    )


def classify_listing(listing_df: DataFrame, day_range: DayRange) -> DataFrame:
    """Return each file's name, hour and ``verdict``: selected, out_of_range or not_an_archive."""
    status_sql = f"""CASE
        WHEN file_hour IS NULL THEN 'not_an_archive'
        WHEN {day_range.covers("file_hour")} THEN 'selected'
        ELSE 'out_of_range'
    END"""
    file_hours_df = listing_df.selectExpr("file_name", f"{FILE_HOUR_SQL} AS file_hour")
    return file_hours_df.selectExpr("*", f"{status_sql} AS verdict")
