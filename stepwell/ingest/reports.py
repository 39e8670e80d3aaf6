"""Status, throughput and row count reports for archive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.ingest.outcomes import COUNT_COLUMNS
from stepwell.sources.archive_names import DayRange, list_expected_archives

TOTAL_LABEL = "total"
"""The ``file_name`` of a report's summary row."""


def get_latest_attempts(ledger_df: DataFrame) -> DataFrame:
    """Return the latest ledger row for each file."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY file_name ORDER BY load_no DESC) AS place"
    )
    return ledger_df.selectExpr("*", row_number_expr).where("place = 1").drop("place")


def build_hourly_report(outcomes_df: DataFrame, days: DayRange) -> DataFrame:
    """Report status and line counts per hourly archive, including ``missing`` ones, and a total."""
    hourly_df = (
        list_expected_archives(outcomes_df.sparkSession, days)
        .join(outcomes_df, "file_name", "left")
        .selectExpr(
            f"""inline(array(
                struct(file_name, coalesce(status, 'missing') AS status),
                struct('{TOTAL_LABEL}' AS file_name, '{TOTAL_LABEL}' AS status)
            ))""",
            *COUNT_COLUMNS,
        )
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS
    ]
    return hourly_df.groupBy("file_name", "status").agg(*sum_exprs)


def build_throughput_report(ledger_df: DataFrame, wall_seconds: float) -> DataFrame:
    """Report rows, seconds and rows per second for a timed load, per file and in total.

    Per-file durations are task time. Files load in parallel, so the total uses wall-clock time.
    """
    files_df = ledger_df.select("file_name", "status", "loaded_rows", "seconds")
    total_df = files_df.selectExpr(
        f"'{TOTAL_LABEL}' AS file_name",
        f"'{TOTAL_LABEL}' AS status",
        "coalesce(sum(loaded_rows), 0) AS loaded_rows",
        f"CAST({wall_seconds} AS DOUBLE) AS seconds",
    )
    throughput_expr = "try_divide(loaded_rows, seconds) AS rows_per_second"
    return files_df.unionByName(total_df).selectExpr("*", throughput_expr)


def summarize_rows_by_file(events_df: DataFrame) -> DataFrame:
    """Return the row count, distinct event count and event time range for each source archive."""
    return (
        events_df.where("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.expr("count(1) AS loaded_rows"),
            F.expr("count(DISTINCT github_id) AS distinct_events"),
            F.expr("min(created_at) AS first_at"),
            F.expr("max(created_at) AS last_at"),
        )
    )


def summarize_growth_by_day(events_df: DataFrame, previous_last_id: int) -> DataFrame:
    """Count existing rows, newly loaded rows, distinct IDs and distinct events per event date."""
    return events_df.groupBy(F.expr("CAST(created_at AS DATE) AS created_date")).agg(
        F.expr(f"count_if(id <= {previous_last_id}) AS old_rows"),
        F.expr(f"count_if(id > {previous_last_id}) AS new_rows"),
        F.expr("count(DISTINCT id) AS distinct_ids"),
        F.expr("count(DISTINCT github_id) AS distinct_events"),
    )
