"""Line validation and per-file load outcomes. Loading a file is all-or-nothing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import literal
from stepwell.sources.archive_lines import NUL_ESCAPE_REASON, parse_lines
from stepwell.sources.gzip_lines import DAMAGED

COUNT_COLUMNS = ("loaded_rows", "skipped_lines", "discarded_lines")


def validate_lines(
    lines_df: DataFrame, checks: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse lines and apply ``checks``, a mapping of check names to failure conditions.

    An otherwise valid event gets the name of the first check it fails as its ``reason``.
    """
    parsed_df = parse_lines(lines_df)
    if not checks:
        return parsed_df
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in checks.items()
    )
    return parsed_df.withColumn("reason", F.expr(f"coalesce(reason, CASE {cases} END)"))


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines with ``reason``, ``field`` and a ``rejects_file`` flag."""
    return (
        parse_lines(lines_df)
        .where("reason IS NOT NULL")
        .selectExpr(
            *lines_df.columns,
            "reason",
            "field",
            f"reason <> '{NUL_ESCAPE_REASON}' AS rejects_file",
        )
    )


def add_file_outcomes(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add ``status``, :data:`COUNT_COLUMNS` and ``error`` to each file, based on its parsed lines.

    The status is ``damaged``, ``rejected`` or ``loaded``. The error describes the file's corruption
    or the first line that caused its rejection.
    """
    reason_counts_df = parsed_df.groupBy("file_name", "reason", "field").agg(
        F.expr("count(1) AS lines"), F.expr("min(line_id) AS first_line")
    )
    rejects_file = f"reason <> '{NUL_ESCAPE_REASON}'"
    error_expr = "concat_ws(': ', reason, field)"
    file_stats_df = reason_counts_df.groupBy("file_name").agg(
        F.expr(f"sum(lines) FILTER (WHERE reason = '{NUL_ESCAPE_REASON}') AS skipped"),
        F.expr(f"sum(lines) FILTER (WHERE reason IS NULL OR {rejects_file}) AS others"),
        F.expr(
            f"min_by({error_expr}, first_line) FILTER (WHERE {rejects_file}) AS fault"
        ),
    )
    status_expr = "if(intact, if(fault IS NULL, 'loaded', 'rejected'), 'damaged')"
    corruption_error_expr = (
        "damage" if "damage" in files_df.columns else literal(DAMAGED)
    )
    return files_df.join(file_stats_df, "file_name", "left").selectExpr(
        *files_df.columns,
        f"{status_expr} AS status",
        "if(intact AND fault IS NULL, coalesce(others, 0), 0) AS loaded_rows",
        "if(intact, coalesce(skipped, 0), 0) AS skipped_lines",
        "if(intact AND fault IS NOT NULL, others, 0) AS discarded_lines",
        f"if(intact, fault, {corruption_error_expr}) AS error",
    )
