"""Row-level history operations on a change data capture (CDC) feed.

These functions require a ``row_id`` column in the feed. Changes are ordered by ``batch_no``, then
by the unique ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.digest import row_hash
from stepwell.functions.sqltext import quoted
from stepwell.operators.changes import REJECTION_REASON_SQL, filter_applicable_changes
from stepwell.operators.skew import with_lag

_CHANGE_POSITION_SQL = "struct(batch_no, change_id)"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the applicable changes that have a non-null ``row_id``."""
    return filter_applicable_changes(changes).where("row_id IS NOT NULL")


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that :func:`filter_valid_changes` rejects, each with a ``reason``."""
    reason_sql = (
        f"coalesce({REJECTION_REASON_SQL}, if(row_id IS NULL, 'missing_row_id', NULL))"
    )
    return changes.selectExpr("*", f"{reason_sql} AS reason").where(
        "reason IS NOT NULL"
    )


def to_row_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to row versions with feed position, ``is_deleted`` and ``new_row``."""
    return filter_valid_changes(changes).selectExpr(
        "row_id",
        "batch_no",
        "change_id",
        "op = 'DELETE' AS is_deleted",
        "if(op = 'DELETE', NULL, new_row) AS new_row",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate :func:`to_row_versions` output to each row's latest version, in any input order."""
    latest_sql = f"max_by(struct(batch_no, change_id, is_deleted, new_row), {_CHANGE_POSITION_SQL}) AS version"
    return (
        versions.groupBy("row_id").agg(F.expr(latest_sql)).select("row_id", "version.*")
    )


def get_surviving_rows(latest_versions: DataFrame) -> DataFrame:
    """Return the rows whose latest version is not a delete, in the table's schema."""
    return latest_versions.where("NOT is_deleted").selectExpr(
        "row_id AS id", "new_row.*"
    )


def apply_changes_to_table(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each row's latest change, as an upsert or a delete, to a table keyed by ``id``."""
    unchanged_df = table.join(
        filter_valid_changes(changes).selectExpr("row_id AS id").distinct(),
        "id",
        "left_anti",
    )
    return unchanged_df.unionByName(
        get_surviving_rows(get_latest_versions(to_row_versions(changes)))
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each row's changes into one: ``row_id``, ``op``, ``changes`` and both row images.

    ``op`` is ``NONE`` for a row that was inserted and later deleted. Excluding those rows, the
    result is a change feed with the same net effect as the input.
    """
    collapsed_df = (
        filter_valid_changes(changes)
        .groupBy("row_id")
        .agg(
            F.expr("count(1) AS changes"),
            F.expr(
                f"min_by(if(op = 'INSERT', NULL, old_row), {_CHANGE_POSITION_SQL}) AS old_row"
            ),
            F.expr(
                f"max_by(if(op = 'DELETE', NULL, new_row), {_CHANGE_POSITION_SQL}) AS new_row"
            ),
        )
    )
    op_sql = """CASE
        WHEN old_row IS NULL AND new_row IS NULL THEN 'NONE'
        WHEN old_row IS NULL THEN 'INSERT'
        WHEN new_row IS NULL THEN 'DELETE'
        ELSE 'UPDATE'
    END"""
    return collapsed_df.selectExpr(
        "row_id", f"{op_sql} AS op", "changes", "old_row", "new_row"
    )


def audit_images(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each valid change against the row's prior state and return a ``verdict`` for it.

    Verdicts are ``duplicate_insert``, ``unknown_row``, ``stale_image``, ``no_change`` and ``ok``.
    Rows are hashed before shuffling, so shuffle size does not depend on payload size.
    """
    fields = [quoted(name) for name in changes.schema["new_row"].dataType.names]
    old_hash, new_hash = (
        row_hash([f"{image}.{name}" for name in fields])
        for image in ("old_row", "new_row")
    )
    hashed_changes_df = filter_valid_changes(changes).selectExpr(
        "row_id",
        "batch_no",
        "change_id",
        "op",
        f"if(op = 'INSERT', NULL, {old_hash}) AS claimed",
        f"if(op = 'DELETE', NULL, {new_hash}) AS outcome",
    )
    # Change ids are unique, so each of the two inner tiers has at most 65,536 rows per window.
    sort_tiers = [["batch_no", "change_id >> 32"], ["change_id >> 16"], ["change_id"]]
    lagged_df = with_lag(
        hashed_changes_df,
        "previous",
        "struct(outcome)",
        group="row_id",
        order=sort_tiers,
    )
    # Only a row's first change needs the table lookup. Later changes use a hashed join key to
    # avoid skew and ignore any match.
    join_condition = F.expr("id = if(previous IS NULL, row_id, xxhash64(change_id))")
    table_hashes_df = table.selectExpr("id", f"{row_hash(fields)} AS stored")
    with_prior_df = lagged_df.join(table_hashes_df, join_condition, "left").selectExpr(
        "*", "if(previous IS NULL, stored, previous.outcome) AS prior"
    )
    verdict_sql = """CASE
        WHEN op = 'INSERT' THEN if(prior IS NULL, 'ok', 'duplicate_insert')
        WHEN prior IS NULL THEN 'unknown_row'
        WHEN claimed <> prior THEN 'stale_image'
        WHEN claimed = outcome THEN 'no_change'
        ELSE 'ok'
    END"""
    return with_prior_df.selectExpr(
        "change_id", "batch_no", "row_id", "op", f"{verdict_sql} AS verdict"
    )
