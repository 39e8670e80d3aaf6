"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations


def json_text(json_expr: str, field: str) -> str:
    """Build SQL to extract a top-level field as text; null if missing, JSON null or malformed."""
    return f"CASE WHEN json_valid({json_expr}) THEN json_extract_string({json_expr}, '$.{field}') END"


def as_integer(text_expr: str) -> str:
    """Build SQL to cast a plain decimal integer string to BIGINT; null for any other input."""
    return f"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN TRY_CAST({text_expr} AS BIGINT) END"


def cut(unit: str, time: str = "created_at") -> str:
    """Build SQL to truncate a timestamp to the start of a calendar unit."""
    return f"date_trunc('{unit}', {time})::TIMESTAMP"


def union_by_grain(
    template: str, grains: dict[str, str] | None = None, time: str = "created_at"
) -> str:
    """Substitute ``$grain`` and ``$bucket`` in ``template`` per grain and union the queries."""
    return "\nUNION ALL\n".join(
        template.replace("$grain", f"'{grain}'").replace("$bucket", cut(unit, time))
        for grain, unit in (grains or HOUR_DAY_MONTH_GRAINS).items()
    )


def select_change_images(change_table: str) -> str:
    """Build SQL to select added and retracted row images with change metadata and a ``sign``."""
    metadata_columns = "change_id, batch_no, txn_id, changed_at, op, row_id"
    return f"""
    SELECT {metadata_columns}, 1 AS sign, unnest(new_row) FROM {change_table}
    WHERE new_row IS NOT NULL AND (op = 'INSERT' OR op = 'UPDATE' AND old_row IS NOT NULL)
    UNION ALL
    SELECT {metadata_columns}, -1 AS sign, unnest(old_row) FROM {change_table}
    WHERE old_row IS NOT NULL AND (op = 'DELETE' OR op = 'UPDATE' AND new_row IS NOT NULL)"""


HOUR_DAY_MONTH_GRAINS = {"hourly": "hour", "daily": "day", "monthly": "month"}
DAY_MONTH_GRAINS = {"daily": "day", "monthly": "month"}

REPO_NAME = json_text("repo", "name")
COMMITS = as_integer(json_text("payload", "distinct_size"))

ENRICHED_EVENTS = f"""named_events AS (
    SELECT *, {REPO_NAME} AS reponame, {COMMITS} AS commits FROM repo_events
)"""

CHANGE_IMAGES = f"""images AS (
    SELECT *, {REPO_NAME} AS reponame, {COMMITS} AS commits FROM ({select_change_images("event_changes")})
)"""

SIGNED_HISTORY = f"""{ENRICHED_EVENTS}, {CHANGE_IMAGES}, history AS (
    SELECT *, 1 AS sign FROM named_events UNION ALL BY NAME SELECT * FROM images
)"""
"""All event rows as inserts with a null ``batch_no``, unioned with all change images."""

VALID_CHANGES = """usable AS (
    SELECT * FROM event_changes
    WHERE row_id IS NOT NULL AND (
        op = 'INSERT' AND new_row IS NOT NULL
        OR op = 'DELETE' AND old_row IS NOT NULL
        OR op = 'UPDATE' AND new_row IS NOT NULL AND old_row IS NOT NULL)
)"""

COMMIT_STATE = """state AS (
    SELECT grain, type, reponame, created_at, num_commits AS commits, true AS stored
    FROM commit_totals
    UNION ALL
    SELECT grain, type, reponame, created_at, num_commits_diff, false FROM commit_queue
)"""

_GRAIN_ORDER = "['hourly', 'daily', 'monthly']"
_GRAIN_VIEW_TEMPLATE = f"""
    SELECT $grain AS grain, type, reponame, $bucket AS created_at,
           sum(commits)::BIGINT AS num_commits
    FROM state
    WHERE state.grain = $grain OR NOT stored
        AND list_position({_GRAIN_ORDER}, state.grain) < list_position({_GRAIN_ORDER}, $grain)
    GROUP BY ALL"""

COMMIT_VIEWS = f"{COMMIT_STATE}, live AS ({union_by_grain(_GRAIN_VIEW_TEMPLATE)})"
