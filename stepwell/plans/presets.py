"""Built-in rollup definitions for the event table."""

from __future__ import annotations

from stepwell.functions.events import COMMITS, HAS_INVALID_COMMITS, REPO_NAME
from stepwell.plans.definition import RollupDefinition
from stepwell.plans.measures import Count, Sum, Touches

HOUR_DAY_MONTH = {"hourly": "hour", "daily": "day", "monthly": "month"}
DAY_MONTH = {"daily": "day", "monthly": "month"}

COUNTS_BY_TYPE = RollupDefinition(
    name="by_type",
    keys=["type"],
    bucket="created_at",
    levels=HOUR_DAY_MONTH,
    measures={"countstar": Count()},
    keep_empty=True,
    partition_unit="year",
)
"""Event count per type. A yearly partition has under 9,000 rows per type at any event volume."""

COMMITS_BY_REPO = RollupDefinition(
    name="by_type_repo",
    keys={"type": "type", "reponame": REPO_NAME},
    bucket="created_at",
    levels=HOUR_DAY_MONTH,
    measures={"num_commits": Sum(COMMITS)},
    keep_empty=True,
    checks={"commits_not_integer": HAS_INVALID_COMMITS},
)
"""New commits per event type and repository."""

DAILY_COUNTS = RollupDefinition(
    name="daily_counts",
    bucket="created_date",
    bucket_source="CAST(created_at AS DATE)",
    levels={"daily": "created_date"},
    measures={"value": Count()},
    keep_empty=True,
)
"""Event count per date, as a single-level rollup with no keys."""

ALL_TIME_COMMITS = RollupDefinition(
    name="all_time_commits",
    keys={"reponame": REPO_NAME},
    bucket="span",
    bucket_source="'all'",
    levels={"overall": "span"},
    measures={"num_commits": Sum(COMMITS)},
    keep_empty=True,
)
"""New commits per repository, in a single all-time bucket."""

LATE_CHANGES_BY_TYPE = RollupDefinition(
    name="late_by_type",
    keys=["type"],
    bucket="created_at",
    levels={"hourly": "hour"},
    measures={
        "net_events": Count(),
        "late_images": Touches("changed_at > created_at + INTERVAL 24 HOURS"),
    },
    keep_empty=True,
    partition_unit="year",
)
"""Net event count of a change feed per type and hour, and its row images over 24 hours late."""
