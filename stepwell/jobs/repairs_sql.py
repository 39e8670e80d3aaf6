"""DuckDB reference queries for the jobs in :mod:`stepwell.jobs.repairs`."""

from stepwell.jobs.shared_sql import COMMIT_STATE, DAY_MONTH_GRAINS, union_by_grain, cut

INCONSISTENT_GROUPS = f"WITH {COMMIT_STATE}" + union_by_grain(
    """
    SELECT $grain AS grain, type, reponame, $bucket AS created_at,
           coalesce(sum(commits) FILTER (state.grain <> $grain), 0)::BIGINT AS expected_commits,
           coalesce(sum(commits) FILTER (state.grain = $grain), 0)::BIGINT AS found_commits,
           expected_commits - found_commits AS missing_commits
    FROM state
    WHERE state.grain = $grain OR stored AND state.grain = if($grain = 'daily', 'hourly', 'daily')
    GROUP BY 1, 2, 3, 4 HAVING missing_commits <> 0""",
    DAY_MONTH_GRAINS,
)

REBUILT_TOTALS = f"WITH {COMMIT_STATE}" + union_by_grain(
    """
    SELECT $grain AS grain, type, reponame, $bucket AS created_at,
           (sum(commits) FILTER (stored))::BIGINT AS stored_commits,
           sum(commits)::BIGINT AS live_commits
    FROM state WHERE state.grain = 'hourly' GROUP BY ALL""",
    DAY_MONTH_GRAINS,
)

COMPACTED_QUEUE = """
SELECT grain, type, reponame, created_at, sum(num_commits_diff)::BIGINT AS num_commits_diff,
       count(*) AS queue_rows
FROM commit_queue GROUP BY ALL
"""

DUPLICATE_GROUPS = """
SELECT grain, type, reponame, created_at, count(*) AS stored_rows,
       sum(num_commits)::BIGINT AS num_commits
FROM commit_totals GROUP BY ALL HAVING count(*) > 1
"""

TIERED_TOTALS = f"""
WITH {COMMIT_STATE}, hours AS (
    SELECT type, reponame, created_at AS moment, commits FROM state WHERE grain = 'hourly'
)
SELECT CASE WHEN moment >= '2024-03-01' THEN 'hourly' WHEN moment >= '2024-01-01' THEN 'daily'
            ELSE 'monthly' END AS grain,
       type, reponame,
       CASE WHEN moment >= '2024-03-01' THEN {cut("hour", "moment")}
            WHEN moment >= '2024-01-01' THEN {cut("day", "moment")}
            ELSE {cut("month", "moment")} END AS created_at,
       sum(commits)::BIGINT AS num_commits
FROM hours GROUP BY ALL
"""
