"""DuckDB reference queries for the results of :mod:`stepwell.jobs.flushing`."""

from stepwell.jobs.shared_sql import COMMIT_STATE, COMMIT_VIEWS, cut

LIVE_VIEWS = f"WITH {COMMIT_VIEWS} SELECT * FROM live"

PUSHES_IN_RANGE = f"""
WITH {COMMIT_VIEWS}
SELECT reponame, created_at, num_commits FROM live
WHERE grain = 'daily' AND type = 'PushEvent' AND created_at BETWEEN '2024-03-20' AND '2024-03-30'
"""

PENDING_GROUPS = f"""
WITH {COMMIT_STATE}
SELECT grain, type, reponame, created_at, bool_or(stored) AS does_exist,
       (sum(commits) FILTER (stored))::BIGINT AS old_commits,
       (sum(commits) FILTER (NOT stored))::BIGINT AS net_diff, sum(commits)::BIGINT AS new_commits
FROM state GROUP BY ALL HAVING NOT bool_and(stored)
"""

FLUSHED_HOURS = f"""
WITH {COMMIT_STATE}
SELECT type, reponame, created_at, sum(commits)::BIGINT AS num_commits
FROM state WHERE grain = 'hourly' GROUP BY ALL
"""

DRAINED_TOTALS = f"""
WITH {COMMIT_STATE}
SELECT grain, type, reponame, created_at, sum(commits)::BIGINT AS num_commits
FROM (
    SELECT grain, type, reponame, created_at, commits
    FROM state WHERE grain IN ('hourly', 'daily', 'monthly')
    UNION ALL
    SELECT 'daily', type, reponame, {cut("day")}, commits
    FROM state WHERE NOT stored AND grain = 'hourly'
    UNION ALL
    SELECT 'monthly', type, reponame, {cut("month")}, commits
    FROM state WHERE NOT stored AND grain IN ('hourly', 'daily')
)
GROUP BY ALL
"""

DAILY_QUEUE_AFTER_HOURLY_FLUSH = f"""
SELECT type, reponame, if(grain = 'hourly', {cut("day")}, created_at) AS created_at,
       sum(num_commits_diff)::BIGINT AS num_commits_diff
FROM commit_queue WHERE grain IN ('hourly', 'daily') GROUP BY ALL
"""

STATE_AFTER_DAILY_FLUSH = f"""
WITH {COMMIT_STATE}
SELECT type, {cut("month")} AS created_at,
       coalesce(sum(commits) FILTER (stored AND grain = 'hourly'), 0)::BIGINT AS hourly_stored,
       coalesce(sum(commits) FILTER (grain = 'daily'), 0)::BIGINT AS daily_stored,
       coalesce(sum(commits) FILTER (stored AND grain = 'monthly'), 0)::BIGINT AS monthly_stored,
       coalesce(sum(commits) FILTER (NOT stored AND grain = 'hourly'), 0)::BIGINT AS hourly_queued,
       0::BIGINT AS daily_queued,
       coalesce(sum(commits) FILTER (NOT stored AND grain <> 'hourly'), 0)::BIGINT AS monthly_queued
FROM state WHERE grain IN ('hourly', 'daily', 'monthly') GROUP BY ALL
"""

STATE_AFTER_RECENT_FLUSH = f"""
WITH {COMMIT_STATE}, placed AS (
    SELECT *, coalesce(commits, 0) AS n, NOT stored AND created_at >= '2024-03-01' AS merged,
           NOT stored AND NOT merged AS late
    FROM state WHERE grain IN ('hourly', 'daily', 'monthly')
)
SELECT type, {cut("month")} AS created_at,
       sum(if(grain = 'hourly' AND NOT late, n, 0))::BIGINT AS hourly_stored,
       sum(if(grain = 'daily' AND stored OR grain <> 'monthly' AND merged, n, 0))::BIGINT
           AS daily_stored,
       sum(if(grain = 'monthly' AND stored OR merged, n, 0))::BIGINT AS monthly_stored,
       sum(if(grain = 'hourly' AND late, n, 0))::BIGINT AS hourly_queued,
       sum(if(grain = 'daily' AND late, n, 0))::BIGINT AS daily_queued,
       sum(if(grain = 'monthly' AND late, n, 0))::BIGINT AS monthly_queued
FROM placed GROUP BY ALL
"""

FLUSH_STATISTICS = f"""
WITH {COMMIT_STATE}, pending AS (
    SELECT grain, 1 AS attempt, bool_or(stored) AS is_stored, count(*) FILTER (NOT stored) AS deltas
    FROM state GROUP BY grain, type, reponame, created_at HAVING deltas > 0
), attempts AS (
    SELECT grain, unnest([1, 2]) AS attempt
    FROM unnest(['hourly', 'daily', 'monthly']) grains(grain)
)
SELECT grain, attempt, count(deltas) > 0 AS flushed, count(*) FILTER (NOT is_stored) AS inserts,
       count(*) FILTER (is_stored) AS updates, coalesce(sum(deltas), 0)::BIGINT AS prunes
FROM attempts LEFT JOIN pending USING (grain, attempt) GROUP BY ALL
"""

HOURS_BEFORE_AND_AFTER_FLUSH = f"""
WITH {COMMIT_STATE}, daily AS (
    SELECT type, {cut("day")} AS created_at,
           coalesce(sum(commits) FILTER (stored), 0)::BIGINT AS stored_commits,
           coalesce(sum(commits) FILTER (NOT stored), 0)::BIGINT AS queued_commits,
           coalesce(sum(commits), 0)::BIGINT AS live_commits
    FROM state WHERE grain = 'hourly' GROUP BY ALL
)
SELECT 'stopped' AS phase, * FROM daily
UNION ALL
SELECT 'recovered', type, created_at, live_commits, 0, live_commits FROM daily
"""
