"""DuckDB reference queries for the exact results of :mod:`stepwell.jobs.dashboards`."""

from stepwell.jobs.shared_sql import COMMIT_VIEWS, ENRICHED_EVENTS, cut, json_text

MONTHLY_TOP_TEN = f"""
WITH {COMMIT_VIEWS}, totals AS (
    SELECT created_at, reponame, sum(num_commits)::BIGINT AS num_commits
    FROM live WHERE grain = 'monthly' AND reponame IS NOT NULL GROUP BY ALL
)
SELECT created_at,
       (row_number() OVER (PARTITION BY created_at ORDER BY num_commits DESC, reponame))::INT
           AS place,
       reponame, num_commits
FROM totals WHERE num_commits IS NOT NULL QUALIFY place <= 10
"""

DAILY_TYPE_SHARES = f"""
WITH hours AS (
    SELECT type, {cut("day")} AS day, {cut("hour")} AS hour, count(*) AS events
    FROM repo_events GROUP BY ALL
)
SELECT type, day AS created_at, (sum(events) OVER (PARTITION BY type, day))::BIGINT AS countstar,
       countstar / sum(events) OVER (PARTITION BY day) AS day_share,
       hour AS peak_hour, events AS peak_count
FROM hours QUALIFY row_number() OVER (PARTITION BY type, day ORDER BY events DESC, hour) = 1
"""

GAP_FILLED_HOURS = f"""
WITH hours AS (
    SELECT type, {cut("hour")} AS hour, count(*) AS events FROM repo_events GROUP BY ALL
), grid AS (
    SELECT type,
           unnest(range(TIMESTAMP '2023-10-31', TIMESTAMP '2024-03-28', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT type FROM repo_events)
)
SELECT type, hour AS created_at, coalesce(events, 0) AS countstar,
       (sum(countstar) OVER (PARTITION BY type ORDER BY hour ROWS 23 PRECEDING))::BIGINT
           AS trailing_24h
FROM grid LEFT JOIN hours USING (type, hour) QUALIFY hour >= '2023-11-01'
"""

RUNNING_COMMITS = f"""
WITH {COMMIT_VIEWS}, totals AS (
    SELECT reponame, created_at, sum(num_commits)::BIGINT AS num_commits
    FROM live WHERE grain = 'daily' GROUP BY ALL
)
SELECT *,
       (sum(num_commits) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS commits_7d,
       (sum(num_commits) OVER days)::BIGINT AS running_commits
FROM totals WHERE num_commits IS NOT NULL
WINDOW days AS (PARTITION BY reponame ORDER BY created_at)
"""

OWNER_GROWTH = f"""
WITH {COMMIT_VIEWS}, totals AS (
    SELECT string_split(reponame, '/')[1] AS owner, created_at,
           sum(num_commits)::BIGINT AS num_commits
    FROM live WHERE grain = 'monthly' AND num_commits IS NOT NULL GROUP BY ALL
)
SELECT later.*, earlier.num_commits AS previous_commits,
       CASE WHEN earlier.num_commits > 0
            THEN (later.num_commits - earlier.num_commits) / earlier.num_commits END AS growth
FROM totals later LEFT JOIN totals earlier
ON later.owner IS NOT DISTINCT FROM earlier.owner
AND later.created_at = earlier.created_at + INTERVAL 1 MONTH
"""

DAILY_PUSH_METRICS = f"""
WITH {ENRICHED_EVENTS}
SELECT {cut("day")} AS created_at, count(*) AS pushes, sum(commits)::BIGINT AS num_commits,
       count(DISTINCT reponame) AS active_repos, sum(commits) / count(*) AS commits_per_push
FROM named_events WHERE type = 'PushEvent' GROUP BY ALL
"""

COMMITS_IN_RANGE = f"""
WITH {ENRICHED_EVENTS}
SELECT type, reponame, sum(commits)::BIGINT AS num_commits FROM named_events
WHERE created_at >= '2023-11-20 07:00' AND created_at < '2024-03-12 18:00' GROUP BY ALL
"""

ACTIVITY_SPIKES = f"""
WITH {ENRICHED_EVENTS}, days AS (
    SELECT reponame, {cut("day")} AS created_at, count(*) AS countstar
    FROM named_events WHERE reponame IS NOT NULL GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.countstar), 0)::BIGINT AS prior_events
FROM days today LEFT JOIN days earlier
ON today.reponame = earlier.reponame
AND date_diff('day', earlier.created_at, today.created_at) BETWEEN 1 AND 28
WHERE today.countstar >= 5
AND today.created_at >= (SELECT min(created_at)::DATE + 28 FROM repo_events)
GROUP BY ALL HAVING today.countstar * 28 > prior_events * 10
"""

COMMIT_TRENDS = f"""
WITH {ENRICHED_EVENTS}, numbered AS (
    SELECT *, created_at::DATE - min(created_at::DATE) OVER () AS day FROM named_events
), days AS (
    SELECT reponame, day, sum(commits) AS commits FROM numbered GROUP BY ALL
), grid AS (
    SELECT reponame, active_days, unnest(range((SELECT max(day) + 1 FROM days))) AS day
    FROM (SELECT reponame, count(*) FILTER (commits > 0) AS active_days FROM days GROUP BY ALL)
    WHERE reponame IS NOT NULL AND active_days >= 5
)
SELECT reponame, active_days, regr_slope(coalesce(commits, 0), day) AS slope,
       regr_intercept(coalesce(commits, 0), day) AS intercept
FROM grid LEFT JOIN days USING (reponame, day) GROUP BY ALL
"""

RENAME_FAMILIES = f"""
WITH RECURSIVE {COMMIT_VIEWS}, renames AS (
    SELECT {json_text("old_row.repo", "name")} AS old_name,
           {json_text("new_row.repo", "name")} AS new_name
    FROM event_changes WHERE op = 'UPDATE' AND old_name <> new_name
), links AS (
    SELECT old_name AS one, new_name AS other FROM renames
    UNION SELECT new_name, old_name FROM renames
), reachable AS (
    SELECT one AS reponame, one AS relative FROM links
    UNION SELECT reponame, other FROM reachable JOIN links ON relative = one
), members AS (
    SELECT reponame, min(relative) AS family, count(*) AS family_size FROM reachable GROUP BY ALL
), totals AS (
    SELECT reponame, sum(num_commits) AS commits FROM live WHERE grain = 'monthly' GROUP BY ALL
)
SELECT members.*, coalesce(sum(commits) OVER (PARTITION BY family), 0)::BIGINT AS family_commits
FROM members LEFT JOIN totals USING (reponame)
"""

FORK_TREES = f"""
WITH RECURSIVE {ENRICHED_EVENTS}, parents AS (
    SELECT {json_text("payload", "forkee.full_name")} AS child, reponame AS parent
    FROM named_events WHERE type = 'ForkEvent' AND child <> parent
    QUALIFY row_number() OVER (PARTITION BY child ORDER BY created_at, id) = 1
), tree AS (
    SELECT DISTINCT parent AS root_repo, parent AS reponame, 0 AS steps
    FROM parents WHERE parent NOT IN (SELECT child FROM parents)
    UNION ALL SELECT root_repo, child, steps + 1 FROM tree JOIN parents ON reponame = parent
), totals AS (
    SELECT reponame, sum(commits) AS commits FROM named_events GROUP BY ALL
)
SELECT root_repo, count(*) - 1 AS forks, max(steps) AS depth,
       coalesce(sum(commits), 0)::BIGINT AS num_commits
FROM tree LEFT JOIN totals USING (reponame) GROUP BY ALL
"""
