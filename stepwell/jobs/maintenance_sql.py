"""DuckDB reference queries for the results of :mod:`stepwell.jobs.maintenance`."""

from stepwell.jobs.event_table_sql import MERGED_EVENTS
from stepwell.jobs.shared_sql import (
    DAY_MONTH_GRAINS,
    SIGNED_HISTORY,
    VALID_CHANGES,
    union_by_grain,
    cut,
    select_change_images,
    json_text,
)

NET_COUNTS_BY_TYPE = f"WITH {SIGNED_HISTORY}" + union_by_grain("""
SELECT $grain AS grain, type, $bucket AS created_at, sum(sign)::BIGINT AS countstar
FROM history GROUP BY ALL""")

NET_COMMITS_BY_REPO = f"WITH {SIGNED_HISTORY}" + union_by_grain("""
SELECT $grain AS grain, type, reponame, $bucket AS created_at,
       sum(sign * commits)::BIGINT AS num_commits
FROM history GROUP BY ALL""")

COMMITS_OF_LIVE_GROUPS = f"WITH {SIGNED_HISTORY}" + union_by_grain("""
SELECT $grain AS grain, type, reponame, $bucket AS created_at,
       CASE WHEN sum(sign) FILTER (commits IS NOT NULL) > 0
            THEN sum(sign * commits)::BIGINT END AS num_commits
FROM history GROUP BY ALL HAVING sum(sign) > 0""")

MEASURES_BY_ORG = f"WITH {SIGNED_HISTORY}" + union_by_grain(
    f"""
    SELECT $grain AS grain, {json_text("org", "login")} AS org_login, $bucket AS created_at,
           sum(sign)::BIGINT AS countstar,
           sum(if(commits IS NULL, 0, sign))::BIGINT AS sized_events,
           CASE WHEN sized_events > 0 THEN sum(sign * commits)::BIGINT END AS num_commits,
           num_commits / sized_events AS avg_commits
    FROM history GROUP BY 1, 2, 3 HAVING sum(sign) > 0""",
    DAY_MONTH_GRAINS,
)

COUNTS_BY_ACTOR_FROM_SNAPSHOT = f"""
WITH {VALID_CHANGES}, early AS (
    SELECT * FROM usable WHERE batch_no <= 4
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_no DESC, change_id DESC) = 1
), counted AS (
    SELECT actor, created_at, 1 AS in_snapshot, 1 AS sign
    FROM repo_events WHERE id NOT IN (SELECT row_id FROM early)
    UNION ALL
    SELECT new_row.actor, new_row.created_at, 1, 1 FROM early WHERE op <> 'DELETE'
    UNION ALL
    SELECT actor, created_at, 0, sign FROM ({select_change_images("usable")}) WHERE batch_no > 4
)
SELECT {json_text("actor", "login")} AS actor_login, {cut("month")} AS created_at,
       sum(in_snapshot)::BIGINT AS backfilled, sum(sign)::BIGINT AS countstar
FROM counted GROUP BY ALL
"""

COUNTS_WITHOUT_ABORTED = f"""
WITH {SIGNED_HISTORY}, aborted AS (
    SELECT DISTINCT txn_id, true AS is_aborted FROM event_changes WHERE op = 'TRUNCATE'
)
SELECT type, {cut("day")} AS created_at, sum(if(is_aborted, 0, sign))::BIGINT AS countstar,
       sum(if(is_aborted, sign, 0))::BIGINT AS withheld
FROM history LEFT JOIN aborted USING (txn_id) GROUP BY ALL
"""

RECONCILED_COUNTS = f"""
WITH {SIGNED_HISTORY}, counted AS (
    SELECT type, created_at, sign AS from_images, 0 AS from_rows FROM history
    UNION ALL
    SELECT type, created_at, 0, 1 FROM ({MERGED_EVENTS})
)
SELECT type, {cut("month")} AS created_at, sum(from_images)::BIGINT AS maintained,
       sum(from_rows - from_images)::BIGINT AS correction, sum(from_rows)::BIGINT AS countstar
FROM counted GROUP BY ALL
"""
