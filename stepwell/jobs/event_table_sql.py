"""DuckDB reference queries for the results of :mod:`stepwell.jobs.event_table`."""

from stepwell.jobs.shared_sql import (
    COMMITS,
    ENRICHED_EVENTS,
    REPO_NAME,
    VALID_CHANGES,
    union_by_grain,
    cut,
)

MERGED_EVENTS = f"""
WITH {VALID_CHANGES}, deciding AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_no DESC, change_id DESC) = 1
)
SELECT * FROM repo_events WHERE id NOT IN (SELECT row_id FROM deciding)
UNION ALL
SELECT row_id, unnest(new_row) FROM deciding WHERE op <> 'DELETE'
"""

COMMITS_OF_MERGED_EVENTS = f"WITH merged AS ({MERGED_EVENTS})" + union_by_grain(f"""
SELECT $grain AS grain, type, {REPO_NAME} AS reponame, $bucket AS created_at,
       sum({COMMITS})::BIGINT AS num_commits
FROM merged GROUP BY ALL""")

DUPLICATE_EVENTS = """
SELECT github_id, count(*) AS copies,
       count(DISTINCT (type, public, created_at, actor, repo, org, payload)) AS versions,
       min(id) AS first_id, max(id) AS last_id
FROM repo_events GROUP BY ALL HAVING count(*) > 1
"""

DEDUPLICATED_DAILY_COUNTS = f"""
SELECT type, {cut("day")} AS created_at, count(*) FILTER (is_first) AS countstar,
       count(*) FILTER (NOT is_first) AS removed_rows
FROM (SELECT *, id = min(id) OVER (PARTITION BY github_id) AS is_first FROM repo_events)
GROUP BY ALL
"""

RETAINED_MONTHLY_COMMITS = f"""
WITH {ENRICHED_EVENTS}
SELECT type, reponame, {cut("month")} AS created_at, sum(commits)::BIGINT AS num_commits
FROM named_events WHERE named_events.created_at >= '2023-12-15' GROUP BY ALL
"""
