"""DuckDB reference queries for :mod:`stepwell.jobs.change_feed`."""

from stepwell.jobs.shared_sql import CHANGE_IMAGES, SIGNED_HISTORY, VALID_CHANGES, cut

SIGNED_DELTAS = f"""
WITH {CHANGE_IMAGES}
SELECT change_id, sign::BIGINT AS countstar_diff, type, reponame, {cut("hour")} AS created_at,
       sign * commits AS num_commits_diff
FROM images
"""

REJECTED_CHANGES = """
SELECT change_id, batch_no, txn_id, op,
       CASE WHEN op = 'TRUNCATE' THEN 'truncate'
            WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
            WHEN op IN ('INSERT', 'UPDATE') AND new_row IS NULL
              OR op IN ('UPDATE', 'DELETE') AND old_row IS NULL THEN 'missing_image' END AS reason,
       count(*) OVER (PARTITION BY txn_id) AS txn_changes
FROM event_changes
QUALIFY reason IS NOT NULL
"""

NET_CHANGES = f"""
WITH {VALID_CHANGES}, runs AS (
    SELECT row_id, count(*) AS changes,
           first(op ORDER BY batch_no, change_id) <> 'INSERT' AS existed,
           last(op ORDER BY batch_no, change_id) <> 'DELETE' AS remains,
           first(old_row ORDER BY batch_no, change_id) AS oldest,
           last(new_row ORDER BY batch_no, change_id) AS newest
    FROM usable GROUP BY row_id
)
SELECT row_id,
       CASE WHEN existed AND remains THEN 'UPDATE' WHEN remains THEN 'INSERT'
            WHEN existed THEN 'DELETE' ELSE 'NONE' END AS net_op,
       changes,
       CASE WHEN existed THEN oldest.type END AS old_type,
       CASE WHEN existed THEN oldest.created_at END AS old_created_at,
       CASE WHEN remains THEN newest.type END AS new_type,
       CASE WHEN remains THEN newest.created_at END AS new_created_at
FROM runs
"""

IMAGE_AUDIT = f"""
WITH {VALID_CHANGES}, stored AS (
    SELECT id AS row_id,
           struct_pack(github_id, type, public, created_at, actor, repo, org, payload) AS stored_row
    FROM repo_events
), with_prior AS (
    SELECT *, CASE WHEN row_number() OVER run = 1 THEN stored_row
                   WHEN lag(op) OVER run <> 'DELETE' THEN lag(new_row) OVER run END AS prior_row
    FROM usable LEFT JOIN stored USING (row_id)
    WINDOW run AS (PARTITION BY row_id ORDER BY batch_no, change_id)
)
SELECT batch_no, op,
       CASE WHEN op = 'INSERT' AND prior_row IS NOT NULL THEN 'duplicate_insert'
            WHEN op <> 'INSERT' AND prior_row IS NULL THEN 'unknown_row'
            WHEN op <> 'INSERT' AND old_row IS DISTINCT FROM prior_row THEN 'stale_image'
            WHEN op = 'UPDATE' AND old_row IS NOT DISTINCT FROM new_row THEN 'no_change'
            ELSE 'ok' END AS verdict,
       count(*) AS changes, min(change_id) AS first_change_id
FROM with_prior GROUP BY ALL
"""

COUNTS_AFTER_EACH_BATCH = f"""
WITH {SIGNED_HISTORY}
SELECT batches.batch_no, type, {cut("month")} AS created_at, sum(sign)::BIGINT AS countstar
FROM (SELECT DISTINCT batch_no FROM event_changes) batches
JOIN history ON history.batch_no IS NULL OR history.batch_no <= batches.batch_no
GROUP BY ALL HAVING sum(sign) > 0
"""

LATENESS_BY_BATCH = f"""
WITH {CHANGE_IMAGES}
SELECT batch_no,
       CASE WHEN created_at IS NULL THEN 'unknown'
            WHEN changed_at - created_at < INTERVAL 1 HOUR THEN 'within_hour'
            WHEN changed_at - created_at < INTERVAL 24 HOUR THEN 'within_day'
            WHEN changed_at - created_at < INTERVAL 168 HOUR THEN 'within_week'
            ELSE 'older' END AS lateness,
       count(*) AS deltas, count(DISTINCT {cut("hour")}) AS touched_hours,
       count(DISTINCT {cut("day")}) AS touched_days,
       count(DISTINCT {cut("month")}) AS touched_months
FROM images GROUP BY ALL
"""
