"""DuckDB reference queries for :mod:`stepwell.jobs.daily_counter`."""

from stepwell.jobs.shared_sql import CHANGE_IMAGES, SIGNED_HISTORY

_COUNTER_ENTRIES = f"""{CHANGE_IMAGES}, entries AS (
    SELECT created_date, value AS amount, 'stored' AS origin FROM daily_counts_cached
    UNION ALL SELECT created_date, diff, 'queued' FROM daily_counts_queue
    UNION ALL SELECT created_at::DATE, sign, op FROM images
)"""

LIVE_COUNTS = f"""
WITH {_COUNTER_ENTRIES}
SELECT created_date, sum(amount)::BIGINT AS value
FROM entries WHERE origin IN ('stored', 'queued') GROUP BY ALL
"""

FLUSHED_COUNTS = """
SELECT created_date, (coalesce(value, 0) + coalesce(net, 0))::BIGINT AS value,
       CASE WHEN net IS NULL THEN 'kept' WHEN cached.value IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM daily_counts_cached cached
FULL JOIN (SELECT created_date, sum(diff) AS net FROM daily_counts_queue GROUP BY ALL)
USING (created_date)
"""

COUNTS_WITH_INSERTS = f"""
WITH {_COUNTER_ENTRIES}
SELECT created_date, sum(amount)::BIGINT AS value
FROM entries WHERE origin IN ('stored', 'INSERT') AND created_date IS NOT NULL GROUP BY ALL
"""

COUNTS_WITH_ALL_CHANGES = f"""
WITH {_COUNTER_ENTRIES}
SELECT created_date, sum(amount)::BIGINT AS value FROM entries GROUP BY ALL
"""

STORED_AND_PENDING_COUNTS = f"""
WITH {_COUNTER_ENTRIES}
SELECT created_date,
       sum(if(origin IN ('stored', 'queued'), amount, 0))::BIGINT AS stored_value,
       sum(if(origin IN ('stored', 'queued'), 0, amount))::BIGINT AS queued_diff,
       sum(amount)::BIGINT AS value
FROM entries GROUP BY ALL
"""

DRIFTED_DAYS = f"""
WITH {SIGNED_HISTORY}
SELECT created_at::DATE AS created_date,
       count(*) FILTER (op IS NULL OR op = 'INSERT') AS eager_value,
       sum(sign)::BIGINT AS true_value, true_value - eager_value AS correction
FROM history GROUP BY 1 HAVING correction <> 0
"""
