"""DuckDB reference queries for :mod:`stepwell.jobs.archives`."""

from stepwell.jobs.shared_sql import as_integer, json_text

EXPECTED_FILES = """expected AS (
    SELECT file_hour, strftime(file_hour, '%Y-%m-%d-%-H.json.gz') AS file_name
    FROM range(TIMESTAMP '2024-03-27', TIMESTAMP '2024-04-03', INTERVAL 1 HOUR) hours(file_hour)
)"""

_LOCAL_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?$"

VALIDATED_LINES = rf"""documents AS (
    SELECT *, contains(line, '\u0000') AS skipped,
           CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line) = 'OBJECT' THEN line END
               AS document
    FROM archive_lines
), typed AS (
    SELECT *,
        {as_integer("(document ->> '$.id')")} AS github_id,
        CASE WHEN json_type(document, '$.type') = 'VARCHAR' THEN document ->> '$.type' END AS type,
        CASE document ->> '$.public' WHEN 'true' THEN true WHEN 'false' THEN false END AS public,
        TRY_CAST(regexp_extract(document ->> '$.created_at', '{_LOCAL_TIME_PATTERN}', 1) AS TIMESTAMP)
            AS created_at,
        json_extract(document, '$.actor')::VARCHAR AS actor,
        json_extract(document, '$.repo')::VARCHAR AS repo,
        json_extract(document, '$.org')::VARCHAR AS org,
        json_extract(document, '$.payload')::VARCHAR AS payload
    FROM documents
), faults AS (
    SELECT *,
        CASE WHEN (document ->> '$.id') IS NULL THEN 'id'
             WHEN (document ->> '$.type') IS NULL THEN 'type'
             WHEN (document ->> '$.public') IS NULL THEN 'public'
             WHEN (document ->> '$.created_at') IS NULL THEN 'created_at' END AS missing,
        CASE WHEN github_id IS NULL THEN 'id' WHEN type IS NULL THEN 'type'
             WHEN public IS NULL THEN 'public' WHEN created_at IS NULL THEN 'created_at'
        END AS unreadable
    FROM typed
), judged AS (
    SELECT *,
        CASE WHEN skipped THEN 'nul_escape' WHEN document IS NULL THEN 'malformed'
             WHEN missing IS NOT NULL THEN 'missing_field'
             WHEN unreadable IS NOT NULL THEN 'bad_value' END AS reason
    FROM faults
)"""


def loaded_lines_ctes(
    file_filter: str = "file_name IN (SELECT file_name FROM expected)",
    extra_reject_condition: str = "false",
) -> str:
    """Build CTEs ending in ``loaded``: the lines loaded from files matching ``file_filter``."""
    return f"""{EXPECTED_FILES}, {VALIDATED_LINES}, loaded AS (
        SELECT * FROM judged
        WHERE NOT skipped AND {file_filter}
          AND file_name IN (SELECT file_name FROM archive_files WHERE intact)
          AND file_name NOT IN (
              SELECT file_name FROM judged WHERE NOT skipped AND (reason IS NOT NULL OR {extra_reject_condition}))
    )"""


FILE_SELECTION = r"""
WITH named AS (
    SELECT file_name, regexp_extract(
        file_name, '^(\d{4}-\d\d-\d\d)-(\d|1\d|2[0-3])\.json\.gz$', ['day', 'hour']) AS name
    FROM archive_files
)
SELECT file_name,
       TRY_CAST(name.day AS DATE) + to_hours(TRY_CAST(name.hour AS INT)) AS file_hour,
       CASE WHEN file_hour IS NULL THEN 'not_an_archive'
            WHEN file_hour >= '2024-03-27' AND file_hour < '2024-04-03' THEN 'selected'
            ELSE 'out_of_range' END AS verdict
FROM named
"""

MISSING_HOURS = f"""
WITH {EXPECTED_FILES}
SELECT file_hour, file_name FROM expected ANTI JOIN archive_files USING (file_name)
"""

_FIELD_STATES = ", ".join(f"""CASE coalesce(json_type(document, '$.{name}'), 'absent')
        WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'json_null' ELSE 'present'
    END AS {name}_state""" for name in ("actor", "repo", "org", "payload"))

TYPED_LINES = f"""
WITH {VALIDATED_LINES}
SELECT line_id, github_id, type, public, created_at, {_FIELD_STATES},
       {json_text("repo", "name")} AS reponame
FROM judged WHERE reason IS NULL
"""

INVALID_LINES = f"""
WITH {VALIDATED_LINES}
SELECT line_id, file_name, reason,
       CASE reason WHEN 'missing_field' THEN missing WHEN 'bad_value' THEN unreadable END AS field,
       NOT skipped AS rejects_file
FROM judged WHERE reason IS NOT NULL
"""

LOAD_REPORT = f"""
WITH {EXPECTED_FILES}, {VALIDATED_LINES}, per_file AS (
    SELECT file_name,
           CASE WHEN intact IS NULL THEN 'missing' WHEN NOT intact THEN 'damaged'
                WHEN count(*) FILTER (reason <> 'nul_escape') > 0 THEN 'rejected'
                ELSE 'loaded' END AS status,
           count(*) FILTER (skipped) AS skips, count(*) FILTER (NOT skipped) AS others
    FROM expected LEFT JOIN archive_files USING (file_name) LEFT JOIN judged USING (file_name)
    GROUP BY file_name, intact
), report AS (
    SELECT file_name, status,
           if(status = 'loaded', others, 0) AS loaded_rows,
           if(status IN ('loaded', 'rejected'), skips, 0) AS skipped_lines,
           if(status = 'rejected', others, 0) AS discarded_lines
    FROM per_file
)
SELECT * FROM report
UNION ALL
SELECT 'total', 'total', sum(loaded_rows)::BIGINT, sum(skipped_lines)::BIGINT,
       sum(discarded_lines)::BIGINT
FROM report
"""

GROWTH_BY_DAY = f"""
WITH {loaded_lines_ctes()}
SELECT created_at::DATE AS created_date, count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows, count(*) AS distinct_ids,
       count(DISTINCT github_id) AS distinct_events
FROM (
    SELECT created_at, github_id, false AS is_new FROM repo_events
    UNION ALL
    SELECT created_at, github_id, true FROM loaded
)
GROUP BY ALL
"""

NEW_EVENTS = f"""
WITH {loaded_lines_ctes()}
SELECT github_id, file_name, type, public, created_at
FROM loaded JOIN expected USING (file_name)
WHERE github_id NOT IN (SELECT github_id FROM repo_events)
QUALIFY row_number() OVER (PARTITION BY github_id ORDER BY file_hour, line_id) = 1
"""
