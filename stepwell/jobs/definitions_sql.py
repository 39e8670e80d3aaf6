"""DuckDB reference queries for the results of :mod:`stepwell.jobs.definitions`."""

from stepwell.jobs.shared_sql import (
    DAY_MONTH_GRAINS,
    ENRICHED_EVENTS,
    as_integer,
    union_by_grain,
    cut,
    json_text,
)

_SIX_UNITS = ["minute", "hour", "day", "month", "quarter", "year"]

COUNTS_BY_TYPE = union_by_grain("""
SELECT $grain AS grain, type, $bucket AS created_at, count(*) AS countstar
FROM repo_events GROUP BY ALL""")

COMMITS_BY_REPO = f"WITH {ENRICHED_EVENTS}" + union_by_grain("""
SELECT $grain AS grain, type, reponame, $bucket AS created_at, sum(commits)::BIGINT AS num_commits
FROM named_events GROUP BY ALL""")

_VALIDATED_REQUESTS = rf"""requests AS (
    SELECT rollupname, group_by_names, coalesce(group_by, []) AS terms,
           coalesce(cascade_units, []) AS units, coalesce(cascade_names, []) AS level_names,
           coalesce(agg_count, []) AS counted, coalesce(agg_sum, []) AS summed,
           [coalesce(list_position({_SIX_UNITS}, unit), 0) FOR unit IN units] AS ranks
    FROM rollup_definitions
), judged AS (
    SELECT *, CASE
        WHEN len(units) <> len(level_names) THEN 'cascade_names_mismatch'
        WHEN len(group_by_names) <> len(terms) THEN 'group_names_mismatch'
        WHEN len(counted) > 0 AND len(summed) > 0 THEN 'count_and_sum'
        WHEN len(counted) > 1 OR len(summed) > 1 THEN 'several_aggregates'
        WHEN len(counted) + len(summed) = 0 THEN 'no_aggregate'
        WHEN len(counted) = 1 AND counted[1] IS DISTINCT FROM '*' THEN 'count_not_star'
        WHEN len(ranks) = 0 OR 0 IN ranks OR ranks <> list_sort(list_distinct(ranks))
            THEN 'bad_cascade'
        WHEN false IN [
            regexp_full_match(coalesce(term, ''), '(?s)type|public|(actor|repo|org|payload)\..+')
            FOR term IN list_concat(terms, summed)] THEN 'unknown_term'
        ELSE 'ok' END AS verdict
    FROM requests
)"""

REQUEST_VALIDATION_RESULTS = (
    f"WITH {_VALIDATED_REQUESTS} SELECT rollupname, verdict FROM judged"
)


def _group_by_term_expr(term: str) -> str:
    document = f"""CASE split_part({term}, '.', 1)
        WHEN 'actor' THEN actor WHEN 'repo' THEN repo WHEN 'org' THEN org ELSE payload END"""
    path = f"""'$."' || substr({term}, strpos({term}, '.') + 1) || '"'"""
    return f"""CASE WHEN {term} = 'type' THEN type WHEN {term} = 'public' THEN public::VARCHAR
        WHEN json_valid({document}) THEN json_extract_string({document}, {path}) END"""


REQUESTED_TOTALS = f"""
WITH {_VALIDATED_REQUESTS}, evaluated AS (
    SELECT rollupname, unnest(units) AS unit, created_at AS moment,
           [{_group_by_term_expr("term")} FOR term IN terms] AS group_values,
           if(len(counted) = 1, '1', {_group_by_term_expr("summed[1]")}) AS summand
    FROM judged, repo_events
    WHERE verdict = 'ok'
)
SELECT rollupname, unit, group_values, date_trunc(unit, moment)::TIMESTAMP AS created_at,
       sum({as_integer("summand")})::BIGINT AS total
FROM evaluated GROUP BY ALL
"""

MISPLACED_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS cascade_name, '{unit}' AS unit, count(*) AS checked_rows,
               count(*) FILTER ({cascaded} <> {cut(unit)}) AS misplaced_rows,
               min(created_at) FILTER ({cascaded} <> {cut(unit)}) AS first_misplaced
        FROM repo_events"""
    for name, unit, cascaded in [
        ("day_month_year", "day", cut("day")),
        ("day_month_year", "month", cut("month", cut("day"))),
        ("day_month_year", "year", cut("year", cut("month", cut("day")))),
        ("day_week_month", "day", cut("day")),
        ("day_week_month", "week", cut("week", cut("day"))),
        ("day_week_month", "month", cut("month", cut("week", cut("day")))),
    ]
)

COMMIT_COUNT_PARSE_STATUSES = f"""
WITH {ENRICHED_EVENTS}
SELECT type,
       CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'no_payload'
            WHEN json_type(payload) <> 'OBJECT' THEN 'no_payload'
            WHEN json_type(payload, '$.distinct_size') IS NULL THEN 'absent'
            WHEN json_type(payload, '$.distinct_size') = 'NULL' THEN 'json_null'
            WHEN commits IS NULL THEN 'not_integer' ELSE 'integer' END AS verdict,
       count(*) AS events, min(id) AS first_id
FROM named_events GROUP BY ALL
"""

COUNTS_AT_SIX_UNITS = union_by_grain(
    "SELECT $grain AS unit, $bucket AS created_at, count(*) AS countstar "
    "FROM repo_events GROUP BY ALL",
    {unit: unit for unit in _SIX_UNITS},
)

COUNTS_BY_SIZE = f"""
WITH {ENRICHED_EVENTS}
SELECT width, type, commits - (commits % width + width) % width AS size_from, count(*) AS countstar
FROM (SELECT type, commits, unnest([10, 100, 1000]) AS width FROM named_events)
GROUP BY ALL
"""

COUNTS_BY_OWNER = f"WITH {ENRICHED_EVENTS}" + union_by_grain(
    f"""
    SELECT $grain AS grain, string_split(reponame, '/')[1] AS owner,
           {json_text("org", "login")} IS NOT NULL AS has_org, $bucket AS created_at,
           count(*) AS countstar
    FROM named_events GROUP BY ALL""",
    {"daily": "day", "weekly": "week"},
)

COMMITS_BY_REF_KIND = f"WITH {ENRICHED_EVENTS}" + union_by_grain(
    f"""
    SELECT $grain AS grain,
           CASE WHEN ref IN ('refs/heads/main', 'refs/heads/master') THEN 'default'
                WHEN starts_with(ref, 'refs/heads/') THEN 'branch'
                WHEN starts_with(ref, 'refs/tags/') THEN 'tag'
                WHEN ref IS NOT NULL THEN 'other' END AS ref_kind,
           $bucket AS created_at, sum(commits)::BIGINT AS num_commits
    FROM (SELECT *, {json_text("payload", "ref")} AS ref FROM named_events) GROUP BY ALL""",
    DAY_MONTH_GRAINS,
)

REVENUE_BY_STATUS = union_by_grain(
    """
    SELECT $grain AS grain, o_orderstatus, $bucket AS o_orderdate,
           sum(CASE WHEN abs(o_totalprice) < 1e15
                    THEN o_totalprice::VARCHAR::DECIMAL(38, 2) END) AS revenue
    FROM orders GROUP BY ALL""",
    {**DAY_MONTH_GRAINS, "yearly": "year"},
    "o_orderdate",
)

GENERIC_EVENT_TOTALS = union_by_grain(
    f"""
    SELECT $grain AS grain, event_type, $bucket AS ts, count(*) AS countstar,
           sum({as_integer(json_text("props", "k"))})::BIGINT AS k_sum
    FROM events GROUP BY ALL""",
    time="ts",
)
