"""Input table readers and schemas. Schemas are declared explicitly rather than inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

REQUIRED_FIELDS = ("github_id", "type", "public", "created_at")
JSON_FIELDS = ("actor", "repo", "org", "payload")
EVENT_FIELDS = (*REQUIRED_FIELDS, *JSON_FIELDS)
"""Event content columns: all event table columns except the surrogate key ``id``."""

EVENT_CONTENT_SCHEMA = (
    "github_id BIGINT, type STRING, public BOOLEAN, created_at TIMESTAMP_NTZ, "
    "actor STRING, repo STRING, org STRING, payload STRING"
)
_COMMIT_GROUP_SCHEMA = (
    "grain STRING, type STRING, reponame STRING, created_at TIMESTAMP_NTZ"
)
_FETCHED_FILES_SCHEMA = "file_name STRING, fetched_at TIMESTAMP_NTZ, intact BOOLEAN"
_FETCHED_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "repo_events": f"id BIGINT, {EVENT_CONTENT_SCHEMA}",
    "event_changes": (
        "change_id BIGINT, batch_no INT, txn_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, "
        f"row_id BIGINT, old_row STRUCT<{EVENT_CONTENT_SCHEMA}>, new_row STRUCT<{EVENT_CONTENT_SCHEMA}>"
    ),
    "archive_files": _FETCHED_FILES_SCHEMA,
    "archive_lines": _FETCHED_LINES_SCHEMA,
    "refetched_files": _FETCHED_FILES_SCHEMA,
    "refetched_lines": _FETCHED_LINES_SCHEMA,
    "commit_totals": f"{_COMMIT_GROUP_SCHEMA}, num_commits BIGINT",
    "commit_queue": f"{_COMMIT_GROUP_SCHEMA}, num_commits_diff BIGINT",
    "daily_counts_cached": "created_date DATE, value BIGINT",
    "daily_counts_queue": "created_date DATE, diff BIGINT",
    "rollup_definitions": (
        "rollupname STRING, group_by ARRAY<STRING>, group_by_names ARRAY<STRING>, "
        "cascade_units ARRAY<STRING>, cascade_names ARRAY<STRING>, "
        "agg_count ARRAY<STRING>, agg_sum ARRAY<STRING>, agg_name STRING"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
}

NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
"""By default, a file stream ignores files more than a week older than the newest it has seen."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.range(0).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the schema of table ``name``.

    Producers can publish several files atomically by renaming a completed subfolder into place.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(str(folder))
