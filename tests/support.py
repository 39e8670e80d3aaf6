"""Test data builders and result comparison helpers. All events here are synthetic."""

import gzip
import json
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepwell.sources.tables import SCHEMAS

_change_ids = count(1)


def at(text):
    return datetime.fromisoformat(text)


def make_event(time, type="PushEvent", repo="a/x", commits=None, **fields):
    """Build an event record without a row ID."""
    return {
        "github_id": 1,
        "type": type,
        "public": True,
        "created_at": time and at(time),
        "actor": None,
        "repo": json.dumps({"name": repo}),
        "org": None,
        "payload": json.dumps({"distinct_size": commits}),
        **fields,
    }


def change(old=None, new=None, batch_no=1, row_id=1, **fields):
    """Build an insert, update or delete record, depending on which row images are given."""
    change_id = next(_change_ids)
    return {
        "change_id": change_id,
        "batch_no": batch_no,
        "txn_id": change_id,
        "changed_at": at("2024-04-01"),
        "op": "UPDATE" if old and new else "DELETE" if old else "INSERT",
        "row_id": row_id,
        "old_row": old,
        "new_row": new,
        **fields,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and rows given as dicts or tuples."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_events_df(spark, events):
    """Build a repo_events DataFrame with sequential IDs starting at 1."""
    rows = [{"id": event_id, **event} for event_id, event in enumerate(events, start=1)]
    return make_df(spark, SCHEMAS["repo_events"], rows)


def make_changes_df(spark, changes):
    return make_df(spark, SCHEMAS["event_changes"], changes)


def write_table(path, table, rows):
    """Write rows to a Parquet file using the schema of the given input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def line(github_id=1, time="2024-03-27T00:10:00Z", **fields):
    """Build one JSON archive line."""
    required = {
        "id": str(github_id),
        "type": "PushEvent",
        "public": True,
        "created_at": time,
    }
    return json.dumps({**required, **fields})


def gzip_lines(lines):
    return gzip.compress("".join(f"{text}\n" for text in lines).encode())


def to_multiset(data):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [map(_to_hashable, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns))


def collect_as_dict(df):
    """Collect the last column into a dict keyed by the other columns. Keys must be unique."""
    row_counts = to_multiset(df)
    result = {row[:-1]: row[-1] for row in row_counts}
    assert len(result) == row_counts.total(), "a group appears more than once"
    return result


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a directory of input tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan, omitting AQE's initial plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}") if abs(value) > 1e-11 else 0.0
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(value) if isinstance(value, list) else value
