"""Snapshot diffing, for tables whose writer does not emit a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import quoted


def changes_between(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old snapshot into the new one.

    The result has the ``key`` columns, ``op`` and the full rows as ``old_row`` and ``new_row``, so
    a rollup can apply it. The key must be unique in each snapshot, which also prevents skew in the
    single join. Comparisons are null-safe for both key and non-key columns.
    """
    columns = ", ".join(map(quoted, old_snapshot.columns))
    join_key_sql = f"struct({', '.join(map(quoted, key))}) AS _key"
    old_df = old_snapshot.selectExpr(join_key_sql, f"struct({columns}) AS old_row")
    new_df = new_snapshot.selectExpr(join_key_sql, f"struct({columns}) AS new_row")
    op_sql = "if(old_row IS NULL, 'INSERT', if(new_row IS NULL, 'DELETE', 'UPDATE'))"
    return (
        old_df.join(new_df, "_key", "full")
        .where("old_row IS DISTINCT FROM new_row")
        .select("_key.*", F.expr(op_sql).alias("op"), "old_row", "new_row")
    )
