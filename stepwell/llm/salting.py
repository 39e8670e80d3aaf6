"""Salted joins of per-group aggregates back to their rows, for heavily skewed keys.

Each summary row stores a bitmask of the salts present in its group and is replicated only for those
salts. Small groups add almost no overhead, while a hot key is spread over 64 tasks, which adaptive
query execution can split further. No task holds a whole group in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def collect_salts(spread_by: str) -> Column:
    """Return the ``salts`` bitmask aggregate that :func:`join_summary` requires in a summary."""
    return F.expr(f"bit_or(shiftleft(1L, {_salt_sql(spread_by)})) AS salts")


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` to ``summary_df`` (one row per ``join_key``), salting by ``spread_by``."""
    all_salts = ", ".join(map(str, range(_NUM_SALTS)))
    replicated_summary_df = (
        summary_df.selectExpr("*", f"explode(array({all_salts})) AS salt")
        .where("bit_get(salts, salt) = 1")
        .drop("salts")
    )
    salted_df = df.selectExpr("*", f"{_salt_sql(spread_by)} AS salt")
    return salted_df.join(replicated_summary_df, [join_key, "salt"]).drop("salt")


def _salt_sql(spread_by: str) -> str:
    return f"int(pmod(xxhash64({spread_by}), {_NUM_SALTS}))"
