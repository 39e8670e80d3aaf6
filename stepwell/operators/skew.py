"""Skew-resistant aggregations, joins and window functions for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024
"""Number of salts per group, which also caps the partial aggregates one task merges for a group."""

_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


def with_group_aggregates(
    rows: DataFrame, *, group: str, spread_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add ``function(value) OVER (PARTITION BY group)`` for each ``name=(function, value)``.

    Each group is salted by the ``spread_by`` column, which should vary within the group. Partial
    aggregates are computed per salt, merged per group and joined back on group and salt, so no rows
    are replicated. Supports count, sum, min and max; ``group`` must not be null.
    """
    partial_aggs, merge_exprs = [], []
    for name, (function, value) in aggregates.items():
        merge_function = _MERGE_FUNCTIONS[function]
        partial_aggs.append(F.expr(f"{function}({value}) AS _{name}"))
        merge_exprs.append(
            f"{merge_function}(_{name}) OVER (PARTITION BY {group}) AS {name}"
        )
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {NUM_SALTS}) AS _salt"
    )
    aggregated_df = (
        salted_df.groupBy(group, "_salt")
        .agg(*partial_aggs)
        .selectExpr(group, "_salt", *merge_exprs)
    )
    return salted_df.join(aggregated_df, [group, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, table: DataFrame, on: str, how: str, spread_by: str
) -> DataFrame:
    """Join skewed ``rows`` to a ``table`` with one row per join key, salting to spread hot keys.

    Each table row is replicated only for the salts that occur for its key in ``rows``. ``how`` can
    be any join type that does not return unmatched table rows.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {NUM_SALTS}) AS _salt"
    )
    salted_table_df = salted_df.select(on, "_salt").distinct().join(table, on)
    return salted_df.join(salted_table_df, [on, "_salt"], how).drop("_salt")


def with_lag(
    rows: DataFrame,
    output_column: str,
    value_sql: str,
    *,
    group: str,
    order: Sequence[Sequence[str]],
) -> DataFrame:
    """Add a skew-safe ``lag(value_sql) OVER (PARTITION BY group ORDER BY ...)`` column.

    ``order`` lists the sort expressions in tiers, most significant first; the last tier must make
    rows unique. Rows that match on all other tiers form a block, and the lag is first computed
    within each block. Only a block's first row remains unresolved, and it represents the block at
    the next tier. Resolved rows are salted, so no window partition is larger than one block.
    """
    salt_sql = f"xxhash64({', '.join(order[-1])})"
    rows = rows.selectExpr(
        "*", f"{value_sql} AS _closing", f"NULL AS {output_column}", "NULL AS _settled"
    )
    for tier in reversed(range(len(order))):
        partition_keys = ", ".join(
            [group, "_settled", *chain.from_iterable(order[:tier])]
        )
        window_spec = f"PARTITION BY {partition_keys} ORDER BY {', '.join(order[tier])}"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        rows = rows.selectExpr(
            f"* EXCEPT (_closing, {output_column}, _settled)",
            f"last(_closing) OVER ({window_spec} {unbounded_frame}) AS _closing",
            f"if(_settled IS NULL, lag(_closing) OVER ({window_spec}), {output_column}) AS {output_column}",
            f"if(row_number() OVER ({window_spec}) > 1, {salt_sql}, _settled) AS _settled",
        )
    return rows.drop("_closing", "_settled")
