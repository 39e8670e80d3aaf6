"""Data checks that verify coarser buckets can be derived from finer ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.buckets import truncate_time
from stepwell.functions.sqltext import literal, quoted
from stepwell.plans.definition import RollupDefinition


def require_nesting(df: DataFrame, definition: RollupDefinition) -> DataFrame:
    """Return ``df`` unchanged, failing the job if a value would roll up into the wrong bucket.

    Calendar units are known to nest; custom expressions can only be validated against the data.
    Truncating a value to one level and then to the same or a coarser level must give the same
    result as truncating it to that level directly.
    """
    bucket = definition.bucket
    direct_columns = {
        level: f"_direct_{index}" for index, level in enumerate(definition.levels)
    }
    bucket_exprs = {
        level: definition.bound(definition.cut(level), df.sparkSession)
        for level in direct_columns
    }
    checked_df = df.selectExpr(
        "*",
        f"{quoted(bucket)} AS _uncut",
        "true AS _nests",
        *(
            f"{bucket_exprs[level]} AS {column}"
            for level, column in direct_columns.items()
        ),
    )
    for level in definition.levels:
        nesting_conditions = [
            f"{bucket_exprs[target]} <=> {direct_columns[target]}"
            for target in [level, *definition.above(level)]
        ]
        checked_df = checked_df.withColumn(
            bucket, F.expr(direct_columns[level])
        ).withColumn("_nests", F.expr(" AND ".join(["_nests", *nesting_conditions])))
    error_prefix = literal(f"the levels of rollup {definition.name} do not nest at ")
    raise_error_sql = (
        f"raise_error({error_prefix} || coalesce(CAST(_uncut AS STRING), 'null'))"
    )
    return checked_df.withColumn(
        bucket, F.expr(f"if(_nests, _uncut, {raise_error_sql})")
    ).selectExpr(*map(quoted, df.columns))


def build_nesting_report(
    source: DataFrame, time_column: str, cascades: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows that each candidate cascade of calendar units would put in the wrong bucket.

    Scans the source once and returns one row per ``cascade_name`` and ``unit``, with
    ``checked_rows``, ``misplaced_rows`` and the earliest affected time as ``first_misplaced``.
    """
    report_structs = []
    for name, units in cascades.items():
        cascaded_sql = time_column
        for unit in units:
            cascaded_sql = truncate_time(unit, cascaded_sql)
            mismatch_condition = f"{cascaded_sql} <> {truncate_time(unit, time_column)}"
            report_structs.append(f"""struct(
                    {literal(name)} AS cascade_name,
                    {literal(unit)} AS unit,
                    count(1) AS checked_rows,
                    count_if({mismatch_condition}) AS misplaced_rows,
                    min({time_column}) FILTER (WHERE {mismatch_condition}) AS first_misplaced
                )""")
    summary_df = source.selectExpr(f"array({', '.join(report_structs)}) AS findings")
    return summary_df.selectExpr("inline(findings)")
