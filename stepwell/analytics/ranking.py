"""Top-N rankings and share-of-total metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.buckets import truncate_time


def top_n_per_group(
    totals: DataFrame, *, per: str, key: str, measure: str, places: int
) -> DataFrame:
    """Return the top ``places`` keys by measure in each ``per`` group, with the rank as ``place``.

    Null keys and measures are excluded, and ties go to the smaller key. Spark applies the limit
    within each task first, so at most ``places`` rows per task and group are shuffled.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {per} ORDER BY {measure} DESC, {key}) AS place"
    return (
        totals.where(f"{key} IS NOT NULL AND {measure} IS NOT NULL")
        .selectExpr(per, rank_expr, key, measure)
        .where(f"place <= {places}")
    )


def compute_daily_shares(
    hourly: DataFrame, *, key: str, time: str, measure: str
) -> DataFrame:
    """Return each key's daily total, ``day_share``, earliest ``peak_hour`` and ``peak_count``.

    Intended for low-cardinality keys such as event types: a window partition holds one row per key.
    """
    daily = (
        hourly.selectExpr(
            key, measure, f"{time} AS hour", f"{truncate_time('day', time)} AS day"
        )
        .groupBy(key, "day")
        .agg(
            F.expr(f"sum({measure}) AS total"),
            F.expr(f"min_by(hour, struct(-{measure}, hour)) AS peak_hour"),
            F.expr(f"max({measure}) AS peak_count"),
        )
    )
    return daily.selectExpr(
        key,
        f"day AS {time}",
        f"total AS {measure}",
        "try_divide(total, sum(total) OVER (PARTITION BY day)) AS day_share",
        "peak_hour",
        "peak_count",
    )
