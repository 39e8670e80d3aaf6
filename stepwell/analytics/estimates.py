"""Approximate aggregates using sketches whose size is independent of row count and cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.buckets import truncate_time
from stepwell.functions.sqltext import literal
from stepwell.plans.definition import GRAIN_COLUMN

# A frequent-items sketch tracking m items has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5

# A KLL sketch of size k has a rank error within this factor times n / k, with 99% confidence.
_QUANTILES_ERROR = 3.0


def quantiles_by_grain(
    source: DataFrame,
    value: str,
    time: str,
    levels: Mapping[str, str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the non-null count (``values``) and each named quantile per grain and time bucket.

    Each quantile is an integer from the input, with no loss of precision for large values, whose
    rank is accurate to within ``rank_error``.
    """
    bucket_structs = ", ".join(
        f"struct({literal(level)} AS {GRAIN_COLUMN}, {truncate_time(unit, 'moment')} AS {time})"
        for level, unit in levels.items()
    )
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())
    sketch_size = math.ceil(_QUANTILES_ERROR / rank_error)
    return (
        source.selectExpr(f"{value} AS value", f"{time} AS moment")
        .selectExpr(
            "value", f"inline(if(value IS NULL, NULL, array({bucket_structs})))"
        )
        .groupBy(GRAIN_COLUMN, time)
        .agg(
            F.expr("count(1) AS `values`"),
            F.expr(f"kll_sketch_agg_bigint(value, {sketch_size}) AS kll"),
        )
        .selectExpr(
            "*", f"kll_sketch_get_quantile_bigint(kll, array({probabilities})) AS found"
        )
        .selectExpr(
            GRAIN_COLUMN,
            time,
            "`values`",
            *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(
    source: DataFrame, key: str, time: str, unit: str, min_share: float
) -> DataFrame:
    """Find each ``item`` that accounts for at least ``min_share`` of a time bucket's non-null keys.

    ``total`` is the exact number of non-null keys, and ``estimate`` is within
    ``min_share * total / 4`` of the item's true count. Every item that reaches the threshold is
    therefore reported, and none below half of it.
    """
    tolerance = min_share / 4
    max_items_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance)
    top_k = math.ceil(2 / min_share) + 1
    top_k_expr = f"approx_top_k(item, {top_k}, {max_items_tracked})"
    return (
        source.selectExpr(f"{truncate_time(unit, time)} AS {time}", f"{key} AS item")
        .groupBy(time)
        .agg(
            F.expr("count(item) AS total"),
            F.expr(f"{top_k_expr} FILTER (WHERE item IS NOT NULL) AS top"),
        )
        .selectExpr(time, "total", "inline(top) AS (item, estimate)")
        .where(f"estimate >= total * {min_share - tolerance}D")
    )
