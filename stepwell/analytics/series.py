"""Time series operations on a view with one row per key and time bucket.

Window functions run on these aggregated rows, never on raw events, so even the hottest key's
partition holds at most one row per time bucket.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.buckets import day_number, hour_number_to_timestamp, hour_number
from stepwell.functions.sqltext import literal


@dataclass(frozen=True)
class Series:
    """A sparse time series in which ``rows`` is unique on the ``key`` and ``time`` columns."""

    rows: DataFrame
    key: str
    time: str
    measure: str

    @classmethod
    def summed(cls, df: DataFrame, key: str, time: str, measure: str) -> Series:
        """Build a series by summing the non-null values of a measure per key and time."""
        non_null = df.where(f"{measure} IS NOT NULL")
        return cls(
            non_null.groupBy(key, time).agg(F.sum(measure).alias(measure)),
            key,
            time,
            measure,
        )

    def trailing_sum(
        self, order_by: str, start_offset: int, end_offset: int = 0
    ) -> str:
        """Return SQL for the per-key sum over a trailing range frame, or 0 if the frame is empty.

        The frame spans ``start_offset`` through ``end_offset`` units of ``order_by`` before each row.
        """
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        window = f"PARTITION BY {self.key} ORDER BY {order_by} {frame}"
        return f"coalesce(sum({self.measure}) OVER ({window}), 0)"


def fill_missing_hours(hourly: Series, start: datetime, end: datetime) -> Series:
    """Return every hour from ``start`` through ``end`` for each key, filling gaps with 0.

    Each row is exploded into the hours up to the next row, and a key's first row also covers the
    hours before it. Keys that only have rows outside the range are kept.
    """
    key = hourly.key
    time = hourly.time
    measure = hourly.measure
    start_hour = hour_number(literal(start))
    end_hour = hour_number(literal(end))
    window = f"(PARTITION BY {key} ORDER BY own_hour)"
    hour_ranges = hourly.rows.selectExpr(
        key, measure, f"{hour_number(time)} AS own_hour"
    ).selectExpr(
        "*",
        f"greatest(if(row_number() OVER {window} = 1, NULL, own_hour), {start_hour}) AS run_start",
        f"least(lead(own_hour) OVER {window} - 1, {end_hour}) AS run_end",
    )
    filled = (
        hour_ranges.where("run_start <= run_end")
        .selectExpr("*", "explode(sequence(run_start, run_end)) AS each_hour")
        .selectExpr(
            key,
            f"{hour_number_to_timestamp('each_hour')} AS {time}",
            f"if(each_hour = own_hour, {measure}, 0) AS {measure}",
        )
    )
    return replace(hourly, rows=filled)


def add_trailing_24h_total(hourly: Series, start: datetime, end: datetime) -> DataFrame:
    """Apply :func:`fill_missing_hours` and add ``trailing_24h``, which looks back past ``start``."""
    filled = fill_missing_hours(hourly, start - timedelta(hours=23), end)
    trailing_sum_expr = filled.trailing_sum(hour_number(hourly.time), 23)
    return filled.rows.selectExpr("*", f"{trailing_sum_expr} AS trailing_24h").where(
        f"{hourly.time} >= {literal(start)}"
    )


def add_running_totals(daily: Series, days: int) -> DataFrame:
    """Add a rolling sum over ``days`` calendar days (``recent``) and a cumulative ``running`` sum."""
    day_index = day_number(daily.time)
    return daily.rows.selectExpr("*", f"{day_index} AS position").selectExpr(
        *daily.rows.columns,
        f"{daily.trailing_sum('position', days - 1)} AS recent",
        f"sum({daily.measure}) OVER (PARTITION BY {daily.key} ORDER BY position) AS running",
    )


def add_month_over_month_growth(monthly: Series) -> DataFrame:
    """Add the ``previous`` calendar month's value and, where that is positive, the ``growth`` rate."""
    time, measure = monthly.time, monthly.measure
    window = f"(PARTITION BY {monthly.key} ORDER BY {time})"
    is_consecutive = f"lag({time}) OVER {window} + INTERVAL 1 MONTH = {time}"
    return monthly.rows.selectExpr(
        "*", f"if({is_consecutive}, lag({measure}) OVER {window}, NULL) AS previous"
    ).selectExpr(
        "*", f"if(previous > 0, ({measure} - previous) / previous, NULL) AS growth"
    )


def get_day_range(df: DataFrame, time: str) -> tuple[int, int]:
    """Return the day numbers of the earliest and latest timestamps, or (0, 0) for empty input."""
    bounds = [f"coalesce({day_number(f'{agg}({time})')}, 0)" for agg in ("min", "max")]
    first_day, last_day = df.selectExpr(*bounds).first()
    return first_day, last_day


def detect_spikes(
    daily: Series,
    first_day: int,
    *,
    days: int = 28,
    factor: int = 10,
    min_count: int = 5,
) -> DataFrame:
    """Return days that exceed ``factor`` times the daily mean of the preceding ``days`` days.

    ``prior`` holds the sum over that lookback window. Days below ``min_count``, and days whose
    lookback would start before the day number ``first_day``, are never flagged.
    """
    day_index = day_number(daily.time)
    measure = daily.measure
    return daily.rows.selectExpr(
        "*", f"{daily.trailing_sum(day_index, days, 1)} AS prior"
    ).where(
        f"{measure} >= {min_count} AND {measure} * {days} > prior * {factor} "
        f"AND {day_index} >= {first_day + days}"
    )


def fit_linear_trends(daily: Series, first_day: int, last_day: int) -> DataFrame:
    """Return each key's least-squares ``slope`` and ``intercept``, and its ``active_days``.

    The fit covers all days, counted from the day number ``first_day``, and treats missing days as
    zeros. Zeros add nothing to the two sums that the fit needs, so no gap filling is required.
    """
    days = last_day - first_day + 1
    doubled_offset = f"2 * {day_number(daily.time)} - {first_day + last_day}"
    value = f"CAST(coalesce({daily.measure}, 0) AS DECIMAL(20, 0))"
    sums = daily.rows.groupBy(daily.key).agg(
        F.expr(f"count_if({daily.measure} > 0) AS active_days"),
        F.expr(f"CAST(sum({value}) AS DOUBLE) AS total"),
        F.expr(f"CAST(sum(({doubled_offset}) * {value}) AS DOUBLE) / 2 AS moment"),
    )
    slope = f"coalesce(try_divide(moment, {days * (days**2 - 1) / 12}D), 0)"
    return sums.selectExpr(
        daily.key,
        "active_days",
        f"{slope} AS slope",
        f"total / {days} - {slope} * {(days - 1) / 2}D AS intercept",
    )
