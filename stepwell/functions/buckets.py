"""Calendar and numeric bucketing.

Timestamps are wall-clock values without a time zone. Spark's ``date_trunc`` converts them through
the session time zone, which shifts times in a daylight saving gap; these expressions avoid that.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.types import StructType, TimestampType

from stepwell.functions.sqltext import literal, quoted

UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")

_FIXED_LENGTHS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
_LENGTHS_IN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def local_time_exprs(schema: StructType, time_zone: str) -> dict[str, str]:
    """Map each ``TimestampType`` column to an expression for its local time in ``time_zone``."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return {
        field.name: f"convert_timezone('UTC', {literal(time_zone)}, "
        f"timestampadd(MICROSECOND, unix_micros({quoted(field.name)}), {epoch}))"
        for field in schema
        if field.dataType == TimestampType()
    }


def truncate_time(unit: str, time: str) -> str:
    """Truncate ``time`` to the start of its calendar unit. Weeks start on Monday."""
    if unit not in UNITS:
        raise ValueError(
            f"unknown calendar unit {unit!r}; expected one of {', '.join(UNITS)}"
        )
    day = f"CAST({time} AS DATE)"
    midnight = f"CAST({day} AS TIMESTAMP_NTZ)"
    if unit == "minute":
        return f"({midnight} + make_dt_interval(0, hour({time}), minute({time})))"
    if unit == "hour":
        return f"({midnight} + make_dt_interval(0, hour({time})))"
    if unit == "day":
        return midnight
    return f"CAST(trunc({day}, '{unit}') AS TIMESTAMP_NTZ)"


def floor_to_multiple(width: int, number: str) -> str:
    """Round ``number`` down to a multiple of ``width``, so -1 becomes -10 for a width of 10."""
    return f"(({number}) - pmod({number}, {width}))"


def day_number(time: str) -> str:
    """Return the number of calendar days since 1970-01-01."""
    return f"unix_date(CAST({time} AS DATE))"


def hour_number(time: str) -> str:
    """Return the number of whole hours since 1970-01-01 00:00, counting every day as 24 hours."""
    return f"({day_number(time)} * 24 + hour({time}))"


def hour_number_to_timestamp(number: str) -> str:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, {number}))"


def can_roll_up(finer: str, coarser: str) -> bool:
    """Return whether every ``finer`` bucket lies inside a single, longer ``coarser`` bucket.

    Weeks cross month, quarter and year boundaries, so they cannot be rolled up further.
    """
    return finer != "week" and UNITS.index(finer) < UNITS.index(coarser)


def floor_time(unit: str, timestamp: datetime) -> datetime:
    """Truncate a Python datetime, such as a range bound, the same way as :func:`truncate_time`."""
    if unit in _FIXED_LENGTHS:
        # datetime.min is a Monday at midnight, so it is aligned with every fixed-length unit.
        return timestamp - (timestamp - datetime.min) % _FIXED_LENGTHS[unit]
    return datetime(
        timestamp.year,
        timestamp.month - (timestamp.month - 1) % _LENGTHS_IN_MONTHS[unit],
        1,
    )


def ceil_time(unit: str, timestamp: datetime) -> datetime:
    """Return the first bucket start at or after ``timestamp``."""
    start = floor_time(unit, timestamp)
    if start == timestamp:
        return start
    if unit in _FIXED_LENGTHS:
        return start + _FIXED_LENGTHS[unit]
    years, month = divmod(start.month - 1 + _LENGTHS_IN_MONTHS[unit], 12)
    return datetime(start.year + years, month + 1, 1)
