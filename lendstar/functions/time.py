"""Time expressions on zone-less timestamps.

Shifts use day-time intervals, which keep the time of day (``date_add`` would
drop it).  Whole-day and whole-minute differences round toward minus infinity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a string or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(n), F.lit(0), F.lit(0))


def days(n) -> Column:
    """A day-time interval of ``n`` days (a number or a column)."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.make_dt_interval(n, F.lit(0), F.lit(0), F.lit(0))


def interval(spec: str) -> Column:
    """A day-time interval from text such as '1 hour', '360 days' or '212 days'."""
    amount, unit = spec.split()
    unit = unit.lower().rstrip("s")
    n = int(amount)
    if unit == "day":
        return days(n)
    if unit == "hour":
        return hours(n)
    if unit == "minute":
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n), F.lit(0))
    raise ValueError(f"unsupported interval: {spec!r}")


def _micros_between(later, earlier) -> Column:
    # An exact elapsed time as a day-time interval, then in microseconds.
    delta = _col(later) - _col(earlier)
    return (F.extract(F.lit("DAY"), delta).cast("long") * MICROS_PER_DAY
            + F.extract(F.lit("HOUR"), delta).cast("long") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), delta).cast("long") * MICROS_PER_MINUTE
            + (F.extract(F.lit("SECOND"), delta) * 1_000_000).cast("long"))


def whole_days_between(later, earlier) -> Column:
    """floor((later - earlier) in days) as INT; negative when ``later`` is earlier."""
    return F.floor(_micros_between(later, earlier) / MICROS_PER_DAY).cast("int")


def whole_minutes_between(later, earlier) -> Column:
    """floor((later - earlier) in minutes) as BIGINT."""
    return F.floor(_micros_between(later, earlier) / MICROS_PER_MINUTE).cast("long")


def hour_start(c) -> Column:
    """The whole hour at or before a zone-less timestamp (stays zone-less)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hour_ceiling(c) -> Column:
    """The whole hour at or after a zone-less timestamp."""
    c = _col(c)
    start = hour_start(c)
    return F.when(start == c, c).otherwise(start + hours(1))
