"""Calendar arithmetic on zone-less timestamps.

Loan times are TIMESTAMP_NTZ: wall-clock values with no zone. Differences are
taken as days between the dates plus the difference of the times of day, so
the session time zone and daylight-saving changes never shift a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_of(c) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def _micros_of_day(ts: Column) -> Column:
    minutes = F.hour(ts) * 60 + F.minute(ts)
    return minutes.cast("bigint") * F.lit(60_000_000) + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(86_400_000_000) + _micros_of_day(end) - _micros_of_day(start)


def hours_between(start, end) -> Column:
    """Exact hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def days_between(start, end) -> Column:
    """Exact days from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def add_days(ts, days) -> Column:
    """``ts`` plus a whole number of days (a column or an int), keeping the time of day."""
    d = _col(days) if not isinstance(days, int) else F.lit(days)
    return _col(ts) + F.make_dt_interval(days=d)


def wall_clock(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or an ISO string.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def hour_of(c) -> Column:
    """The zone-less timestamp truncated to its hour (wall clock, no zone applied)."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
