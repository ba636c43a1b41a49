"""Column expressions shared by the reports (keys, calendar helpers)."""

from marquee.functions.keys import (
    email_key,
    name_key,
    strip_spaces,
    text_key,
    title_key,
)
from marquee.functions.calendar import add_days, day_of, days_between, hours_between, micros_between, month_of, wall_clock

__all__ = [
    "email_key",
    "name_key",
    "strip_spaces",
    "text_key",
    "title_key",
    "add_days",
    "day_of",
    "micros_between",
    "days_between",
    "hours_between",
    "month_of",
    "wall_clock",
]
