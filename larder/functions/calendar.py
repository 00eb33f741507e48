"""Calendar expressions. Weeks run from Monday (weekday 0) to Sunday (weekday 6)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    date_sub,
    dayofmonth,
    lit,
    make_interval,
    sequence,
    trunc,
    when,
)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAYS_PER_WEEK = len(WEEKDAY_NAMES)


class Holiday(NamedTuple):
    """An annual holiday. If ``weekday`` is set, it falls on the month's first such weekday on or after ``day``."""

    month: int
    day: int
    weekday: int | None = None


def is_holiday(day: Column, holidays: Sequence[Holiday]) -> Column:
    """Check whether ``day`` is one of the holidays."""
    matches_any = lit(False)
    for month, first_day, weekday in holidays:
        day_offset = dayofmonth(day) - first_day
        matches_day = (
            day_offset == 0
            if weekday is None
            else day_offset.between(0, DAYS_PER_WEEK - 1) & (F.weekday(day) == weekday)
        )
        matches_any |= (F.month(day) == month) & matches_day
    return matches_any


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(day, 6 - F.weekday(day))


def last_complete_week_end(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return week_end(date_sub(day, 6))


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def date_range(start_date: Column, end_date: Column, step: int = 1) -> Column:
    """Return an array of dates ``step`` days apart over the inclusive range; empty if the end precedes the start."""
    dates = sequence(start_date, end_date, make_interval(days=lit(step)))
    return when(start_date <= end_date, dates).otherwise(array().cast("array<date>"))
