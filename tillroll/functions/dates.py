"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the 1900 spreadsheet date system, as seen from day 60 on.
SPREADSHEET_EPOCH = "1899-12-30"
# Day numbers below this one are shifted by a day, because the 1900 system
# counts a 29 February 1900 that never existed.
SPREADSHEET_LEAP_BUG_DAY = 60
# Largest day number that is still a date before the year 10000.
LAST_SPREADSHEET_DAY = 2958465


def excel_day_to_date(c: Column | str) -> Column:
    """A day number written as digits ('44927' is 2023-01-01) as a date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
    n = F.when(n <= F.lit(LAST_SPREADSHEET_DAY), n)
    shift = n + F.when(n < F.lit(SPREADSHEET_LEAP_BUG_DAY), F.lit(1)).otherwise(F.lit(0))
    return F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), shift.cast("int"))


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the day, Monday-based week or month that holds ``ts``."""
    day = to_day(ts)
    if grain == "day":
        return day
    if grain == "week":
        return F.trunc(day, "week")
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")
