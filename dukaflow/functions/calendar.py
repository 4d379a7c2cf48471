"""Six-day working week, Sunday off, no holidays.

All helpers are Column expressions, so a report can apply them to a literal
run date or to a whole column of dates (which is how a backfill runs every
day of a range in one plan). ``weekday`` numbers Monday 0 to Sunday 6.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY = 6
SATURDAY = 5


def as_date_col(day) -> Column:
    """A Column for a date given as ``datetime.date``, ISO text or Column."""
    if isinstance(day, Column):
        return day
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def to_day(value) -> dt.date:
    """A Python date from ``datetime.date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def skip_sunday(day) -> Column:
    """The day itself, or the Monday after it when it is a Sunday."""
    day = as_date_col(day)
    return F.when(F.weekday(day) == SUNDAY, F.date_add(day, 1)).otherwise(day)


def next_working_day(day) -> Column:
    """The next day, moved to Monday when it is a Sunday."""
    return skip_sunday(F.date_add(as_date_col(day), 1))


def previous_working_day(day) -> Column:
    """The day before, moved back to Saturday when it is a Sunday."""
    before = F.date_sub(as_date_col(day), 1)
    return F.when(F.weekday(before) == SUNDAY, F.date_sub(before, 1)).otherwise(before)


def confirmation_day(day) -> Column:
    """Which day's orders a nightly confirmation run covers.

    None on a Saturday, the Saturday before on a Sunday, otherwise the day.
    """
    day = as_date_col(day)
    wd = F.weekday(day)
    return (
        F.when(wd == SATURDAY, F.lit(None).cast("date"))
        .when(wd == SUNDAY, F.date_sub(day, 1))
        .otherwise(day)
    )


def day_name(day) -> Column:
    """Upper-case English day name, e.g. FRIDAY."""
    return F.upper(F.date_format(as_date_col(day), "EEEE"))


def business_date(ts, zone: str = "Africa/Nairobi") -> Column:
    """Calendar date in ``zone`` of an instant stored as UTC wall-clock time."""
    ts = ts if isinstance(ts, Column) else F.lit(ts)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz")))


def py_next_working_day(day: dt.date) -> dt.date:
    nxt = day + dt.timedelta(days=1)
    return nxt + dt.timedelta(days=1) if nxt.weekday() == SUNDAY else nxt


def py_previous_working_day(day: dt.date) -> dt.date:
    before = day - dt.timedelta(days=1)
    return before - dt.timedelta(days=1) if before.weekday() == SUNDAY else before


def py_skip_sunday(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1) if day.weekday() == SUNDAY else day


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Validate a half-open day range ``[start, end)``."""
    start, end = to_day(start), to_day(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def in_days(day_col: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= day < end`` for a date column."""
    return (day_col >= F.lit(start)) & (day_col < F.lit(end))


def ts_in_days(ts_col: Column, start: dt.date, end: dt.date) -> Column:
    """A timestamp falls on a day of ``[start, end)``; written as a range so it prunes."""
    return (ts_col >= midnight(start)) & (ts_col < midnight(end))


def midnight(day: dt.date) -> Column:
    """``timestamp_ntz`` literal for 00:00:00 of a day, independent of any time zone."""
    return F.lit(f"{to_day(day).isoformat()} 00:00:00").cast("timestamp_ntz")
