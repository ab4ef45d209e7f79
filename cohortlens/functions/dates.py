"""Date expressions. Spark's ``dayofweek`` numbers Sunday 1 and Saturday 7."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, SATURDAY = 1, 2, 7


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text (only the first ten characters are read)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def calendar_day(value: Column) -> Column:
    """The day of a column of dates, timestamps (in the session's time zone) or ISO text.

    Of a text only the first ten characters count; one that isn't a day becomes null.
    """
    return F.try_to_date(F.substring(F.trim(value.cast("string")), 1, 10), "yyyy-MM-dd")


def fold_weekend(dt: Column) -> Column:
    """Saturday -> Friday before, Sunday -> Friday before; other days unchanged.

    There is no holiday calendar: a folded Friday may never have been observed.
    """
    dow = F.dayofweek(dt)
    return (F.when(dow == SATURDAY, F.date_sub(dt, 1))
             .when(dow == SUNDAY, F.date_sub(dt, 2))
             .otherwise(dt))


def month_start(dt: Column) -> Column:
    return F.trunc(dt, "month")


def quarter_start(dt: Column) -> Column:
    return F.trunc(dt, "quarter")


def week_start(dt: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(dt, "week")


def day_count(start, end) -> int:
    """Number of calendar days in an inclusive range; 0 when start is after end."""
    return max((as_date(end) - as_date(start)).days + 1, 0)


def utc_day(moment: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
