"""Calendar parts of UTC wall-clock times.

All functions take a ``timestamp_ntz`` (or epoch milliseconds where named so)
and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.cleaning import col_, epoch_millis_to_utc

MILLIS_PER_DAY = 86_400_000


def hour_of(ts: Column | str) -> Column:
    """Hour 0 to 23."""
    return F.hour(col_(ts))


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(col_(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO 8601 week 1 to 53 (2018-12-31 is week 1 of 2019)."""
    return F.weekofyear(col_(ts))


def month_of(ts: Column | str) -> Column:
    return F.month(col_(ts))


def calendar_year(ts: Column | str) -> Column:
    """Calendar year, not the ISO year (2018-12-31 gives 2018)."""
    return F.year(col_(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return F.dayofweek(col_(ts)) - 1


def utc_date_of_millis(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_millis_to_utc(ms))


def week_monday(d: Column | str) -> Column:
    """The Monday that starts the (Monday to Sunday) week of a date."""
    d = col_(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", col_(ts))


def utc_minute_start(ts: Column | str) -> Column:
    return F.date_trunc("minute", col_(ts))
