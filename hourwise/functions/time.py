"""Time-bucket expressions over ``timestamp_ntz`` columns.

All times in the data are wall-clock UTC without a zone.  The helpers below
work on the stored wall-clock value, so results do not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``2025-04-14 09:00:00``."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_ntz(value: str | dt.datetime) -> dt.datetime:
    """Parse a bound given as text or datetime; aware values are moved to UTC."""
    if isinstance(value, dt.datetime):
        stamp = value
    else:
        stamp = dt.datetime.fromisoformat(str(value).strip())
    if stamp.tzinfo is not None:
        stamp = stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return stamp


def hour_start(c: Column | str) -> Column:
    """The timestamp truncated to its hour, as ``timestamp_ntz``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def day_start(c: Column | str) -> Column:
    """Midnight of the timestamp's calendar day, as ``timestamp_ntz``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c).cast("timestamp_ntz")


def to_second(c: Column | str) -> Column:
    """The timestamp truncated to whole seconds, as ``timestamp_ntz``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def month_key(c: Column | str) -> Column:
    """Integer ``yyyyMM`` of the timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 100 + F.month(c)).cast("int")


def day_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of the timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def hour_key(c: Column | str) -> Column:
    """``yyyyMMddHH`` of the timestamp, a long: years from 2148 on don't fit an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.year(c).cast("long") * 1000000 + F.month(c) * 10000 + F.dayofmonth(c) * 100 + F.hour(c)
    ).cast("long")


def is_whole_hour(c: Column | str) -> Column:
    """True when the timestamp has no minutes, seconds or microseconds."""
    c = F.col(c) if isinstance(c, str) else c
    return hour_start(c) == c


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds as a fraction."""
    return (wall_clock_micros(later) - wall_clock_micros(earlier)) / F.lit(1_000_000.0)


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970 to the wall-clock value, as if every day had 24 hours.

    Spark's own difference functions read the value in the session time zone,
    where a change to summer time would lengthen or shorten a delay.
    """
    c = F.col(c) if isinstance(c, str) else c
    seconds = F.date_part(F.lit("SECOND"), c)
    return F.unix_micros(
        F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))
    )


def hour_number(c: Column | str) -> Column:
    """Hours from 1970 to the timestamp's hour; consecutive hours differ by one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(c)
