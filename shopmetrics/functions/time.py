"""Time-zone and calendar column functions.

Source timestamps are instants. All KPIs are reported in Japan time, so each
instant is turned into a wall-clock time with a fixed offset. The arithmetic
is done on epoch microseconds, which makes every result independent of the
session time zone and keeps the expressions inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.settings import JST_OFFSET_HOURS

_MICROS_PER_HOUR = 3_600_000_000


def _ntz_epoch() -> Column:
    # Cast from text: a Python datetime literal would pass through the
    # session time zone.
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (timestamp_ntz) value."""
    return F.timestamp_diff("MICROSECOND", _ntz_epoch(), _col(c))


def instant_from_utc_wallclock(c: Column | str) -> Column:
    """Read a timestamp_ntz holding UTC wall-clock time as an instant."""
    return F.timestamp_micros(ntz_epoch_micros(c))


def local_datetime(ts: Column | str, offset_hours: int = JST_OFFSET_HOURS) -> Column:
    """Instant to the wall-clock time at a fixed UTC offset, as timestamp_ntz."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.timestamp_add("MICROSECOND", micros, _ntz_epoch())


def local_date(ts: Column | str, offset_hours: int = JST_OFFSET_HOURS) -> Column:
    """Instant to the calendar date at a fixed UTC offset (JST turns at 15:00 UTC)."""
    return F.to_date(local_datetime(ts, offset_hours))


def local_hour(ts: Column | str, offset_hours: int = JST_OFFSET_HOURS) -> Column:
    """Instant to its local wall-clock hour, truncated, as timestamp_ntz."""
    return F.date_trunc("hour", local_datetime(ts, offset_hours))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or wall-clock time, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from start to end, as bigint."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def epoch_day(d: Column | str) -> Column:
    """Days since 1970-01-01, the ordering key of calendar-day range frames."""
    return F.unix_date(_col(d))


def as_date(value: dt.date | str) -> dt.date:
    """Normalize a date parameter given as a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def recent_days(d: Column | str, as_of: dt.date | str, days: int) -> Column:
    """Predicate: date on or after as_of minus days, with no upper bound."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return _col(d) >= F.lit(cutoff)


def recent_months_cutoff(as_of: dt.date | str, days: int) -> dt.date:
    """First day of the month holding as_of minus days."""
    shifted = as_date(as_of) - dt.timedelta(days=days)
    return shifted.replace(day=1)


def recent_months(d: Column | str, as_of: dt.date | str, days: int) -> Column:
    """Predicate: date on or after the start of the month holding as_of minus days."""
    return _col(d) >= F.lit(recent_months_cutoff(as_of, days))
