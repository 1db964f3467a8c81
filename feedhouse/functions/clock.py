"""Date and time expressions. All use timezone-naive timestamps and ignore the session time zone."""

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import time_literal

LOAD_INTERVAL = timedelta(minutes=10)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> "DateRange":
        """Return the date range for a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def holds(self, column: str) -> Column:
        """Check whether a date or timestamp column is within the range. Null input returns null."""
        return F.col(column).cast("date").between(self.first, self.last)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal column."""
    return F.expr(time_literal(value))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(19,6)")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(moment(_EPOCH), timestamp) * 1_000_000).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, moment(_EPOCH))


def interval_start(timestamp: Column, duration: timedelta = LOAD_INTERVAL) -> Column:
    """Return the start of the tumbling window containing `timestamp`."""
    micros = to_micros(timestamp)
    return from_micros(micros - F.pmod(micros, F.lit(duration // _MICROSECOND)))


def interval_end(timestamp: Column, duration: timedelta = LOAD_INTERVAL) -> Column:
    """Return the exclusive end of the tumbling window containing `timestamp`."""
    return interval_start(timestamp, duration) + F.lit(duration)
