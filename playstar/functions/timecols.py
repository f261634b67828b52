"""Time conversions on zone-less timestamps.

Event times arrive as epoch milliseconds (UTC).  They become
``TIMESTAMP_NTZ`` values holding UTC wall-clock time, so no result depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz_epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: str | Column) -> Column:
    """Milliseconds after 1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", _col(c), ntz_epoch())


def to_epoch_ms(c: str | Column) -> Column:
    """Inverse of :func:`from_epoch_ms`."""
    return F.timestamp_diff("MILLISECOND", ntz_epoch(), _col(c))


def utc_date_of_ms(c: str | Column) -> Column:
    """Calendar date (UTC) of an epoch-millisecond value."""
    return F.to_date(from_epoch_ms(c))


def day_of_week_sunday0(c: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def iso_week_monday(c: str | Column) -> Column:
    """The Monday that starts the ISO week holding the timestamp or date."""
    return F.date_trunc("week", _col(c)).cast("date")


def calendar_parts(c: str | Column) -> list[Column]:
    """hour, day, week (ISO-8601), month, year and weekday (Sunday = 0)."""
    col = _col(c)
    return [
        F.hour(col).alias("hour"),
        F.dayofmonth(col).alias("day"),
        F.weekofyear(col).alias("week"),
        F.month(col).alias("month"),
        F.year(col).alias("year"),
        day_of_week_sunday0(col).alias("weekday"),
    ]
