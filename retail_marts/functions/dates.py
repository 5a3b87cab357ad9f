"""Date and time expressions that do not depend on the session time zone.

Timestamps are instants; every rule in the warehouse that needs a calendar day
uses UTC days, computed from epoch microseconds rather than from the session's
local time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def day_start_micros(day: str | Column) -> Column:
    """Epoch microseconds of midnight UTC at the start of a date."""
    return F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY


def hours_after_day_start(ts: str | Column, day: str | Column) -> Column:
    """Hours from midnight UTC of ``day`` to ``ts``, as a double."""
    return (F.unix_micros(_col(ts)) - day_start_micros(day)) / float(MICROS_PER_HOUR)


def iso_weekday(day: str | Column) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return (F.dayofweek(_col(day)) + 5) % 7 + 1


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
