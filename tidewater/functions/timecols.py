"""Time helpers that give the same answer whatever the session time zone is.

Truncation and day extraction work on epoch microseconds, so an hour is a UTC
hour even in a session set to a zone with a half-hour offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp_from_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fff]`` as a UTC instant; NULL if it is not a valid time."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")))


def utc_floor(ts: Column | str, unit_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour."""
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_key(ts: Column | str) -> Column:
    """``yyyyMM`` of the UTC date as an integer."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC (fractions dropped)."""
    micros = F.unix_micros(_col(ts))
    day = utc_date(_col(ts)).cast("string")
    secs = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    return F.concat(day, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)
