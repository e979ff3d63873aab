"""Calendar fields of a timestamp, always in UTC.

All fields are computed from the epoch seconds of the instant, so they do not
depend on the session time zone and stay plain arithmetic inside generated
code.  1970-01-01 was a Thursday, which is weekday 3 when Monday is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Full English day names, Monday first, as produced by the 'EEEE' date pattern.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(ts))


def utc_unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of the week of the UTC date, 0 for Monday to 6 for Sunday."""
    return F.pmod(utc_unix_day(ts) + 3, F.lit(7)).cast("int")


def day_name(weekday_int: Column | str) -> Column:
    """Full English day name of a weekday index (0 is Monday)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, _col(weekday_int) + 1)


def utc_day_name(ts: Column | str) -> Column:
    """Full English name of the UTC day of the week."""
    return day_name(utc_weekday(ts))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the epoch."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def in_year_range(date_col: Column | str, lo: int, hi: int) -> Column:
    """Dates in years ``lo`` to ``hi`` inclusive, as a half-open literal range.

    Written as a range on the bare column rather than ``year(date)`` so the
    bound reaches the Parquet scan as a pushed filter; NULL dates fail it.
    """
    d = _col(date_col)
    return (d >= F.lit(f"{lo:04d}-01-01").cast("date")) & (d < F.lit(f"{hi + 1:04d}-01-01").cast("date"))
