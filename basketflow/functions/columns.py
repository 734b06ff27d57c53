"""Scalar column helpers: exact rounding, seeded draws, time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, digits: int = 2) -> Column:
    """``num / den`` rounded to ``digits`` decimals, exact halves to even.

    Both sides must be non-negative integers. The rounding is done in integer
    arithmetic, so a ratio that is exactly half-way (such as 5 / 8 = 0.625)
    rounds to even whatever its binary floating-point image is. NULL when the
    denominator is 0 or NULL.
    """
    scale = 10**digits
    n = _col(num).cast("long") * F.lit(scale)
    d = _col(den).cast("long")
    rem = n % d
    quot = ((n - rem) / d).cast("long")
    twice = rem * 2
    bump = F.when(twice > d, 1).when((twice == d) & (quot % 2 == 1), 1).otherwise(0)
    return F.when(d > 0, (quot + bump) / F.lit(float(scale)))


def draw_key(seed: int, purpose: str, *parts) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<purpose>:<part>:...'``, parts in decimal text.

    Ordering rows by this key gives a repeatable pseudo-random draw that does
    not depend on partitioning or row order.
    """
    pieces = [F.lit(str(seed)), F.lit(purpose)] + [_col(p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *pieces))


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both instants are truncated to the minute first, so 18:00:59 to 18:05:00
    counts 5.
    """
    a = F.unix_micros(F.date_trunc("minute", _col(start)))
    b = F.unix_micros(F.date_trunc("minute", _col(end)))
    return ((b - a) / F.lit(60_000_000)).cast("long")


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC calendar date starts."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_predicate(ts_col, date_min=None, date_max=None) -> Column | None:
    """Inclusive UTC calendar-date bounds on a timestamp column.

    The bounds become plain timestamp comparisons (``>= start of date_min``,
    ``< start of the day after date_max``), which Parquet scans can push down
    to row-group statistics, unlike ``to_date(ts)`` comparisons.
    """
    date_min, date_max = as_date(date_min), as_date(date_max)
    ts = _col(ts_col)
    cond = None
    if date_min is not None:
        cond = ts >= F.lit(utc_midnight(date_min))
    if date_max is not None:
        upper = ts < F.lit(utc_midnight(date_max + dt.timedelta(days=1)))
        cond = upper if cond is None else cond & upper
    return cond
