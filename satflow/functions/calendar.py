"""Calendar dates of epoch timestamps.

Dates are computed arithmetically in UTC, so they do not depend on the
session time zone: a block's date is the UTC day of its claimed timestamp,
even when the timestamp runs backwards against block height.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def calendar_parts(date_col: str) -> list[Column]:
    """Integer year, month and day of a date column."""
    d = F.col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def in_year(epoch_seconds: str, year: int) -> Column:
    """Whether an epoch-seconds column lies in a UTC year, as a range that
    reaches a Parquet scan."""
    start, end = (int(datetime.datetime(y, 1, 1, tzinfo=datetime.timezone.utc).timestamp()) for y in (year, year + 1))
    return (F.col(epoch_seconds) >= start) & (F.col(epoch_seconds) < end)


def local_seconds(epoch_seconds: Column | str, time_zone: str) -> Column:
    """Epoch seconds moved by the offset of ``time_zone`` at that moment, so
    that their UTC date is the calendar date there, daylight saving included.
    The session's own zone plays no part."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(c), time_zone))
