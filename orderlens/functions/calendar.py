"""Calendar features of dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(d: str | Column) -> Column:
    """``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, such as ``Saturday``."""
    return F.date_format(_col(d), "EEEE")


def month_short_name(d: str | Column) -> Column:
    """English three-letter month name, such as ``Jan``."""
    return F.date_format(_col(d), "MMM")


def week_ending_sunday(d: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of a date."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
