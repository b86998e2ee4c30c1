"""Date range filters, calendar attributes and date keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, lit, make_date, pmod, quarter, year

# Default reporting period: March and April 2019.
PERIOD_START = date(2019, 3, 1)
PERIOD_END = date(2019, 5, 1)


def in_period(date_col: Column, start: date, end: date) -> Column:
    """Check whether a date is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (date_col >= lit(start)) & (date_col < lit(end))


def list_month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month in ``[start, end)``, which must span whole months."""
    if start.day != 1 or end.day != 1:
        raise ValueError(
            f"The period from {start} to {end} does not consist of whole months"
        )
    start_month, end_month = (
        bound.year * 12 + bound.month - 1 for bound in (start, end)
    )
    return [
        date(month // 12, month % 12 + 1, 1) for month in range(start_month, end_month)
    ]


def calendar_fields(date_col: Column) -> list[Column]:
    """Return the calendar dimension columns for a date. The optional week number is null."""
    return [
        date_col.alias("full_date"),
        year(date_col).alias("year_no"),
        quarter(date_col).alias("quarter_no"),
        F.month(date_col).alias("month_no"),
        dayofmonth(date_col).alias("day_no"),
        lit(None).cast("int").alias("iso_week_no"),
    ]


def to_date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key, such as 20190307."""
    return (
        year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def from_date_key(date_key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date. This is the inverse of ``to_date_key``."""
    month_day = pmod(date_key, 10_000)
    return make_date(floor(date_key / 10_000), floor(month_day / 100), month_day % 100)
