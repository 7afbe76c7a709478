"""Calendar days and months in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_quarter(time: Column) -> Column:
    """Number of the calendar quarter, four for each year."""
    return F.year(utc_day(time)) * 4 + F.quarter(utc_day(time)) - 1


def utc_month(time: Column) -> Column:
    """Number of the calendar month, twelve for each year."""
    return F.year(utc_day(time)) * 12 + F.month(utc_day(time)) - 1


def first_day(period: Column, per_year: int) -> Column:
    """First day of a quarter (4 a year) or month (12 a year) given by its number."""
    return F.make_date(F.floor(period / per_year), period % per_year * (12 // per_year) + 1, F.lit(1))
