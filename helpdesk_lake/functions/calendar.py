"""Calendar attributes of dates and timestamps (ISO weeks, weekday names)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(col: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col) + 1).cast("int")


def day_name(col: Column) -> Column:
    """English full weekday name, such as ``Monday``."""
    return F.date_format(col, "EEEE")


def iso_year(col: Column) -> Column:
    """ISO-8601 week-numbering year (2025-12-29 is in 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), col).cast("int")


def iso_week(col: Column) -> Column:
    """ISO-8601 week number 1 to 53."""
    return F.weekofyear(col).cast("int")


def week_start(col: Column) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(F.to_date(col), "week")


def month_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def calendar_attributes(col: Column, prefix: str = "") -> list[Column]:
    """Calendar attributes of a date: the columns of the calendar dimension."""
    d = F.to_date(col)
    p = prefix
    return [
        F.year(d).cast("int").alias(f"{p}year_num"),
        F.month(d).cast("int").alias(f"{p}month_num"),
        F.dayofmonth(d).cast("int").alias(f"{p}day_of_month"),
        iso_weekday(d).alias(f"{p}day_of_week_iso"),
        day_name(d).alias(f"{p}day_name"),
        iso_year(d).alias(f"{p}year_iso"),
        iso_week(d).alias(f"{p}week_iso"),
        week_start(d).alias(f"{p}week_start_date"),
        month_start(d).alias(f"{p}month_start_date"),
        iso_weekday(d).isin(6, 7).alias(f"{p}is_weekend"),
    ]
