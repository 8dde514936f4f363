"""The calendar dimension: one row per day of a fixed range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.config import DEFAULT_CONFIG
from helpdesk_lake.functions.calendar import calendar_attributes


def calendar_days(
    spark: SparkSession,
    start: dt.date = DEFAULT_CONFIG.calendar_start,
    end: dt.date = DEFAULT_CONFIG.calendar_end,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    n_days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n_days).select(day.alias("date_day")).select(
        "date_day", *calendar_attributes(F.col("date_day"))
    )


# DuckDB statement of the default calendar dimension.
CALENDAR_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date_day,
    CAST(year(d) AS INTEGER) AS year_num, CAST(month(d) AS INTEGER) AS month_num,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week_iso,
    dayname(d) AS day_name, CAST(isoyear(d) AS INTEGER) AS year_iso, CAST(week(d) AS INTEGER) AS week_iso,
    CAST(date_trunc('week', d) AS DATE) AS week_start_date, CAST(date_trunc('month', d) AS DATE) AS month_start_date,
    isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS d)
"""
