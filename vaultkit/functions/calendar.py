"""Calendar parts and the generated date dimension."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Open end of a validity interval.
END_OF_TIME = "9999-12-31 00:00:00"
DEFAULT_CALENDAR_START = "2000-01-01"
DEFAULT_CALENDAR_DAYS = 20000


def end_of_time() -> Column:
    return F.lit(END_OF_TIME).cast("timestamp_ntz")


def valid_at(ts, start, end) -> Column:
    """Half-open validity test ``start <= ts < end``; NULL times never match."""
    ts, start, end = (F.col(x) if isinstance(x, str) else x for x in (ts, start, end))
    return (start <= ts) & (ts < end)


def date_parts(d) -> list[Column]:
    """The ten calendar attributes of a date column, in dimension order."""
    d = F.col(d) if isinstance(d, str) else d
    year = F.year(d)
    week = F.weekofyear(d)
    return [
        F.concat(year.cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.concat(year.cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0")).alias("year_month"),
        # Calendar year paired with the ISO week: 2000-01-01 is 2000-V52.
        F.concat(year.cast("string"), F.lit("-V"), F.lpad(week.cast("string"), 2, "0")).alias("year_week"),
        year.cast("smallint").alias("year"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        # ISO day of week, Monday 1 to Sunday 7, stored as text.
        (F.weekday(d) + 1).cast("string").alias("day_of_week"),
        week.cast("smallint").alias("week_of_year"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
    ]


def day_series(spark: SparkSession, start: str = DEFAULT_CALENDAR_START,
               days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """Consecutive dates ``start, start + 1, ...`` as column ``date_key``."""
    _dt.date.fromisoformat(start)
    return spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key")
    )


def calendar(spark: SparkSession, start: str = DEFAULT_CALENDAR_START,
             days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """The 11-column date dimension, one row per day."""
    return day_series(spark, start, days).select("date_key", *date_parts("date_key"))
