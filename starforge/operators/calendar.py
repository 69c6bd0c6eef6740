"""Daily series and the calendar (date) dimension.

The series is generated with ``spark.range`` and ``date_add``: rows are
produced in parallel on the executors and the key is ``offset + 1``, so the
calendar needs no sort and no single-task window. A reversed pair of bounds
yields an empty series (never a backward one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_parts

# Bounds of the warehouse's standard calendar dimension.
DEFAULT_CALENDAR_START = dt.date(2017, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2020, 12, 31)

# Days per generated partition; a century of days fits in a handful of tasks.
_DAYS_PER_PARTITION = 4096


def to_date_value(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_count(start, end) -> int:
    """Days from ``start`` to ``end`` with both ends included; 0 if reversed."""
    return max((to_date_value(end) - to_date_value(start)).days + 1, 0)


def date_series(spark: SparkSession, start, end, column: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, each day once."""
    start_d = to_date_value(start)
    n = day_count(start_d, end)
    parts = max(1, -(-n // _DAYS_PER_PARTITION))
    return spark.range(0, n, 1, parts).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(column)
    )


def date_dimension(spark: SparkSession, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """The calendar dimension: one row per day with its key and calendar parts.

    ``date_id`` is 1 for ``start`` and grows by one per day, so moving the
    start renumbers every day: rebuild the fact whenever this is rebuilt.
    """
    start_d = to_date_value(start)
    n = day_count(start_d, end)
    parts = max(1, -(-n // _DAYS_PER_PARTITION))
    days = spark.range(0, n, 1, parts)
    d = F.date_add(F.lit(start_d), F.col("id").cast("int"))
    return days.select(
        d.alias("calendar_date"),
        (F.col("id") + 1).cast("int").alias("date_id"),
        *date_parts(d),
    )


def date_bounds(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest non-NULL date of ``column`` (one aggregate row).

    The aggregate is computed partially on every partition, so only one row per
    partition reaches the final step.
    """
    row = df.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi")).first()
    return row["lo"], row["hi"]


def covering_date_dimension(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """A calendar spanning the earliest to the latest date found in ``column``."""
    lo, hi = date_bounds(df, column)
    if lo is None:
        return date_dimension(spark, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return date_dimension(spark, lo, hi)


def covering_date_series(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    lo, hi = date_bounds(df, column)
    if lo is None:
        return date_series(spark, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return date_series(spark, lo, hi)


# Reference SQL (DuckDB, input tables as views): every day between the
# earliest and the latest sale date.
DATE_SERIES_SQL = """
SELECT CAST(d AS DATE) AS calendar_date
FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sale_rows) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
"""

# Reference SQL: the calendar dimension over the sale dates' own span.
DIM_DATE_COVERING_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS calendar_date, b.lo
  FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sale_rows) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT calendar_date,
       CAST(date_diff('day', lo, calendar_date) + 1 AS INTEGER) AS date_id,
       CAST(year(calendar_date) AS INTEGER) AS year,
       CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(day(calendar_date) AS INTEGER) AS day,
       CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(week(calendar_date) AS INTEGER) AS week_of_year,
       dayofweek(calendar_date) IN (0, 6) AS is_weekend
FROM days
"""

# Reference SQL: calendar parts of each sale's date.
SALE_DATE_PARTS_SQL = """
SELECT sale_id, sale_date,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day,
       CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
       CAST(quarter(sale_date) AS INTEGER) AS quarter,
       CAST(week(sale_date) AS INTEGER) AS week_of_year,
       coalesce(dayofweek(sale_date) IN (0, 6), false) AS is_weekend
FROM sale_rows
"""

# Reference SQL: the key of the day each sale row was recorded, against a
# calendar from 2016-10-01 to 2022-12-31.
RECORDED_DATE_KEYS_SQL = """
SELECT sale_id, recorded_at,
       CAST(date_diff('day', DATE '2016-10-01', CAST(recorded_at AS DATE)) + 1 AS INTEGER) AS date_id
FROM sale_rows
WHERE CAST(recorded_at AS DATE) BETWEEN DATE '2016-10-01' AND DATE '2022-12-31'
"""
