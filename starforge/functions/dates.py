"""Calendar parts of a date column, as built-in (code-generated) expressions.

Conventions, kept identical everywhere in the warehouse:
    day_of_week   1 is Sunday, 7 is Saturday
    week_of_year  ISO 8601 week (weeks start Monday, week 1 holds the year's
                  first Thursday), reported beside the *calendar* year, so
                  2017-01-01 is week 52 and 2020-12-31 is week 53
    iso_year      the ISO week-numbering year, the right partner of the week
    is_weekend    true on Saturday and Sunday, false otherwise (also for NULL)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-of-week numbers of the weekend days (Sunday and Saturday).
WEEKEND_DAYS = (1, 7)

DATE_PART_COLUMNS = (
    "year",
    "month",
    "day",
    "day_of_week",
    "quarter",
    "week_of_year",
    "is_weekend",
)


def as_date(c: Column | str) -> Column:
    """Drop any time of day; a DATE stays as it is, a timestamp keeps its day."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def is_weekend(d: Column) -> Column:
    return F.coalesce(F.dayofweek(d).isin(*WEEKEND_DAYS), F.lit(False))


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def date_parts(c: Column | str) -> list[Column]:
    """The seven calendar-part columns of a date, named as in the dimension."""
    d = as_date(c)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    ]
