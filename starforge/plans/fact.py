"""The sales fact: each sale's date swapped for the calendar key.

A sale joins the calendar on its day (``to_date`` of the sale date, so a
timestamp matches its own day). Sales whose date is NULL or outside the
calendar are dropped by the inner join; ``dropped_sales`` lists them with a
reason and ``reconcile`` proves that kept plus dropped equals the input.

Plan shape: the calendar is generated with a known row count and broadcast,
so the fact is a single map-only stage over the sales scan (no shuffle of
the largest table), with only the five needed columns read from Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starforge.functions.dates import as_date
from starforge.operators.calendar import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    date_bounds,
    date_dimension,
    to_date_value,
)
from starforge.operators.keys import lookup_key

FACT_COLUMNS = ("sale_id", "employee_id", "category_id", "date_id", "amount")

# Columns and types the fact build expects of the landed sales.
EXPECTED_SALES_SCHEMA = (
    ("sale_id", "BIGINT"),
    ("employee_id", "BIGINT"),
    ("category_id", "BIGINT"),
    ("sale_date", "DATE"),
    ("amount", "DECIMAL(18,2)"),
)

# Reasons a sale is left out of the fact, in the order they are tested.
DROP_REASONS = ("null_date", "before_calendar", "after_calendar")


def sales_fact(sales: DataFrame, calendar: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows for ``sales`` against ``calendar`` (calendar_date, date_id).

    Keeps repeated sales and repeated sale ids, NULL or unknown employee and
    category ids, and NULL amounts; only the date decides whether a row stays.
    ``carry`` names extra input columns to keep after the fact's five.
    """
    return lookup_key(
        sales,
        calendar,
        fact_value=as_date("sale_date"),
        dim_value="calendar_date",
        dim_key="date_id",
        key_alias="date_id",
        keep=(*FACT_COLUMNS, *carry),
        calendar=True,
    )


def sales_fact_between(
    sales: DataFrame,
    start=DEFAULT_CALENDAR_START,
    end=DEFAULT_CALENDAR_END,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """The fact against the calendar from ``start`` to ``end``.

    ``calendar`` is that calendar as stored (e.g. the written dimension);
    by default it is generated. When ``sale_date`` is a DATE, the calendar's
    bounds are also stated as a range predicate, which reaches the Parquet
    scan and skips row groups whose dates all fall outside the calendar.
    """
    spark = sales.sparkSession
    if isinstance(sales.schema["sale_date"].dataType, DateType):
        sales = sales.where(F.col("sale_date").between(F.lit(to_date_value(start)), F.lit(to_date_value(end))))
    cal = date_dimension(spark, start, end) if calendar is None else calendar
    return sales_fact(sales, cal)


def drop_reason(sale_date, start, end):
    d = as_date(sale_date)
    return (
        F.when(d.isNull(), F.lit("null_date"))
        .when(d < F.lit(to_date_value(start)), F.lit("before_calendar"))
        .when(d > F.lit(to_date_value(end)), F.lit("after_calendar"))
    )


def dropped_sales(sales: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Sales the fact leaves out, one row per sale row (repeats kept), with why."""
    reason = drop_reason("sale_date", start, end)
    return sales.select(
        "sale_id", "employee_id", "category_id", "sale_date", "amount", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


class ReconciliationError(RuntimeError):
    """Raised when kept plus dropped sales do not add up to the input."""


def reconcile(sales: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Count input, fact and dropped rows (per reason) and enforce their law.

    One scan: every sale row is looked up in the calendar (a broadcast left
    join, as the fact does) and given its drop reason (as the dropped list
    does); one global aggregate, combined on each task, counts both. The law
    input = fact + dropped holds only if every row is either found in the
    calendar or has a reason, never both and never neither.
    """
    spark = sales.sparkSession
    found = date_dimension(spark, start, end).select(
        F.col("calendar_date").alias("__day"), F.lit(True).alias("__in_calendar")
    )
    labelled = sales.select(
        as_date("sale_date").alias("__day"), drop_reason("sale_date", start, end).alias("__reason")
    ).join(F.broadcast(found), on="__day", how="left")
    counts = labelled.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.coalesce(F.col("__in_calendar"), F.lit(False))).alias("fact_rows"),
        *[F.count_if(F.col("__reason") == r).alias(f"dropped_{r}") for r in DROP_REASONS],
    ).first()
    values = {k: int(v) for k, v in counts.asDict().items()}
    kept_and_dropped = values["fact_rows"] + sum(values[f"dropped_{r}"] for r in DROP_REASONS)
    if values["input_rows"] != kept_and_dropped:
        raise ReconciliationError(
            f"fact does not reconcile: {values['input_rows']} input rows but "
            f"{kept_and_dropped} kept or dropped ({values})"
        )
    return spark.createDataFrame(list(values.items()), "measure string, value bigint")


# Reference SQL (DuckDB, input tables as views): the fact against 2017-2020.
FACT_SALES_SQL = """
WITH calendar AS (
  SELECT CAST(d AS DATE) AS calendar_date,
         CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id
  FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT s.sale_id, s.employee_id, s.category_id, c.date_id, s.amount
FROM sale_rows s JOIN calendar c ON s.sale_date = c.calendar_date
"""

# Reference SQL: the sales the 2017-2020 fact drops, with the reason.
FACT_DROPPED_SALES_SQL = """
SELECT sale_id, employee_id, category_id, sale_date, amount,
       CASE WHEN sale_date IS NULL THEN 'null_date'
            WHEN sale_date < DATE '2017-01-01' THEN 'before_calendar'
            ELSE 'after_calendar' END AS reason
FROM sale_rows
WHERE sale_date IS NULL OR sale_date < DATE '2017-01-01' OR sale_date > DATE '2020-12-31'
"""

# Reference SQL: reconciliation counts of the 2017-2020 fact.
FACT_RECONCILIATION_SQL = """
SELECT 'input_rows' AS measure, CAST(count(*) AS BIGINT) AS value FROM sale_rows
UNION ALL SELECT 'fact_rows', CAST(count(*) AS BIGINT) FROM sale_rows
  WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'
UNION ALL SELECT 'dropped_null_date', CAST(count(*) AS BIGINT) FROM sale_rows WHERE sale_date IS NULL
UNION ALL SELECT 'dropped_before_calendar', CAST(count(*) AS BIGINT) FROM sale_rows WHERE sale_date < DATE '2017-01-01'
UNION ALL SELECT 'dropped_after_calendar', CAST(count(*) AS BIGINT) FROM sale_rows WHERE sale_date > DATE '2020-12-31'
"""

# Reference SQL: the fact against a calendar spanning every sale date present.
FACT_SALES_COVERING_SQL = """
WITH b AS (SELECT min(sale_date) AS lo FROM sale_rows)
SELECT s.sale_id, s.employee_id, s.category_id,
       CAST(date_diff('day', b.lo, s.sale_date) + 1 AS INTEGER) AS date_id, s.amount
FROM sale_rows s, b WHERE s.sale_date IS NOT NULL
"""


def covering_sales_fact(sales: DataFrame) -> DataFrame:
    """The fact against a calendar from the earliest to the latest sale date."""
    spark = sales.sparkSession
    lo, hi = date_bounds(sales, "sale_date")
    if lo is None:
        lo, hi = dt.date(2000, 1, 2), dt.date(2000, 1, 1)
    return sales_fact(sales, date_dimension(spark, lo, hi))
