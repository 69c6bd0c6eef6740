"""What was known about each sale, and when.

A sale number can be recorded again with other values. Its history holds one row
per version with the span of time in which it was the valid one, so any past
report can be made again; the restated totals compare each month as it was
closed with what is known today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_dimension

VALUES = ("employee_id", "category_id", "sale_date", "amount")
# Days after a month's end at which its books close.
CLOSES_AFTER_DAYS = 5


def sale_version_history(sales: DataFrame) -> DataFrame:
    """One row per sale number and version, with its values and valid time.

    Of differing rows with one recording time, the greatest by date, amount,
    seller and category counts, NULL lowest. A recording that repeats the values
    before it continues their version. Repeated rows are combined on every task
    before the shuffle by sale number.
    """
    state = F.struct("sale_date", "amount", "employee_id", "category_id")
    states = sales.where(F.col("sale_id").isNotNull()).groupBy("sale_id", "recorded_at").agg(F.max(state).alias("state"))
    by_time = Window.partitionBy("sale_id").orderBy("recorded_at")
    before = states.select("*", F.lag("state").over(by_time).alias("before"))
    starts = before.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "sale_id",
        F.row_number().over(by_time).alias("version"),
        *[F.col(f"state.{c}").alias(c) for c in VALUES],
        F.col("recorded_at").alias("valid_from"),
        F.lead("recorded_at").over(by_time).alias("valid_to"),
    )


def sales_known_at(sales: DataFrame, time: str | None = None) -> DataFrame:
    """The source's sales table as it was before ``time`` (all rows by default).

    One row per sale number with its latest values, and every row without a
    number, repeats included.
    """
    known = sales if time is None else sales.where(F.col("recorded_at") < F.lit(time).cast("timestamp_ntz"))
    state = F.max(F.struct("recorded_at", "sale_date", "amount", "employee_id", "category_id")).alias("s")
    latest = known.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(state)
    return latest.select("sale_id", *[F.col(f"s.{c}").alias(c) for c in VALUES]).union(known.where(F.col("sale_id").isNull()).select("sale_id", *VALUES))


def restated_monthly_totals(sales: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Each calendar month's sales as known when it closed and as known now.

    The difference is split into sales that were first recorded after the close
    and corrections of sales known by then.
    """
    history = sale_version_history(sales)
    month = F.trunc("sale_date", "month")
    close = F.date_add(F.add_months(month, 1), CLOSES_AFTER_DAYS).cast("timestamp_ntz")
    seen = history.select(
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"),
        ((F.col("valid_from") < close) & (F.col("valid_to").isNull() | (F.col("valid_to") >= close))).alias("closed"),
        F.col("valid_to").isNull().alias("current"),
        (F.min("valid_from").over(Window.partitionBy("sale_id")) >= close).alias("late"),
    )
    amount = lambda when: F.sum(F.when(when, F.col("amount")))
    totals = seen.groupBy("year", "month").agg(
        F.count_if("closed").alias("closed_sales"),
        amount(F.col("closed")).alias("closed_amount"),
        F.count_if("current").alias("current_sales"),
        amount(F.col("current")).alias("current_amount"),
        amount(F.col("current") & F.col("late")).alias("late_amount"),
    )
    months = date_dimension(sales.sparkSession, start, end).select("year", "month").distinct()
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c)
    filled = months.join(totals, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("closed_sales", F.lit(0)).alias("closed_sales"),
        money("closed_amount"),
        F.coalesce("current_sales", F.lit(0)).alias("current_sales"),
        money("current_amount"),
        money("late_amount"),
    )
    corrected = F.col("current_amount") - F.col("closed_amount") - F.col("late_amount")
    return filled.withColumn("corrected_amount", corrected.cast("decimal(28,2)"))


# Reference SQL (DuckDB, input tables as views): every version of each sale.
SALE_VERSION_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT ON (sale_id, recorded_at) sale_id, recorded_at, employee_id, category_id, sale_date, amount
  FROM sale_rows WHERE sale_id IS NOT NULL
  ORDER BY sale_id, recorded_at, sale_date DESC NULLS LAST, amount DESC NULLS LAST,
           employee_id DESC NULLS LAST, category_id DESC NULLS LAST
), marked AS (
  SELECT *, row_number() OVER w > 1
         AND employee_id IS NOT DISTINCT FROM lag(employee_id) OVER w
         AND category_id IS NOT DISTINCT FROM lag(category_id) OVER w
         AND sale_date IS NOT DISTINCT FROM lag(sale_date) OVER w
         AND amount IS NOT DISTINCT FROM lag(amount) OVER w AS continues
  FROM states WINDOW w AS (PARTITION BY sale_id ORDER BY recorded_at)
)
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version, employee_id, category_id, sale_date, amount,
       recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to
FROM marked WHERE NOT continues WINDOW w AS (PARTITION BY sale_id ORDER BY recorded_at)
"""

# Reference SQL: each month by the state at its close and by today's, taken
# from the rows and not from the history.
RESTATED_MONTHLY_TOTALS_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS first_day, CAST(m AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close
  FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) AS t(m)
), r AS (SELECT * FROM sale_rows WHERE sale_id IS NOT NULL),
current AS (
  SELECT DISTINCT ON (sale_id) *, min(recorded_at) OVER (PARTITION BY sale_id) AS first_at FROM r
  ORDER BY sale_id, recorded_at DESC, sale_date DESC NULLS LAST, amount DESC NULLS LAST,
           employee_id DESC NULLS LAST, category_id DESC NULLS LAST
), closed AS (
  SELECT m.first_day, r.sale_id, r.sale_date, r.amount,
         row_number() OVER (PARTITION BY m.first_day, sale_id ORDER BY recorded_at DESC, sale_date DESC NULLS LAST,
           amount DESC NULLS LAST, employee_id DESC NULLS LAST, category_id DESC NULLS LAST) AS rank
  FROM months m JOIN r ON r.recorded_at < m.close
), a AS (
  SELECT first_day, count(*) AS n, coalesce(sum(amount), 0) AS amount FROM closed
  WHERE rank = 1 AND date_trunc('month', sale_date) = first_day GROUP BY 1
), b AS (
  SELECT first_day, count(*) AS n, coalesce(sum(amount), 0) AS amount,
         coalesce(sum(amount) FILTER (WHERE first_at >= close), 0) AS late
  FROM months JOIN current ON date_trunc('month', sale_date) = first_day GROUP BY 1
)
SELECT CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month,
       CAST(coalesce(a.n, 0) AS BIGINT) AS closed_sales, CAST(coalesce(a.amount, 0) AS DECIMAL(28,2)) AS closed_amount,
       CAST(coalesce(b.n, 0) AS BIGINT) AS current_sales, CAST(coalesce(b.amount, 0) AS DECIMAL(28,2)) AS current_amount,
       CAST(coalesce(b.late, 0) AS DECIMAL(28,2)) AS late_amount,
       CAST(coalesce(b.amount, 0) - coalesce(a.amount, 0) - coalesce(b.late, 0) AS DECIMAL(28,2)) AS corrected_amount
FROM months LEFT JOIN a USING (first_day) LEFT JOIN b USING (first_day)
"""

# Reference SQL: sales rows that came or went since 1 July 2020.
REFRESH_CHANGES_SQL = """
WITH states AS (SELECT TIMESTAMP '2020-07-01' AS until, -1 AS sign UNION ALL SELECT TIMESTAMP '9999-01-01', 1),
latest AS (
  SELECT sign, sale_id, employee_id, category_id, sale_date, amount FROM states JOIN sale_rows ON recorded_at < until
  WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sign, sale_id ORDER BY recorded_at DESC, sale_date DESC NULLS LAST,
          amount DESC NULLS LAST, employee_id DESC NULLS LAST, category_id DESC NULLS LAST) = 1
  UNION ALL
  SELECT sign, sale_id, employee_id, category_id, sale_date, amount FROM states JOIN sale_rows ON recorded_at < until
  WHERE sale_id IS NULL
)
SELECT sale_id, employee_id, category_id, sale_date, amount,
       CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(sign)) AS BIGINT) AS copies
FROM latest GROUP BY sale_id, employee_id, category_id, sale_date, amount HAVING sum(sign) <> 0
"""
