"""A clean star for reporting: each sale once, and one dimension row behind every key.

The raw star keeps whatever the sources hold. This one takes each sale in its
latest version and gives every seller and category a key of its own. Sales whose
seller or category is missing or unknown refer to the row with key 0, so joining
the dimensions neither drops nor repeats a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.operators.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_dimension
from starforge.operators.keys import lookup_key, with_gap_free_key
from starforge.plans.fact import ReconciliationError, drop_reason
from starforge.plans.warehouse import Warehouse
from starforge.sources.http import resolve_with_retries

SELLERS = "reporting.dim_seller"
CATEGORIES = "reporting.dim_category"
DAYS = "reporting.dim_date"
SALES = "reporting.fact_sales"
UNKNOWN = "unknown"


class DimensionKeyError(RuntimeError):
    """A dimension has no row for unknown values, or several rows for one key."""


def keyed_dimension(members: DataFrame, member_id: str, key: str, name: str) -> DataFrame:
    """Number the members 1, 2, ... in the order of their ids, and add the unknown one as 0."""
    keyed = with_gap_free_key(members.select(member_id, name), [F.col(member_id).asc()], key).select(key, member_id, name)
    unknown = members.sparkSession.range(1).select(F.col("id").alias(key), F.lit(None).cast("bigint").alias(member_id), F.lit(UNKNOWN).alias(name))
    return keyed.union(unknown)


def require_one_row_per_key(dimension: DataFrame, key: str, member_id: str) -> DataFrame:
    """Stop unless every key and every id has one row, and key 0 exists."""
    found = dimension.agg(
        F.count("*").alias("rows"), F.count_distinct(key).alias("keys"), F.count_distinct(member_id).alias("ids"), F.min(key).alias("least")
    ).first()
    if not found.rows == found["keys"] == found.ids + 1 or found.least != 0:
        raise DimensionKeyError(f"{found.rows} rows hold {found['keys']} keys from {found.least} on for {found.ids} values of {member_id}")
    return dimension


def build_reporting_star(
    wh: Warehouse, latest_sales: DataFrame, categories: DataFrame, calls: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END
) -> DataFrame:
    """Write the three dimensions and then the fact; returns the fact.

    ``latest_sales`` holds each sale once. Sales outside the calendar are left out.
    The fact is published only if it has one row for each of the others.
    """
    sellers = keyed_dimension(resolve_with_retries(calls), "employee_id", "employee_key", "employee_name")
    named = categories.where("category_id is not null").groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    sellers = require_one_row_per_key(wh.land(sellers, SELLERS), "employee_key", "employee_id")
    named = wh.land(keyed_dimension(named, "category_id", "category_key", "category_name"), CATEGORIES)
    named = require_one_row_per_key(named, "category_key", "category_id")
    calendar = wh.land(date_dimension(wh.store.spark, start, end), DAYS)

    before, after = Observation("sales"), Observation("reported sales")
    rows = latest_sales.observe(before, F.count_if(drop_reason("sale_date", start, end).isNull()).alias("belong"))
    for dimension, member_id, key in ((sellers, "employee_id", "employee_key"), (named, "category_id", "category_key")):
        rows = rows.join(dimension.select(member_id, key), member_id, "left").na.fill(0, [key])
    fact = lookup_key(
        rows, calendar, fact_value=F.col("sale_date"), dim_value="calendar_date", dim_key="date_id", key_alias="date_id",
        keep=("sale_id", "employee_key", "category_key", "date_id", "amount"), calendar=True,
    ).observe(after, F.count("*").alias("rows"))

    def check() -> None:
        if after.get["rows"] != before.get["belong"]:
            raise ReconciliationError(f"{SALES} has {after.get['rows']} rows for {before.get['belong']} sales")

    return wh.land(fact, SALES, check=check)


# Reference SQL (DuckDB, input tables as views): the fact of the reporting star.
REPORTING_STAR_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (sale_id) * FROM sale_rows WHERE sale_id IS NOT NULL
  ORDER BY sale_id, recorded_at DESC, sale_date DESC NULLS LAST, amount DESC NULLS LAST,
           employee_id DESC NULLS LAST, category_id DESC NULLS LAST
), sellers AS (
  SELECT employee_id, row_number() OVER (ORDER BY employee_id) AS k FROM (SELECT DISTINCT employee_id FROM employee_api_calls)
), categories AS (
  SELECT category_id, row_number() OVER (ORDER BY category_id) AS k FROM (SELECT DISTINCT category_id FROM category_rows WHERE category_id IS NOT NULL)
)
SELECT sale_id, CAST(coalesce(s.k, 0) AS BIGINT) AS employee_key, CAST(coalesce(c.k, 0) AS BIGINT) AS category_key,
       CAST(date_diff('day', DATE '2017-01-01', sale_date) + 1 AS INTEGER) AS date_id, amount
FROM latest LEFT JOIN sellers s USING (employee_id) LEFT JOIN categories c USING (category_id)
WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'
"""
