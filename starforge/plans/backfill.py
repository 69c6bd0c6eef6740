"""Rebuild closed months of the sales fact without touching the others.

The fact is stored by calendar month. A backfill reads only the sales dated in
the months it rebuilds, writes their fact rows once into a folder of their own and
then switches these months to it in one step. If it fails before the switch, the
table stays as it was; run again, it gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import as_date
from starforge.operators.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_dimension, to_date_value
from starforge.plans.fact import FACT_COLUMNS, sales_fact
from starforge.plans.upsert import read_buckets, read_manifest, write_buckets
from starforge.plans.warehouse import Warehouse


def _month(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def _write(wh: Warehouse, table: str, sales: DataFrame, kept: dict[str, str], start: dt.date, end: dt.date) -> DataFrame:
    fact = sales_fact(sales, date_dimension(sales.sparkSession, start, end), carry=("sale_date",))
    month = _month(as_date("sale_date"))
    calendar = {"calendar_start": start.isoformat(), "calendar_end": end.isoformat()}
    write_buckets(wh.store, table, fact.withColumn("month", month).drop("sale_date"), F.col("month"), kept, **calendar)
    return read_monthly_fact(wh, table)


def read_monthly_fact(wh: Warehouse, table: str) -> DataFrame:
    """The fact's rows of all months."""
    manifest = read_manifest(wh.store, table)
    if manifest is None:
        raise LookupError(f"{table} has not been built yet")
    return read_buckets(wh.store, table, manifest, sorted(map(int, manifest["folders"]))).select(*FACT_COLUMNS)


def build_monthly_fact(wh: Warehouse, table: str, sales: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Build the fact against the calendar from ``start`` to ``end``, replacing all months."""
    return _write(wh, table, sales, {}, to_date_value(start), to_date_value(end))


def backfill_months(wh: Warehouse, table: str, sales: DataFrame, first, last) -> DataFrame:
    """Rebuild the months from that of ``first`` to that of ``last`` from ``sales``; returns the whole fact.

    A rebuilt month without sales becomes empty. The calendar is the one the fact was built
    with, so date keys keep their meaning.
    """
    manifest = read_manifest(wh.store, table)
    if manifest is None:
        raise LookupError(f"{table} has not been built yet")
    low, high = (day.year * 100 + day.month for day in map(to_date_value, (first, last)))
    if low > high:
        raise ValueError(f"the first month, {low}, comes after the last, {high}")
    kept = {month: folder for month, folder in manifest["folders"].items() if not low <= int(month) <= high}
    begin = to_date_value(first).replace(day=1)
    end = (to_date_value(last).replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    day = F.col("sale_date")  # compared as stored, so the scan skips other dates
    dated = sales.where((day >= F.lit(begin)) & (day < F.lit(end)))
    return _write(wh, table, dated, kept, to_date_value(manifest["calendar_start"]), to_date_value(manifest["calendar_end"]))


# Reference SQL (DuckDB, input tables as views): the fact known at the end of 2019,
# with October to December 2019 rebuilt from all sales.
FACT_BACKFILL_SQL = """
SELECT sale_id, employee_id, category_id,
       CAST(date_diff('day', DATE '2017-01-01', sale_date) + 1 AS INTEGER) AS date_id, amount
FROM sale_rows
WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'
  AND (recorded_at < TIMESTAMP '2020-01-01' OR sale_date BETWEEN DATE '2019-10-01' AND DATE '2019-12-31')
"""
