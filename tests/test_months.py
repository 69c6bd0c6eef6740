"""Backfilled months of the fact, and the forecast of monthly sales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import backfill
from starforge.plans.forecast import forecast_category_sales
from starforge.plans.warehouse import Warehouse
from tests.conftest import data_dir, inputs
from tests.oracle import assert_same_rows

TABLE = "gold.fact_sales_monthly"


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, scale):
    folder = os.path.join(data_dir(), scale)
    assert_same_rows(jobs.fact_backfill(spark, folder), folder, backfill.FACT_BACKFILL_SQL)


def test_a_failed_backfill_leaves_the_table_and_a_second_one_changes_nothing(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    sales = spark.read.parquet(f"{inputs('sf0.001')}/sale_rows.parquet")
    before = backfill.build_monthly_fact(wh, TABLE, sales.where("recorded_at < timestamp_ntz'2020-01-01 00:00:00'")).cache()
    broken = sales.withColumn("amount", F.when(F.col("sale_date") == "2019-11-05", F.raise_error(F.lit("unreadable")).cast("decimal(18,2)")).otherwise(F.col("amount")))
    with pytest.raises(Exception, match="unreadable"):
        backfill.backfill_months(wh, TABLE, broken, "2019-10-01", "2019-12-31").count()
    assert same(backfill.read_monthly_fact(wh, TABLE), before)
    once = backfill.backfill_months(wh, TABLE, sales, "2019-10-15", "2019-12-01")
    assert once.count() > before.count()
    assert same(backfill.backfill_months(wh, TABLE, sales, "2019-10-01", "2019-12-31"), once)


def test_a_rebuilt_month_without_sales_is_empty(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    sales = spark.createDataFrame([(1, 1, 1, "2019-10-31", 5), (2, 1, 1, "2019-11-30", 5), (3, 1, 1, "2019-12-01", 5)], "sale_id long, employee_id long, category_id long, sale_date string, amount int")
    sales = sales.withColumn("sale_date", F.to_date("sale_date"))
    backfill.build_monthly_fact(wh, TABLE, sales)
    left = backfill.backfill_months(wh, TABLE, sales.where("sale_id = 1"), "2019-11-01", "2019-11-30")
    assert sorted(r.sale_id for r in left.collect()) == [1, 3]
    none = backfill.backfill_months(wh, TABLE, sales.where("false"), "2019-01-01", "2019-12-31")
    assert none.count() == 0
    with pytest.raises(LookupError):
        backfill.backfill_months(wh, "gold.other", sales, "2019-11-01", "2019-11-30")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_errs_less_than_last_year_repeated(spark, scale):
    sales = spark.read.parquet(f"{inputs(scale)}/sale_rows.parquet")
    got = {(r.category_id, r.month): r.forecast_count for r in forecast_category_sales(sales, 2020).collect()}
    known = sales.where("recorded_at < timestamp_ntz'2020-01-01 00:00:00' and category_id is not null and sale_date >= '2017-01-01' and sale_date <= '2019-12-31'")
    counts = lambda rows, year: {
        (r[0], r[1]): r[2] for r in rows.where(F.year("sale_date") == year).groupBy("category_id", F.month("sale_date")).count().collect()
    }
    last, truth = counts(known, 2019), counts(sales, 2020)
    assert set(got) == {(r[0], m) for r in known.select("category_id").distinct().collect() for m in range(1, 13)}
    assert min(got.values()) >= 0
    error = lambda forecast: sum((forecast.get(k, 0) - truth.get(k, 0)) ** 2 for k in got)
    print(scale, error(got), error(last))
    assert error(got) <= error(last)


def test_forecast_ignores_later_recordings_and_follows_a_stable_season(spark):
    rows = [(1, f"{year}-{month:02d}-10", f"{year}-{month:02d}-11 00:00:00") for year in (2017, 2018, 2019) for month in range(1, 13) for _ in range(month)]
    rows += [(2, f"{year}-{month:02d}-10", f"{year}-{month:02d}-11 00:00:00") for year in (2017, 2018, 2019) for month in range(1, 13) for _ in range(13 - month)]
    late = [(1, "2019-05-01", "2020-01-01 00:00:00"), (3, "2019-05-01", "2020-02-01 00:00:00"), (None, "2019-05-01", "2019-05-02 00:00:00"), (1, None, "2019-05-02 00:00:00")]
    schema = "category_id long, sale_date string, recorded_at string"
    typed = lambda rows: spark.createDataFrame(rows, schema).selectExpr("category_id", "cast(sale_date as date) sale_date", "cast(recorded_at as timestamp_ntz) recorded_at")
    got = {(r.category_id, r.month): r.forecast_count for r in forecast_category_sales(typed(rows + late), 2020).collect()}
    assert got == pytest.approx({(c, m): m if c == 1 else 13 - m for c in (1, 2) for m in range(1, 13)})
    assert forecast_category_sales(typed(late[1:]), 2020).count() == 0
