"""Incremental loads: batches by recorded date, commits, stops and restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from starforge import jobs
from starforge.operators.calendar import date_dimension
from starforge.operators.quality import latest_versions
from starforge.plans.fact import sales_fact, sales_fact_between
from starforge.plans.incremental import IncrementalLoad
from starforge.plans.upsert import read_latest, read_quarantine, upsert_latest
from starforge.plans.warehouse import FolderStore, Warehouse

SCHEMA = "sale_id bigint, employee_id bigint, category_id bigint, sale_date date, amount decimal(18,2), recorded_at timestamp_ntz"


def _sales(spark):
    base = dt.datetime(2018, 1, 1, 8)
    rows = []
    for i in range(60):
        recorded = base + dt.timedelta(days=i % 12, hours=i % 5)
        sale_day = (recorded - dt.timedelta(days=(30 if i % 7 == 0 else 0))).date()
        rows.append((i % 17, i % 4, i % 3, None if i % 11 == 0 else sale_day, Decimal(i) / 4, recorded))
    rows.append(rows[5])  # an exact repeat lands twice
    return spark.createDataFrame(rows, SCHEMA)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("days_per_job", [1, 5])
def test_landing_equals_source_and_reruns_add_nothing(spark, scratch, days_per_job):
    sales = _sales(spark)
    load = IncrementalLoad(FolderStore(spark, scratch), "bronze.sales", "recorded_at")
    assert load.run(sales, days_per_job) == 12
    assert _bag(load.read()) == _bag(sales)
    assert load.run(sales, days_per_job) == 0
    assert _bag(load.read()) == _bag(sales)
    assert load.recorded_to() == "2018-01-12 12:00:00.000000"


def test_rows_that_arrive_later_on_a_begun_day_are_loaded(spark, scratch):
    sales = _sales(spark)
    load = IncrementalLoad(FolderStore(spark, scratch), "bronze.sales", "recorded_at")
    noon = sales.where("recorded_at < timestamp_ntz'2018-01-07 10:30:00'")
    load.run(noon, 2)
    assert 0 < noon.count() < sales.count()
    load.run(sales, 2)
    assert _bag(load.read()) == _bag(sales)


def test_the_session_time_zone_does_not_matter(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        sales = _sales(spark)
        load = IncrementalLoad(FolderStore(spark, scratch), "bronze.sales", "recorded_at")
        load.run(sales, 1, max_jobs=5)
        load.run(sales, 1)
        assert _bag(load.read()) == _bag(sales)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fact_resumes_after_a_stop_between_write_and_commit(spark, scratch):
    sales = _sales(spark)
    calendar = date_dimension(spark)
    load = IncrementalLoad(FolderStore(spark, scratch), "gold.fact_sales", "recorded_at", lambda rows: sales_fact(rows, calendar))
    calls = []

    def stop_second(dates):
        calls.append(dates)
        if len(calls) == 2:
            raise Stop()

    with pytest.raises(Stop):
        load.run(sales, 3, after_write=stop_second)
    assert load.recorded_to().startswith("2018-01-03")
    load.run(sales, 3)
    assert _bag(load.read()) == _bag(sales_fact_between(sales))


def test_new_arrivals_form_new_batches(spark, scratch):
    sales = _sales(spark)
    load = IncrementalLoad(FolderStore(spark, scratch), "bronze.sales", "recorded_at")
    first = sales.where("recorded_at < timestamp_ntz'2018-01-07 00:00:00'")
    load.run(first, 2)
    assert _bag(load.read()) == _bag(first)
    load.run(sales, 4)
    assert _bag(load.read()) == _bag(sales)


ARGS = dict(key="sale_id", order=jobs.LATEST_ORDER, carry=jobs.LATEST_COLUMNS)
NULL_KEY = (None, 1, 1, dt.date(2018, 1, 2), Decimal("9.00"), dt.datetime(2018, 1, 2))


def _halves(sales):
    cut = "timestamp_ntz'2018-01-06 00:00:00'"
    return sales.where(f"recorded_at < {cut}"), sales.where(f"recorded_at >= {cut}")


def test_upsert_in_batches_equals_one_merge(spark, scratch):
    sales = _sales(spark).unionByName(spark.createDataFrame([NULL_KEY], SCHEMA))
    wh = Warehouse.on_folder(spark, scratch)
    first, rest = _halves(sales)
    expected = _bag(latest_versions(sales, **ARGS))
    upsert_latest(wh, "gold.latest", first, **ARGS, buckets=8)
    assert _bag(upsert_latest(wh, "gold.latest", rest, **ARGS, buckets=64)) == expected
    # the same rows again, alone and among others, change nothing
    assert _bag(upsert_latest(wh, "gold.latest", rest, **ARGS)) == expected
    new = spark.createDataFrame([(999, 1, 1, None, None, dt.datetime(2019, 1, 1))], SCHEMA)
    after = upsert_latest(wh, "gold.latest", sales.unionByName(new), **ARGS)
    assert _bag(after.where("sale_id <> 999")) == expected and after.where("sale_id = 999").count() == 1
    assert [tuple(r)[1:] for r in read_quarantine(wh, "gold.latest").collect()] == [(*NULL_KEY[1:], 1)]


def test_upsert_survives_a_stop_before_the_switch(spark, scratch, monkeypatch):
    sales = _sales(spark).unionByName(spark.createDataFrame([NULL_KEY], SCHEMA))
    wh = Warehouse.on_folder(spark, scratch)
    first, rest = _halves(sales)
    before = _bag(upsert_latest(wh, "gold.latest", first, **ARGS, buckets=8))

    def stop(path, text):
        raise Stop()

    with monkeypatch.context() as stopped:
        stopped.setattr(wh.store.paths, "replace_text", stop)
        with pytest.raises(Stop):
            upsert_latest(wh, "gold.latest", rest, **ARGS)
    assert _bag(read_latest(wh, "gold.latest")) == before
    assert _bag(upsert_latest(wh, "gold.latest", rest, **ARGS)) == _bag(latest_versions(sales, **ARGS))
    assert read_quarantine(wh, "gold.latest").count() == 1


def test_upsert_of_only_null_keys_into_a_new_table(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    assert upsert_latest(wh, "gold.latest", spark.createDataFrame([NULL_KEY, NULL_KEY], SCHEMA), **ARGS).count() == 0
    assert [r.copies for r in read_quarantine(wh, "gold.latest").collect()] == [2]
