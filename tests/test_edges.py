"""Edge semantics of the calendar and the fact, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.calendar import date_dimension, date_series
from starforge.plans.fact import dropped_sales, reconcile, sales_fact, sales_fact_between

D = dt.date
SALES_SCHEMA = "sale_id bigint, employee_id bigint, category_id bigint, sale_date date, amount decimal(18,2)"


def test_calendar_fixture_rows(spark):
    cal = {r.calendar_date: tuple(r) for r in date_dimension(spark, "2017-01-01", "2020-12-31").collect()}
    assert len(cal) == 1461
    assert sum(1 for r in cal.values() if r[-1]) == 417
    assert cal[D(2017, 1, 1)] == (D(2017, 1, 1), 1, 2017, 1, 1, 1, 1, 52, True)
    assert cal[D(2017, 1, 2)] == (D(2017, 1, 2), 2, 2017, 1, 2, 2, 1, 1, False)
    assert cal[D(2017, 1, 7)] == (D(2017, 1, 7), 7, 2017, 1, 7, 7, 1, 1, True)
    assert cal[D(2018, 12, 31)] == (D(2018, 12, 31), 730, 2018, 12, 31, 2, 4, 1, False)
    assert cal[D(2019, 6, 15)] == (D(2019, 6, 15), 896, 2019, 6, 15, 7, 2, 24, True)
    assert cal[D(2020, 2, 29)] == (D(2020, 2, 29), 1155, 2020, 2, 29, 7, 1, 9, True)
    assert cal[D(2020, 12, 31)] == (D(2020, 12, 31), 1461, 2020, 12, 31, 5, 4, 53, False)


def test_calendar_bounds(spark):
    assert date_dimension(spark, "2020-05-05", "2020-05-05").count() == 1
    assert date_dimension(spark, "2020-05-06", "2020-05-05").count() == 0
    assert date_series(spark, "2020-05-06", "2020-05-05").count() == 0


def test_calendar_has_no_shuffle(spark):
    plan = date_dimension(spark, "2017-01-01", "2020-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def _fixture_sales(spark):
    rows = [
        (1, 1, 1, D(2017, 1, 1), Decimal("10.00")),
        (2, 2, 2, D(2020, 12, 31), Decimal("20.50")),
        (3, 1, 2, D(2020, 2, 29), Decimal("-5.25")),
        (3, 1, 2, D(2020, 2, 29), Decimal("-5.25")),
        (4, 99, 99, D(2019, 6, 15), Decimal("7.00")),
        (5, None, None, D(2018, 12, 31), None),
        (6, 1, 1, D(2016, 12, 31), Decimal("1.00")),
        (7, 1, 1, D(2021, 1, 1), Decimal("1.00")),
        (8, 1, 1, None, Decimal("1.00")),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_fact_fixture(spark):
    sales = _fixture_sales(spark)
    got = sorted(map(tuple, sales_fact_between(sales).collect()), key=repr)
    assert got == sorted(
        [
            (1, 1, 1, 1, Decimal("10.00")),
            (2, 2, 2, 1461, Decimal("20.50")),
            (3, 1, 2, 1155, Decimal("-5.25")),
            (3, 1, 2, 1155, Decimal("-5.25")),
            (4, 99, 99, 896, Decimal("7.00")),
            (5, None, None, 730, None),
        ],
        key=repr,
    )
    reasons = {r.sale_id: r.reason for r in dropped_sales(sales).collect()}
    assert reasons == {6: "before_calendar", 7: "after_calendar", 8: "null_date"}
    counts = dict(map(tuple, reconcile(sales).collect()))
    assert counts == {"input_rows": 9, "fact_rows": 6, "dropped_null_date": 1, "dropped_before_calendar": 1, "dropped_after_calendar": 1}


def test_timestamp_sale_matches_its_day_and_extra_columns_change_nothing(spark):
    sales = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2019, 6, 15, 10, 30), Decimal("1.00"), 5, 1999)],
        "sale_id bigint, employee_id bigint, category_id bigint, sale_date timestamp_ntz, amount decimal(18,2), id int, year int",
    )
    calendar = date_dimension(spark)
    assert [tuple(r) for r in sales_fact(sales, calendar).collect()] == [(1, 1, 1, 896, Decimal("1.00"))]


def test_malformed_text_date_raises(spark):
    sales = spark.createDataFrame([(1, 1, 1, "15/06/2019", Decimal("1.00"))], "sale_id bigint, employee_id bigint, category_id bigint, sale_date string, amount decimal(18,2)")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|cannot be parsed|Invalid"):
        sales_fact(sales, date_dimension(spark)).collect()


def test_fact_uses_broadcast_and_a_pruned_scan(spark, scratch):
    path = f"{scratch}/sales"
    _fixture_sales(spark).withColumn("note", F.lit("x")).write.parquet(path)
    plan = sales_fact_between(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=st.dates(D(1990, 1, 1), D(2030, 1, 1)), days=st.integers(-3, 400))
def test_calendar_keys_are_day_offsets(spark, start, days):
    end = start + dt.timedelta(days=days)
    rows = date_dimension(spark, start, end).select("calendar_date", "date_id").collect()
    expected = [(start + dt.timedelta(days=i), i + 1) for i in range(max(days + 1, 0))]
    assert sorted(map(tuple, rows)) == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 5)),
            st.one_of(st.none(), st.dates(D(2016, 6, 1), D(2021, 6, 1))),
        ),
        max_size=40,
    )
)
def test_kept_plus_dropped_equals_input(spark, rows):
    sales = spark.createDataFrame(
        [(i, k, k, d, Decimal("1.00")) for i, (k, d) in enumerate(rows)], SALES_SCHEMA
    )
    kept = sales_fact_between(sales).count()
    dropped = dropped_sales(sales).count()
    assert kept + dropped == len(rows)
