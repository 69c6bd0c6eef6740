"""Names and outages over time, and changes between two states of a table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.changes import apply_changes, table_changes
from starforge.operators.intervals import join_spans
from starforge.plans import api_history, versions
from starforge.sources.http import successful_names
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

DAY = dt.datetime(2020, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_names_are_those_of_the_latest_call_before_the_sale(spark, scale):
    folder = os.path.join(data_dir(), scale)
    named = jobs.sales_with_name_at_time(spark, folder).cache()
    assert_same_rows(named.drop("employee_name"), folder, api_history.NAME_TIMES_SQL)
    calls = successful_names(spark.read.parquet(f"{folder}/employee_api_calls.parquet"))
    last = calls.groupBy("employee_id", "called_at").agg(F.max_by("employee_name", "call_id").alias("name"))
    both = named.join(last, (named.employee_id == last.employee_id) & (named.name_called_at == last.called_at), "left")
    assert both.where("not employee_name <=> name").count() == 0
    assert named.where("employee_name is not null").count() > 0


def test_sales_meet_the_spans_that_hold_them(spark):
    seconds = lambda n: DAY + dt.timedelta(seconds=n)
    spans = [(k, seconds(s), seconds(e)) for k, (s, e) in enumerate([(0, 0), (5, 130), (59, 60), (100, 90), (-200, -1)])]
    events = [(k, None if k % 17 == 0 else seconds(k - 150)) for k in range(300)] + [(7, seconds(-143))]
    joined = join_spans(
        spark.createDataFrame(events, "id int, at timestamp_ntz"), "at",
        spark.createDataFrame(spans, "span int, s timestamp_ntz, e timestamp_ntz"), "s", "e", dt.timedelta(minutes=1),
    )
    want = sorted((i, at, span) for i, at in events for span, s, e in spans if at and s <= at <= e)
    assert sorted((r.id, r.at, r.span) for r in joined.collect()) == want


def test_changes_turn_the_old_table_into_the_new_one(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, None)], schema)
    new = spark.createDataFrame([(1, "x"), (2, None), (2, None), (2, None), (3, "y")], schema)
    changes = table_changes(old, new)
    got = {tuple(r) for r in changes.collect()}
    assert got == {(1, "x", "removed", 1), (2, None, "added", 2), (None, None, "removed", 1), (3, "y", "added", 1)}
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(apply_changes(old, changes)) == rows(new)
    assert table_changes(new, new).count() == 0


def test_sales_changes_can_be_applied(spark):
    folder = os.path.join(data_dir(), "odd")
    sales = spark.read.parquet(f"{folder}/sale_rows.parquet")
    old, new = versions.sales_known_at(sales, jobs.REFRESHED_BEFORE), versions.sales_known_at(sales)
    updated = apply_changes(old, jobs.refresh_changes(spark, folder))
    assert updated.exceptAll(new).count() == 0 == new.exceptAll(updated).count()
