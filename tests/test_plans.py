"""Physical-plan properties the jobs rely on at scale, read from explain()."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.calendar import date_dimension
from starforge.plans.fact import sales_fact_between
from starforge.plans.incremental import IncrementalLoad
from starforge.plans.warehouse import FolderStore
from tests.conftest import data_dir, inputs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _sales(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.01", "sale_rows.parquet"))


def test_fact_is_map_only_with_a_pruned_filtered_scan(spark, capsys):
    plan = _plan(sales_fact_between(_sales(spark)), capsys)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    scan = plan.split("Scan parquet")[-1]
    assert "recorded_at" not in scan.split("ReadSchema:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(sale_date" in scan and "LessThanOrEqual(sale_date" in scan


def test_calendar_needs_no_exchange(spark, capsys):
    plan = _plan(date_dimension(spark), capsys)
    assert "Exchange" not in plan and "Window" not in plan


@pytest.mark.parametrize("limit, join", [("10MB", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_spark_joins_dimensions_by_their_size(spark, limit, join):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        view = jobs.star_view(spark, inputs("sf0.001"))
        view.collect()
        final = view._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
        assert f"{join} [employee_id" in final and f"{join} [category_id" in final
        assert "BroadcastHashJoin [calendar_date" in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_incremental_batch_predicate_reaches_the_scan(spark, scratch, capsys):
    load = IncrementalLoad(FolderStore(spark, scratch), "bronze.sales", "recorded_at")
    rows = load._of_dates(_sales(spark), dt.date(2018, 1, 1), dt.date(2018, 1, 2))
    plan = _plan(rows, capsys)
    assert "GreaterThanOrEqual(recorded_at" in plan and "LessThan(recorded_at" in plan


def test_key_lookup_never_shuffles_the_facts(spark, capsys):
    sales = _sales(spark).withColumn("year", F.lit(1)).withColumn("id", F.lit(2))
    plan = _plan(sales_fact_between(sales), capsys)
    assert "Exchange hashpartitioning" not in plan


def test_streaming_fact_is_a_broadcast_stream_static_join(spark, scratch, capsys):
    from starforge.plans.fact import sales_fact
    from starforge.streaming.sales_stream import read_sales_stream

    source = os.path.join(scratch, "in")
    _sales(spark).limit(10).write.parquet(source)
    stream = read_sales_stream(spark, source, _sales(spark).schema)
    fact = sales_fact(stream, date_dimension(spark))
    plan = _plan(fact, capsys)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
