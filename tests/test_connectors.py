"""JDBC on an embedded Derby database (no server) and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starforge.plans.warehouse import FolderStore, JdbcStore, Warehouse
from starforge.sinks.jdbc import write_jdbc
from starforge.sources.jdbc import JdbcConnection, read_jdbc, read_jdbc_evenly
from starforge.streaming.sales_stream import read_sales_stream, start_daily_totals_stream, start_fact_stream

SALES_SCHEMA = "sale_id bigint, employee_id bigint, category_id bigint, sale_date date, amount decimal(18,2), recorded_at timestamp_ntz"


def _derby(scratch):
    return JdbcConnection(f"jdbc:derby:{scratch}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def _sales(spark):
    rows = [
        (None, 1, 1, dt.date(2017, 1, 1), Decimal("1.00"), dt.datetime(2017, 1, 1, 9, 0, 0, 123456)),
        (-5, 2, None, dt.date(2018, 1, 1), Decimal("-2.50"), dt.datetime(2018, 1, 9)),
        (10, None, 3, None, None, dt.datetime(2019, 1, 1)),
        (10, None, 3, None, None, dt.datetime(2019, 1, 1)),
        (1000, 4, 4, dt.date(2020, 2, 29), Decimal("999999999.99"), dt.datetime(2020, 3, 1)),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sliced_read_returns_every_row_once(spark, scratch):
    conn = _derby(scratch)
    sales = _sales(spark)
    write_jdbc(sales, conn, "src.sales", "overwrite")
    sliced = read_jdbc(spark, conn, "src.sales", column="sale_id", lower=0, upper=20, slices=4)
    assert sliced.rdd.getNumPartitions() == 4
    assert _rows(sliced) == _rows(sales)
    assert dict(sliced.dtypes)["recorded_at"] == "timestamp_ntz"


def test_one_extreme_id_does_not_fill_one_slice(spark, scratch):
    conn = _derby(scratch)
    ids = spark.range(1, 4001).selectExpr("id", "'x' AS v").union(spark.sql("SELECT 900000000000L, 'far'")).union(spark.sql("SELECT NULL, 'none'"))
    write_jdbc(ids, conn, "src.ids", "overwrite")
    sliced = read_jdbc_evenly(spark, conn, "src.ids", "id", slices=8)
    assert _rows(sliced) == _rows(ids)
    sizes = [r["count"] for r in sliced.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 4002 / 4


def test_a_replaced_database_table_may_change_its_columns(spark, scratch):
    store = JdbcStore(spark, _derby(scratch))
    store.replace(spark.createDataFrame([(1, "a")], "id bigint, v string"), "gold.t")
    store.replace(spark.createDataFrame([(2, "b")], "id bigint, v string"), "gold.t")
    assert _rows(store.read("gold.t")) == [(2, "b")]
    store.replace(spark.createDataFrame([(3, "c", 1)], "id bigint, v string, n int"), "gold.t")
    assert _rows(store.read("gold.t")) == [(3, "c", 1)]
    tables = read_jdbc(spark, store.conn, "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') t")
    assert [r[0] for r in tables.collect()] == ["T"]


def test_parallel_overwrite_keeps_table_definition(spark, scratch):
    conn = _derby(scratch)
    # The table was defined with an INTEGER id; a truncating overwrite keeps that.
    old = spark.createDataFrame([(9, "old")], "id bigint, v string")
    write_jdbc(old, conn, "gold.w", "overwrite", createTableColumnTypes="id INTEGER")
    new = spark.range(100).select(F.col("id"), F.col("id").cast("string").alias("v"))
    write_jdbc(new, conn, "gold.w", "overwrite", connections=4, truncate=True)
    back = read_jdbc(spark, conn, "gold.w")
    assert dict(back.dtypes)["id"] == "int"
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in new.collect())


def test_fact_stream_restarts_without_repeats(spark, scratch):
    source, sink, ckpt = f"{scratch}/in", f"{scratch}/fact", f"{scratch}/ckpt"
    sales = _sales(spark)
    sales.where(F.col("recorded_at") < dt.datetime(2018, 6, 1)).coalesce(1).write.parquet(source)
    start_fact_stream(read_sales_stream(spark, source, SALES_SCHEMA), sink, ckpt).awaitTermination()
    sales.where(F.col("recorded_at") >= dt.datetime(2018, 6, 1)).coalesce(1).write.mode("append").parquet(source)
    start_fact_stream(read_sales_stream(spark, source, SALES_SCHEMA), sink, ckpt).awaitTermination()
    start_fact_stream(read_sales_stream(spark, source, SALES_SCHEMA), sink, ckpt).awaitTermination()
    assert _rows(spark.read.parquet(sink)) == sorted(
        [(None, 1, 1, 1, Decimal("1.00")), (-5, 2, None, 366, Decimal("-2.50")), (1000, 4, 4, 1155, Decimal("999999999.99"))],
        key=repr,
    )


def test_daily_totals_stream_counts_late_rows_once(spark, scratch):
    source, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    store = FolderStore(spark, f"{scratch}/wh")
    early = [(1, 1, 1, dt.date(2020, 1, 1), Decimal("1.00"), dt.datetime(2020, 1, 1))]
    late = [(2, 1, 1, dt.date(2020, 1, 1), Decimal("2.00"), dt.datetime(2021, 1, 1)), (3, 1, 1, None, Decimal("5.00"), dt.datetime(2021, 1, 1))]
    spark.createDataFrame(early, SALES_SCHEMA).write.parquet(source)
    start_daily_totals_stream(read_sales_stream(spark, source, SALES_SCHEMA), store, "gold.totals", ckpt).awaitTermination()
    spark.createDataFrame(late, SALES_SCHEMA).write.mode("append").parquet(source)
    start_daily_totals_stream(read_sales_stream(spark, source, SALES_SCHEMA), store, "gold.totals", ckpt).awaitTermination()
    start_daily_totals_stream(read_sales_stream(spark, source, SALES_SCHEMA), store, "gold.totals", ckpt).awaitTermination()
    assert _rows(store.read("gold.totals")) == [(dt.date(2020, 1, 1), 2, Decimal("3.00"))]


def test_bronze_refresh_with_a_sliced_database_source(spark, scratch):
    from starforge.plans import refresh

    conn = _derby(scratch)
    sales = _sales(spark)
    write_jdbc(sales, conn, "src.sales", "overwrite")
    categories = spark.createDataFrame([(1, "Books"), (None, "Unfiled")], "category_id bigint, category_name string")
    employees = spark.createDataFrame([(1, "Ana"), (2, "Error 404")], "employee_id bigint, employee_name string")
    wh = Warehouse.on_folder(spark, f"{scratch}/wh")
    sources = refresh.Sources(
        categories=lambda: categories,
        sales=lambda: read_jdbc_evenly(spark, conn, "src.sales", "sale_id", 4),
        employees=lambda: employees,
    )
    assert refresh.refresh_star(wh, sources) == list(refresh.STAR_TABLES)
    assert _rows(wh.read("bronze.sales")) == _rows(sales)
    assert wh.read("gold.fact_sales").count() == 3


def test_full_refresh_into_a_database_warehouse(spark, scratch):
    from starforge import jobs
    from starforge.plans import refresh
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "sf0.001")
    wh = Warehouse(JdbcStore(spark, _derby(scratch), connections=2))
    refresh.refresh_star(wh, jobs.file_sources(spark, folder))
    counts = dict(tuple(r) for r in refresh.table_counts(wh, list(refresh.STAR_TABLES)).collect())
    sales = spark.read.parquet(os.path.join(folder, "sale_rows.parquet"))
    assert counts["bronze.sales"] == sales.count()
    assert counts["gold.dim_date"] == 1461
    in_calendar = sales.where("sale_date between date'2017-01-01' and date'2020-12-31'").count()
    assert counts["gold.fact_sales"] == in_calendar
    assert dict(wh.read("gold.fact_sales").dtypes)["amount"] == "decimal(18,2)"
