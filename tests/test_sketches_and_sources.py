"""Daily sketches, the key range source, slices of database tables and repeated deliveries."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators import sketches
from starforge.plans.warehouse import JdbcStore, Warehouse
from starforge.sinks.jdbc import run_statements, write_jdbc
from starforge.sources.http import CallFailed, last_names
from starforge.sources.jdbc import JdbcConnection, read_jdbc, read_jdbc_evenly
from starforge.sources.key_range import KeyRangeReader, KeyRangeSource
from starforge.streaming.sales_stream import read_sales_stream, start_distinct_stream
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

ROLLING_SQL = """
WITH days AS (SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(g))
SELECT d, count(s.recorded_at), count(DISTINCT sale_id), count(DISTINCT employee_id)
FROM days LEFT JOIN sale_rows s ON sale_date BETWEEN d - 29 AND d GROUP BY d
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_counts_are_close_to_exact_ones(spark, scratch, scale):
    folder = os.path.join(data_dir(), scale)
    wh = Warehouse.on_folder(spark, scratch)
    got = {r[0]: r[1:] for r in jobs.rolling_distinct_sales(spark, folder, wh).collect()}
    exact = {r[0]: r[1:] for r in duckdb_rows(folder, ROLLING_SQL)[1]}
    assert len(got) == 1461 == len(exact)
    for day, (rows, sales, sellers) in exact.items():
        assert got[day][0] == rows
        assert abs(got[day][1] - sales) <= 0.05 * sales and abs(got[day][2] - sellers) <= 0.05 * sellers
    year = sketches.count_span(wh.read("gold.daily_sales_summaries"), "2018-01-01", "2018-12-31").first()
    sales = spark.read.parquet(f"{folder}/sale_rows.parquet").where("year(sale_date) = 2018")
    assert year.row_count == sales.count()
    assert year.sale_id == pytest.approx(sales.select("sale_id").distinct().count(), rel=0.05)


def answer(url: str, timeout: float):
    """A made-up service: keys that end in 3 fail at first, those in 7 always, without any text."""
    key = int(url.rpartition("=")[2])
    if key % 10 == 7:
        raise CallFailed(None)
    return (200, "text/plain", f"name {key}".encode()) if key % 10 != 3 else (503, None, None)


class StandInSource(KeyRangeSource):
    transport = staticmethod(answer)

    @classmethod
    def name(cls) -> str:
        return "stand_in"


def test_a_key_range_is_fetched_in_planned_partitions(spark):
    spark.dataSource.register(StandInSource)
    options = {"url": "https://names.invalid", "start": 1, "end": 101, "partitions": 6, "attempts": 2, "backoff": 0}
    calls = spark.read.format("stand_in").options(**options).load().cache()
    assert calls.rdd.getNumPartitions() == 6
    per_key = Counter(r.employee_id for r in calls.collect())
    assert per_key == {k: 2 if k % 10 in (3, 7) else 1 for k in range(1, 101)}
    names = {r.employee_id: r.employee_name for r in last_names(calls).collect()}
    assert (names[5], names[13], names[17]) == ("name 5", "Error 503", None)
    with pytest.raises(Exception, match="needs the options start, end"):
        spark.read.format("stand_in").option("url", "x").load().count()


@pytest.mark.parametrize("start, end, wanted", [(1, 101, 7), (5, 5, 3), (9, 2, 3), (0, 2, 8)])
def test_partitions_cover_the_range_once(start, end, wanted):
    ranges = KeyRangeReader({"start": start, "end": end, "partitions": wanted}, answer).partitions()
    assert [k for r in ranges for k in range(r.start, r.end)] == list(range(start, end))


def derby(scratch) -> JdbcConnection:
    return JdbcConnection(f"jdbc:derby:{scratch}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def test_tables_without_numbers_are_read_in_slices(spark, scratch):
    conn = derby(scratch)
    # made up for the test: one value on a third of the rows, NULLs, blanks, quotes and a long common start
    values = ["same/start/of/all"] * 40 + [None, "", " ", "it's", "é", "É"] * 2 + [f"same/start/of/all/{k % 37}" for k in range(80)]
    rows = [(v, f"2020-01-{k % 28 + 1:02}") for k, v in enumerate(values)]
    write_jdbc(spark.createDataFrame(rows, "v string, d string").withColumn("d", F.to_date("d")), conn, "t0", "overwrite")
    run_statements(spark, conn, [
        'CREATE TABLE t ("v" VARCHAR(200), "d" DATE)', 'INSERT INTO t SELECT CAST("v" AS VARCHAR(200)), "d" FROM t0',
    ])
    want = Counter((v, d) for v, d in rows)
    for column in (None, "v", "d"):
        for slices in (1, 3, 8, 500):
            back = read_jdbc_evenly(spark, conn, "t", column, slices)
            assert Counter((r.v, str(r.d)) for r in back.collect()) == want
            if slices == 3:
                sizes = [len(p) for p in back.rdd.glom().collect()]
                assert len(sizes) == 3 and max(sizes) < 0.6 * len(rows)


def test_a_failed_replacement_keeps_the_old_table(spark, scratch):
    store = JdbcStore(spark, derby(scratch))
    old = spark.createDataFrame([(1, 2.5)], "id long, price double")
    store.replace(old, "report")
    failing = spark.range(100).select("id", F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(1).cast("int").alias("n"))
    with pytest.raises(Exception, match="lost"):
        store.replace(failing, "report")
    assert [tuple(r) for r in store.read("report").collect()] == [(1, 2.5)]
    store.replace(spark.createDataFrame([("a",)], "name string"), "report")
    assert [tuple(r) for r in store.read("report").collect()] == [("a",)]
    names = read_jdbc(spark, store.conn, "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') names").collect()
    assert [r[0] for r in names] == ["REPORT"]


def test_repeated_deliveries_are_taken_in_once_across_a_restart(spark, scratch):
    schema = "sale_id long, amount double, recorded_at timestamp_ntz"
    rows = [(k if k % 5 else None, None if k % 7 == 0 else 1.0 * k, None) for k in range(50)]
    sales = spark.createDataFrame(rows, schema).withColumn("recorded_at", F.lit("2020-01-01 10:00:00").cast("timestamp_ntz"))
    for _ in range(2):
        sales.union(sales).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_sales_stream(spark, f"{scratch}/in", sales.schema)
        start_distinct_stream(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == sales.distinct().count() and back.exceptAll(sales.distinct()).count() == 0
