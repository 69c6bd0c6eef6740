"""Checks whose result SQL cannot state exactly: brute force and tolerances."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.keys import rank_in_ranges, with_gap_free_key
from tests.conftest import data_dir


def _folder(scale):
    return os.path.join(data_dir(), scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_name_collisions_brute_force(spark, scale):
    rows = duckdb.sql(f"SELECT category_id, category_name FROM '{_folder(scale)}/category_rows.parquet'").fetchall()
    forms = defaultdict(lambda: {"names": set(), "rows": 0, "ids": set()})
    for cid, name in rows:
        if name is None:
            continue
        form = unicodedata.normalize("NFC", name).strip().casefold()
        forms[form]["names"].add(name)
        forms[form]["rows"] += 1
        if cid is not None:
            forms[form]["ids"].add(cid)
    expected = {f: (len(v["names"]), v["rows"], len(v["ids"])) for f, v in forms.items() if len(v["names"]) >= 2}
    got = {r["normalized_name"]: (r["variants"], r["rows"], r["ids"]) for r in jobs.category_name_collisions(spark, _folder(scale)).collect()}
    assert got == expected
    assert expected, "the inputs hold case and Unicode-form variants"


def test_name_collision_law(spark):
    # Made-up names: case, outer spaces and decomposed accents must not separate them.
    df = spark.createDataFrame(
        [(1, "Café"), (2, " CAFÉ "), (3, "Café"), (None, "café"), (4, None), (5, "Tea")],
        "category_id bigint, category_name string",
    )
    from starforge.operators.quality import name_collisions

    out = {r["normalized_name"]: (r["variants"], r["rows"], r["ids"]) for r in name_collisions(df, "category_name", "category_id").collect()}
    assert out == {"café": (4, 4, 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, scale):
    exact = {
        (y, m): (n, d)
        for y, m, n, d in duckdb.sql(
            f"SELECT year(sale_date), month(sale_date), count(*), count(DISTINCT sale_id) "
            f"FROM '{_folder(scale)}/sale_rows.parquet' WHERE sale_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = jobs.approx_distinct_sales_by_month(spark, _folder(scale)).collect()
    assert {(r["year"], r["month"]) for r in got} == set(exact)
    for r in got:
        n, d = exact[(r["year"], r["month"])]
        assert r["rows"] == n
        assert abs(r["approx_distinct_sale_ids"] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, scale):
    values = defaultdict(list)
    for cid, amt in duckdb.sql(
        f"SELECT category_id, amount FROM '{_folder(scale)}/sale_rows.parquet' WHERE amount IS NOT NULL"
    ).fetchall():
        values[cid].append(float(amt))
    got = jobs.approx_amount_quantiles_by_category(spark, _folder(scale)).collect()
    assert {r["category_id"] for r in got} == set(values)
    for r in got:
        vs = values[r["category_id"]]
        n = len(vs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            at_most = sum(1 for x in vs if x <= v)
            at_least = sum(1 for x in vs if x >= v)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n


def test_validate_sales_schema_on_inputs(spark):
    rows = {r["column_name"]: tuple(r) for r in jobs.validate_sales_schema(spark, _folder("sf0.01")).collect()}
    assert rows["amount"] == ("amount", "DECIMAL(18,2)", "DECIMAL(18,2)", True)
    assert rows["recorded_at"] == ("recorded_at", None, "TIMESTAMP_NTZ", True)
    assert all(r[3] for r in rows.values())


def test_gap_free_key_with_a_hot_value(spark):
    # One value repeated on a third of the rows, plus NULLs, must still get 1..N.
    rows = [(i % 7 if i % 3 else 3, None if i % 11 == 0 else f"n{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, name string")
    keyed = with_gap_free_key(df, [F.col("name").asc_nulls_first(), F.col("k").asc_nulls_first()], "key")
    got = [(r["key"], r["name"], r["k"]) for r in keyed.collect()]
    assert sorted(g[0] for g in got) == list(range(1, 3001))
    ordered = [(g[1], g[2]) for g in sorted(got)]
    expected = sorted(((n, k) for k, n in rows), key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert ordered == expected


def test_rows_of_one_busy_day_are_spread_over_tasks(spark):
    # a third of the rows are equal in every column, and all share one day
    day = dt.datetime(2020, 5, 1)
    rows = [(day if k % 3 == 0 else day + dt.timedelta(seconds=k), k % 3 * k) for k in range(6000)]
    df = spark.createDataFrame(rows, "recorded_at timestamp_ntz, sale_id long").repartition(4)
    order = [F.col("recorded_at").asc_nulls_first(), F.col("sale_id").asc_nulls_first()]
    with_setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in rank_in_ranges(df, order).groupBy("__range").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_setting)
    assert len(sizes) == 8 and max(sizes) < 1.5 * 6000 / 8
    keyed = sorted((r.row_key, r.recorded_at, r.sale_id) for r in with_gap_free_key(df, order, "row_key").collect())
    assert [k[1:] for k in keyed] == sorted(rows) and [k[0] for k in keyed] == list(range(1, 6001))


def test_gap_free_key_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert with_gap_free_key(df, [F.col("k")], "key").count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "é", "B"]))), max_size=60))
def test_gap_free_key_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "k int, name string")
    order = [F.col("name").asc_nulls_first(), F.col("k").asc_nulls_first()]
    got = sorted((r["key"], r["name"], r["k"]) for r in with_gap_free_key(df, order, "key").collect())
    expected = df.select(F.row_number().over(Window.orderBy(*order)).alias("key"), "name", "k").collect()
    assert got == sorted(tuple(r) for r in expected)
