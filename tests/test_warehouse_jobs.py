"""Landing, promotion, partitioned sink and refresh jobs against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import refresh
from starforge.plans.warehouse import SelfPromotionError, TableExistsError, Warehouse
from starforge.sources.http import LOOKUP_FAILURES_SQL
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "land_categories": (jobs.land_categories, jobs.LAND_CATEGORIES_SQL),
    "dim_category": (jobs.dim_category, jobs.DIM_CATEGORY_SQL),
    "promote_table": (jobs.promote_table, jobs.PROMOTE_TABLE_SQL),
    "self_promotion_rejected": (jobs.self_promotion_rejected, jobs.SELF_PROMOTION_REJECTED_SQL),
    "parquet_sink_partitioned": (jobs.parquet_sink_partitioned, jobs.PARQUET_SINK_PARTITIONED_SQL),
    "refresh_bronze": (jobs.refresh_bronze, jobs.REFRESH_BRONZE_SQL),
    "refresh_dimensions": (jobs.refresh_dimensions, jobs.REFRESH_DIMENSIONS_SQL),
    "refresh_star": (jobs.refresh_star, jobs.REFRESH_STAR_SQL),
    "lookup_failures": (jobs.lookup_failures, LOOKUP_FAILURES_SQL),
    "fact_orphan_keys": (jobs.fact_orphan_keys, jobs.FACT_ORPHAN_KEYS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_dir(), scale)
    assert_same_rows(job(spark, folder), folder, sql)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_save_modes_on_folder_tables(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    a = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, v string")
    b = spark.createDataFrame([(2, "b")], "id bigint, v string")
    wh.write(a, "bronze.t")
    wh.write(b, "bronze.t")
    assert _rows(wh.read("bronze.t")) == [(1, "a"), (1, "a"), (2, "b")]
    wh.write(b, "bronze.t", "overwrite")
    assert _rows(wh.read("bronze.t")) == [(2, "b")]
    wh.write(a, "bronze.t", "ignore")
    assert _rows(wh.read("bronze.t")) == [(2, "b")]
    with pytest.raises(TableExistsError, match="bronze.t"):
        wh.write(a, "bronze.t", "error")
    assert _rows(wh.read("bronze.t")) == [(2, "b")]


def test_failed_source_leaves_landed_table(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    wh.land(spark.createDataFrame([(1,)], "id bigint"), "bronze.x")

    def broken():
        raise OSError("download failed: 404")

    with pytest.raises(OSError):
        wh.land(broken, "bronze.x")
    assert _rows(wh.read("bronze.x")) == [(1,)]
    with pytest.raises(SelfPromotionError):
        wh.promote("bronze.x", "BRONZE.X ")
    assert _rows(wh.read("bronze.x")) == [(1,)]


def test_refresh_twice_changes_nothing(spark, scratch):
    folder = os.path.join(data_dir(), "sf0.001")
    wh = Warehouse.on_folder(spark, scratch)
    sources = jobs.file_sources(spark, folder)
    refresh.refresh_star(wh, sources)
    first = {t: _rows(wh.read(t)) for t in refresh.STAR_TABLES}
    refresh.refresh_star(wh, sources)
    assert {t: _rows(wh.read(t)) for t in refresh.STAR_TABLES} == first


def test_bronze_landings_are_independent(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    old_sales = spark.createDataFrame([(1,)], "sale_id bigint")
    wh.land(old_sales, "bronze.sales")

    def broken_sales():
        raise ConnectionError("source database unreachable")

    sources = refresh.Sources(
        categories=lambda: spark.createDataFrame([(1, "Books")], "category_id bigint, category_name string"),
        sales=broken_sales,
        employees=lambda: spark.createDataFrame([(1, "Ana")], "employee_id bigint, employee_name string"),
    )
    with pytest.raises(refresh.RefreshError, match="bronze.sales"):
        refresh.refresh_bronze(wh, sources)
    assert _rows(wh.read("bronze.sales")) == [(1,)]
    assert _rows(wh.read("bronze.categories")) == [(1, "Books")]
    assert _rows(wh.read("bronze.employees")) == [(1, "Ana")]


def test_refresh_fails_when_the_fact_does_not_reconcile(spark, scratch):
    from starforge.plans.fact import ReconciliationError

    folder = os.path.join(data_dir(), "sf0.001")
    wh = Warehouse.on_folder(spark, scratch)
    refresh.refresh_star(wh, jobs.file_sources(spark, folder))
    refresh.check_fact(wh)
    wh.write(wh.read("gold.fact_sales").limit(1), "gold.fact_sales", "append")
    with pytest.raises(ReconciliationError):
        refresh.check_fact(wh)


def test_a_fact_that_loses_rows_is_not_published(spark, scratch, monkeypatch):
    from starforge.plans.fact import ReconciliationError

    wh = Warehouse.on_folder(spark, scratch)
    refresh.refresh_star(wh, jobs.file_sources(spark, os.path.join(data_dir(), "sf0.001")))
    before = _rows(wh.read("gold.fact_sales"))
    build = refresh.sales_fact
    monkeypatch.setattr(refresh, "sales_fact", lambda sales, calendar: build(sales, calendar).where("date_id <> 1000"))
    with pytest.raises(ReconciliationError, match="landed sales belong"):
        refresh.build_fact(wh)
    assert _rows(wh.read("gold.fact_sales")) == before


def test_a_failed_write_leaves_the_table_readable(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    wh.land(old, "bronze.t")
    failing = old.select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="lost"):
            wh.land(failing, "bronze.t")
        assert _rows(wh.read("bronze.t")) == [(1, "a"), (2, "b")]
    # a table can be rebuilt from itself, with other columns
    wh.land(wh.read("bronze.t").withColumn("n", F.lit(1)), "bronze.t")
    assert _rows(Warehouse.on_folder(spark, scratch).read("bronze.t")) == [(1, "a", 1), (2, "b", 1)]


def test_a_switch_that_fails_leaves_the_table_readable(spark, scratch, monkeypatch):
    wh = Warehouse.on_folder(spark, scratch)
    wh.land(spark.range(3), "bronze.t")

    def stop(path, text):
        raise OSError("no space left")

    monkeypatch.setattr(wh.store.paths, "replace_text", stop)
    with pytest.raises(OSError):
        wh.land(spark.range(9), "bronze.t")
    assert wh.read("bronze.t").count() == 3


def test_partitioned_text_keeps_its_type(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    rows = [("007", 1), ("7", 2), (None, 3)]
    landed = wh.land(spark.createDataFrame(rows, "code string, n int"), "bronze.codes", partition_by=["code"])
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(rows, key=repr)


def test_dimensions_need_no_sales(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    wh.land(spark.createDataFrame([(1, "Books")], "category_id bigint, category_name string"), refresh.BRONZE_CATEGORIES)
    wh.land(spark.createDataFrame([(1, "Ana")], "employee_id bigint, employee_name string"), refresh.BRONZE_EMPLOYEES)
    refresh.refresh_dimensions(wh)
    assert wh.store.tables() == ["bronze.categories", "bronze.employees", "gold.dim_category", "gold.dim_date", "gold.dim_employee"]


def test_a_job_run_twice_keeps_one_table(spark, scratch):
    folder = os.path.join(data_dir(), "sf0.001")
    wh = Warehouse.on_folder(spark, scratch)
    first = jobs.fact_sales(spark, folder, wh).count()
    assert jobs.fact_sales(spark, folder, wh).count() == first
    assert wh.store.tables() == ["gold.dim_date", "gold.fact_sales"]
