"""The shared folder jobs write under, and lineage cuts."""

from __future__ import annotations

from starforge.storage import cut_lineage, new_work_dir, shared_root


def test_shared_root_follows_the_session(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    assert root in {(configured or "").rstrip("/"), (registered or "").rstrip("/")}


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df)
    assert sorted(tuple(r) for r in cut.collect()) == [(i, 2 * i) for i in range(100)]
