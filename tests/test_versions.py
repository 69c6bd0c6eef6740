"""Sale versions and restated totals against SQL, and their laws."""

from __future__ import annotations

import os

import pytest

from starforge import jobs
from starforge.plans import versions
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

QUERIES = {
    "sale_version_history": versions.SALE_VERSION_HISTORY_SQL,
    "restated_monthly_totals": versions.RESTATED_MONTHLY_TOTALS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, QUERIES[name])


def test_repeated_rows_change_nothing(spark):
    sales = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "sale_rows.parquet"))
    for build in (versions.sale_version_history, versions.restated_monthly_totals):
        once, twice = build(sales), build(sales.union(sales))
        assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
