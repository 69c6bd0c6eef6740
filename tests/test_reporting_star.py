"""Keys of the reporting star."""

from __future__ import annotations

import os

import pytest

from starforge import jobs
from starforge.plans import reporting_star as star
from starforge.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_joining_the_dimensions_keeps_every_sale_once(spark, scratch):
    wh = Warehouse.on_folder(spark, scratch)
    fact = jobs.reporting_star(spark, os.path.join(data_dir(), "odd"), wh)
    joined = fact
    for table, key in ((star.SELLERS, "employee_key"), (star.CATEGORIES, "category_key"), (star.DAYS, "date_id")):
        joined = joined.join(wh.read(table), key)
    assert joined.count() == fact.count() == fact.select("sale_id").distinct().count() > 0
    assert fact.where("employee_key = 0").count() > 0
    assert wh.read(star.CATEGORIES).where("category_key = 0").first().category_name == star.UNKNOWN


@pytest.mark.parametrize("rows", [[(0, None), (1, 5), (1, 6)], [(0, None), (1, 5), (2, 5)], [(1, 5), (2, None)]])
def test_ambiguous_dimensions_stop_the_build(spark, rows):
    with pytest.raises(star.DimensionKeyError):
        star.require_one_row_per_key(spark.createDataFrame(rows, "k long, id long"), "k", "id")
