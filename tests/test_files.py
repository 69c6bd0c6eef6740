"""File scans: round trips in four formats and what CSV inference does."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starforge.sinks.files import write_files
from starforge.sources.files import read_files

CATEGORIES = [(1, "Books"), (2, "Café, bar"), (3, None), (None, "Unfiled")]
SCHEMA = "category_id bigint, category_name string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc", "csv"])
def test_round_trip(spark, scratch, fmt):
    path = os.path.join(scratch, fmt)
    df = spark.createDataFrame(CATEGORIES, SCHEMA)
    options = {"header": "true"} if fmt == "csv" else {}
    write_files(df, path, fmt, "overwrite", **options)
    back = read_files(spark, path, fmt.upper(), SCHEMA if fmt in ("json", "csv") else None)
    assert _rows(back) == _rows(df)
    assert dict(back.dtypes)["category_id"] == "bigint"


def test_csv_inference(spark, scratch):
    path = os.path.join(scratch, "inferred")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write("code,day,price,note\n007,2020-01-01,1.25,\n008,2020-01-02,2.5,x\n")
    df = read_files(spark, path, "csv")
    assert dict(df.dtypes) == {"code": "int", "day": "date", "price": "double", "note": "string"}
    assert _rows(df) == [(7, dt.date(2020, 1, 1), 1.25, None), (8, dt.date(2020, 1, 2), 2.5, "x")]


def test_partitioned_sink_has_a_folder_per_value(spark, scratch):
    path = os.path.join(scratch, "by_year")
    df = spark.createDataFrame([(1, 2019), (2, 2020), (3, None), (4, 2020)], "id bigint, sale_year int")
    write_files(df, path, partition_by=["sale_year"])
    write_files(df, path, partition_by=["sale_year"])
    folders = sorted(d for d in os.listdir(path) if d.startswith("sale_year="))
    assert folders == ["sale_year=2019", "sale_year=2020", "sale_year=__HIVE_DEFAULT_PARTITION__"]
    assert _rows(read_files(spark, path).select("id", "sale_year")) == _rows(df)
