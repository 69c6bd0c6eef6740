"""CSV-export validation and remote category ingest, against plain Python."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
from collections import Counter
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge import jobs
from starforge.plans import text_sales
from starforge.sources.remote_files import DownloadError, ingest_category_files
from tests.conftest import data_dir

COLS = ("sale_id", "employee_id", "category_id", "sale_date", "amount")


def _folder(scale):
    return os.path.join(data_dir(), scale)


def _strip(cell):
    if cell is None:
        return None
    s = cell.strip()
    return s or None


def _id(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _date(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?", s, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _amount(s):
    if not re.fullmatch(r"[+-]?[0-9]+(?:\.[0-9]{1,2})?", s, flags=re.ASCII):
        return None
    v = Decimal(s).quantize(Decimal("0.01"))
    return v if abs(v) < Decimal(10) ** 16 else None


PARSE = {"sale_id": _id, "employee_id": _id, "category_id": _id, "sale_date": _date, "amount": _amount}


def _check_line(row):
    """(parsed values or None, first failing column)."""
    values = {}
    for c in COLS:
        s = _strip(row[c])
        if s is None:
            if c == "sale_id":
                return None, c
            values[c] = None
            continue
        v = PARSE[c](s)
        if v is None:
            return None, c
        values[c] = v
    return values, None


def _text_rows(scale):
    rel = duckdb.sql(f"SELECT * FROM '{_folder(scale)}/sale_text_rows.parquet'")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine_partition_the_lines(spark, scale):
    rows = _text_rows(scale)
    valid, rejected = Counter(), Counter()
    for r in rows:
        values, reason = _check_line(r)
        if values is None:
            rejected[(r["row_no"], r["source_file"], r["line_no"], reason, r[reason])] += 1
        else:
            valid[(r["row_no"], *[values[c] for c in COLS])] += 1
    got_valid = Counter(tuple(x) for x in jobs.parse_sale_text(spark, _folder(scale)).collect())
    got_rejected = Counter(tuple(x) for x in jobs.quarantine_sale_text(spark, _folder(scale)).collect())
    assert got_valid == valid
    assert got_rejected == rejected
    assert len(valid) + len(rejected) == len(rows)


def test_text_rules_on_odd_cells(spark):
    # Made-up export lines covering each rule.
    lines = [
        (1, " 007 ", "+12", "-3", "2019-6-5", "12"),
        (2, "8", None, "", "2019-06-15T10:30:00.5", "-0.00"),
        (3, "9", "7.0", "1", "2019-06-15", "1.5"),
        (4, "", "1", "1", "2019-06-15", "1.00"),
        (5, "10", "1", "1", "2019-02-30", "1.00"),
        (6, "11", "1", "1", "15/06/2019", "1.00"),
        (7, "12", "1", "1", "0000-00-00", "1,234.50"),
        (8, "13", "1", "1", "20190615", "1.00"),
        (9, "14", "1", "1", "2019-06-15", "1e3"),
        (10, "١٢", "1", "1", "2019-06-15", "1.00"),
        (11, "99999999999999999999", "1", "1", "2019-06-15", "1.00"),
        (12, "15", "1", "1", "2019-06-15", "12345678901234567.00"),
        (13, "16", "1", "1", "2019-06-15 23:59:59", "R$ 1.00"),
        (14, "17", "1", "1", "2019-06-15", "1.005"),
    ]
    df = spark.createDataFrame(
        [(n, "f.csv", n + 1, *cells) for n, *cells in lines],
        "row_no bigint, source_file string, line_no int, sale_id string, employee_id string, "
        "category_id string, sale_date string, amount string",
    )
    valid = {r["row_no"]: tuple(r)[1:] for r in text_sales.parse_sale_text(df).collect()}
    assert valid == {
        1: (7, 12, -3, dt.date(2019, 6, 5), Decimal("12.00")),
        2: (8, None, None, dt.date(2019, 6, 15), Decimal("0.00")),
    }
    reasons = {r["row_no"]: (r["reason"], r["raw"]) for r in text_sales.quarantine_sale_text(df).collect()}
    assert reasons == {
        3: ("employee_id", "7.0"),
        4: ("sale_id", ""),
        5: ("sale_date", "2019-02-30"),
        6: ("sale_date", "15/06/2019"),
        7: ("sale_date", "0000-00-00"),
        8: ("sale_date", "20190615"),
        9: ("amount", "1e3"),
        10: ("sale_id", "١٢"),
        11: ("sale_id", "99999999999999999999"),
        12: ("amount", "12345678901234567.00"),
        13: ("amount", "R$ 1.00"),
        14: ("amount", "1.005"),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_all_sources(spark, scale):
    fact = Counter(tuple(r) + ("database",) for r in jobs.fact_sales(spark, _folder(scale)).collect())
    start = dt.date(2017, 1, 1)
    for r in _text_rows(scale):
        values, _ = _check_line(r)
        if values and values["sale_date"] and start <= values["sale_date"] <= dt.date(2020, 12, 31):
            key = (values["sale_id"], values["employee_id"], values["category_id"], (values["sale_date"] - start).days + 1, values["amount"], "export")
            fact[key] += 1
    got = Counter(tuple(r) for r in jobs.fact_sales_all_sources(spark, _folder(scale)).collect())
    assert got == fact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remote_category_ingest(spark, scale):
    log = duckdb.sql(
        f"SELECT url, fetched_at, status, payload FROM '{_folder(scale)}/category_downloads.parquet'"
    ).fetchall()
    latest = {}
    for url, at, status, payload in set(log):
        if url not in latest or at > latest[url][0]:
            latest[url] = (at, status, payload)
    expected = Counter()
    for at, status, payload in latest.values():
        assert status == 200
        table = pq.read_table(io.BytesIO(payload))
        expected.update(zip(table.column("category_id").to_pylist(), table.column("category_name").to_pylist()))
    got = Counter(tuple(r) for r in jobs.remote_category_ingest(spark, _folder(scale)).collect())
    assert got == expected


def _payload(ids, names, id_type=pa.int64()):
    buf = io.BytesIO()
    pq.write_table(pa.table({"category_id": pa.array(ids, id_type), "category_name": names}), buf)
    return buf.getvalue()


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, content_type string, payload binary"
    )


def test_remote_ingest_failures(spark):
    # Made-up fetch logs for the failure rules.
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    good = _payload([1, None], ["a", "b"])
    ok = _log(spark, [(1, "u1", t0, 404, None, None), (2, "u1", t1, 200, "application/octet-stream", good), (3, "u1", t1, 200, "application/octet-stream", good)])
    rows = sorted(ingest_category_files(ok).collect(), key=repr)
    assert [tuple(r) for r in rows] == [(1, "a"), (None, "b")]
    failed_last = _log(spark, [(1, "u1", t0, 200, None, good), (2, "u1", t1, 500, None, None)])
    with pytest.raises(DownloadError, match="latest fetch failed"):
        ingest_category_files(failed_last)
    ambiguous = _log(spark, [(1, "u1", t1, 200, None, good), (2, "u1", t1, 200, None, _payload([2], ["c"]))])
    with pytest.raises(DownloadError, match="ambiguous"):
        ingest_category_files(ambiguous)
    truncated = _log(spark, [(1, "u1", t1, 200, None, good[: len(good) // 2])])
    with pytest.raises(Exception, match="readable Parquet"):
        ingest_category_files(truncated).collect()
    wrong_type = _log(spark, [(1, "u1", t1, 200, None, _payload([1.5], ["x"], pa.float64()))])
    with pytest.raises(Exception, match="wrong type"):
        ingest_category_files(wrong_type).collect()


def test_read_sale_exports_then_check(spark, scratch):
    # Made-up export files: a header line, quoted cells, a bad amount.
    path = os.path.join(scratch, "exports")
    os.makedirs(path)
    with open(os.path.join(path, "batch-1.csv"), "w", encoding="utf-8") as f:
        f.write('sale_id,employee_id,category_id,sale_date,amount\n')
        f.write('1,2,3,2019-06-15,"12.50"\n')
        f.write('2,"",3,2019-6-5T10:00:00,abc\n')
    rows = text_sales.read_sale_exports(spark, path)
    valid = [tuple(r)[1:] for r in text_sales.parse_sale_text(rows).collect()]
    assert valid == [(1, 2, 3, dt.date(2019, 6, 15), Decimal("12.50"))]
    rejected = text_sales.quarantine_sale_text(rows).collect()
    assert [(r.reason, r.raw) for r in rejected] == [("amount", "abc")]
    assert rejected[0].source_file.endswith("batch-1.csv")


_PIECES = ["0", "1", "2", "7", "9", "00", "2019", "0000", "12", "31", "02", "30", "6", "-", "+", ".", ",",
           " ", "T", ":", "/", "e", "N/A", "١", "x", "10:30:00", ".5", "9223372036854775807", "9223372036854775808",
           "99999999999999999"]
_cell = st.one_of(st.none(), st.lists(st.sampled_from(_PIECES), max_size=6).map("".join))
_date = st.one_of(
    _cell,
    st.tuples(st.integers(0, 10000), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " 10:30:00", "T23:59:59.5", "T1:2:3"]))
    .map(lambda t: f"{t[0]:04d}-{t[1]}-{t[2]:02d}{t[3]}"),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_cell, _cell, _cell, _date, _cell), min_size=1, max_size=25))
def test_export_rules_agree_with_plain_python(spark, lines):
    rows = [
        {"row_no": i, "source_file": "f.csv", "line_no": i + 2, **dict(zip(COLS, cells))}
        for i, cells in enumerate(lines)
    ]
    df = spark.createDataFrame(
        [tuple(r[c] for c in ("row_no", "source_file", "line_no", *COLS)) for r in rows],
        "row_no bigint, source_file string, line_no int, sale_id string, employee_id string, "
        "category_id string, sale_date string, amount string",
    )
    valid, rejected = {}, {}
    for r in rows:
        values, reason = _check_line(r)
        if values is None:
            rejected[r["row_no"]] = (reason, r[reason])
        else:
            valid[r["row_no"]] = tuple(values[c] for c in COLS)
    assert {r[0]: tuple(r)[1:] for r in text_sales.parse_sale_text(df).collect()} == valid
    assert {r.row_no: (r.reason, r.raw) for r in text_sales.quarantine_sale_text(df).collect()} == rejected
