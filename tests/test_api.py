"""Employee API jobs checked against an independent per-row Python decoder."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from email.message import Message

import duckdb
import pytest

from starforge import jobs
from starforge.sources.http import fetch_keys, names_from_calls, resolve_with_retries
from tests.conftest import data_dir


def _folder(scale):
    return os.path.join(data_dir(), scale)


def _decode(body, content_type):
    charset = None
    if content_type:
        m = Message()
        m["content-type"] = content_type
        charset = m.get_content_charset()
    if body is None:
        return ""
    try:
        return bytes(body).decode(charset or "utf-8", errors="replace")
    except LookupError:
        return bytes(body).decode("utf-8", errors="replace")


def _label(status, error):
    return f"Error {status}" if status is not None else error


def _calls(scale):
    return duckdb.sql(
        f"SELECT call_id, employee_id, attempt, called_at, status, content_type, body, error "
        f"FROM '{_folder(scale)}/employee_api_calls.parquet'"
    ).fetchall()


def _inline(scale):
    return Counter(
        (k, _decode(body, ct) if st == 200 else _label(st, err)) for _, k, _, _, st, ct, body, err in _calls(scale)
    )


def _resolved(scale):
    per_key = defaultdict(list)
    for call_id, k, _, at, st, ct, body, err in _calls(scale):
        per_key[k].append((at, call_id, st, ct, body, err))
    out = {}
    for k, calls in per_key.items():
        calls.sort(key=lambda c: (c[0], c[1]))
        ok = [c for c in calls if c[2] == 200]
        name = _decode(ok[0][4], ok[0][3]) if ok else None
        failure = None if ok else _label(calls[-1][2], calls[-1][5])
        out[k] = (name, len(calls), failure)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [jobs.land_employees, jobs.dim_employee])
def test_landed_names(spark, job, scale):
    got = Counter(tuple(r) for r in job(spark, _folder(scale)).collect())
    assert got == _inline(scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_columns(spark, scale):
    expected = Counter(
        (k, _decode(body, ct) if st == 200 else None, st, err if st is None else None)
        for _, k, _, _, st, ct, body, err in _calls(scale)
    )
    got = Counter(tuple(r) for r in jobs.lookup_error_columns(spark, _folder(scale)).collect())
    assert got == expected
    assert not any(r[1] and r[1].startswith("Error ") and r[2] != 200 for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_with_retries(spark, scale):
    got = {r["employee_id"]: (r["employee_name"], r["calls"], r["failure"]) for r in jobs.lookup_with_retries(spark, _folder(scale)).collect()}
    assert got == _resolved(scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_employee_name_coverage(spark, scale):
    resolved = _resolved(scale)
    sales = duckdb.sql(
        f"SELECT employee_id, count(*) FROM '{_folder(scale)}/sale_rows.parquet' WHERE employee_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    expected = {k: (resolved[k][0] if k in resolved else None, k in resolved, n) for k, n in sales}
    got = {r[0]: tuple(r[1:]) for r in jobs.employee_name_coverage(spark, _folder(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_employees_by_year(spark, scale):
    resolved = _resolved(scale)
    totals = duckdb.sql(
        f"SELECT year(sale_date), employee_id, sum(amount) FROM '{_folder(scale)}/sale_rows.parquet' "
        f"WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31' AND employee_id IS NOT NULL "
        f"AND amount IS NOT NULL GROUP BY ALL"
    ).fetchall()
    by_year = defaultdict(list)
    for y, k, t in totals:
        by_year[y].append((-t, k))
    expected = set()
    for y, items in by_year.items():
        for rank, (neg, k) in enumerate(sorted(items)[:10], start=1):
            expected.add((y, rank, k, resolved.get(k, (None,))[0], -neg))
    got = {tuple(r) for r in jobs.top_employees_by_year(spark, _folder(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_star_view(spark, scale):
    resolved = _resolved(scale)
    names = defaultdict(set)
    for cid, name in duckdb.sql(f"SELECT category_id, category_name FROM '{_folder(scale)}/category_rows.parquet'").fetchall():
        if cid is not None and name is not None:
            names[cid].add(name)
    fact = Counter(
        duckdb.sql(
            f"SELECT sale_id, employee_id, category_id, amount, sale_date FROM '{_folder(scale)}/sale_rows.parquet' "
            f"WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'"
        ).fetchall()
    )
    rows = jobs.star_view(spark, _folder(scale)).collect()
    assert Counter((r.sale_id, r.employee_id, r.category_id, r.amount, r.calendar_date) for r in rows) == fact
    for r in rows:
        assert r.employee_name == resolved.get(r.employee_id, (None,))[0]
        if names.get(r.category_id):
            assert r.category_name in names[r.category_id]
        else:
            assert r.category_name is None
        assert (r.year, r.month) == (r.calendar_date.year, r.calendar_date.month)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimension_duplicate_keys(spark, scale):
    expected = {}
    cats = defaultdict(list)
    for cid, name in duckdb.sql(f"SELECT category_id, category_name FROM '{_folder(scale)}/category_rows.parquet'").fetchall():
        cats[cid].append(name)
    emps = defaultdict(list)
    for (k, name), n in _inline(scale).items():
        emps[k].extend([name] * n)
    for table, groups in (("gold.dim_category", cats), ("gold.dim_employee", emps)):
        for k, ns in groups.items():
            if len(ns) >= 2:
                expected[(table, k)] = (len(ns), len({n for n in ns if n is not None}))
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.dimension_duplicate_keys(spark, _folder(scale)).collect()}
    assert got == expected


def test_fetch_keys_with_injected_transport(spark):
    # A made-up transport: no server is started; statuses depend on the key.
    def transport(url, timeout):
        key = int(url.rsplit("=", 1)[1])
        if key % 10 == 3:
            return 404, "text/plain", b"not found"
        if key % 10 == 7:
            raise TimeoutError("timed out")
        if key % 10 == 5:
            return 200, "text/plain; Charset=ISO-8859-1", "João".encode("latin-1")
        return 200, "text/plain", f"Name {key}\n".encode()

    keys = spark.createDataFrame([(k,) for k in [1, 2, 3, 5, 7, 7]], "employee_id bigint")
    calls = fetch_keys(keys, "employee_id", "http://names.invalid/api", transport, timeout=1.0, max_attempts=2, backoff=0)
    inline = Counter(tuple(r) for r in names_from_calls(calls).collect())
    assert inline == Counter(
        {(1, "Name 1\n"): 1, (2, "Name 2\n"): 1, (3, "Error 404"): 1, (5, "João"): 1, (7, "timed out"): 4}
    )
    resolved = {r["employee_id"]: tuple(r) for r in resolve_with_retries(calls).collect()}
    assert resolved[7] == (7, None, 4, "timed out")
    assert resolved[3] == (3, None, 1, "Error 404")


CONTENT_TYPES = [
    "text/plain",
    "text/plain; charset=utf-8",
    "text/plain;charset=UTF-8",
    "text/plain; Charset=ISO-8859-1",
    'text/plain; CHARSET="iso-8859-1"',
    "text/html; boundary=x; charset=latin-1",
    "application/json",
    None,
]


def test_charset_parsing_matches_python(spark):
    from starforge.sources.http import charset_of

    df = spark.createDataFrame([(c,) for c in CONTENT_TYPES], "content_type string")
    got = [r[0] for r in df.select(charset_of(df.content_type)).collect()]
    expected = []
    for c in CONTENT_TYPES:
        m = Message()
        if c is not None:
            m["content-type"] = c
        expected.append(m.get_content_charset() if c is not None else None)
    assert got == expected


def test_decoding_rules(spark):
    # Made-up bodies: Latin-1 declared, UTF-8 undeclared, invalid UTF-8, NULL body.
    calls = spark.createDataFrame(
        [
            (1, 1, 200, "text/plain; charset=ISO-8859-1", "João".encode("latin-1"), None),
            (2, 2, 200, "text/plain", "João".encode("utf-8"), None),
            (3, 3, 200, None, b"A\xe2\x82B\xff", None),
            (4, 4, 200, "text/plain", None, None),
            (5, 5, 204, None, None, None),
            (6, 6, None, None, None, "timed out"),
            (7, 7, None, None, None, None),
        ],
        "call_id bigint, employee_id bigint, status int, content_type string, body binary, error string",
    )
    inline = dict(tuple(r) for r in names_from_calls(calls).collect())
    assert inline == {1: "João", 2: "João", 3: "A�B�", 4: "", 5: "Error 204", 6: "timed out", 7: None}
    with pytest.raises(Exception, match="failed"):
        names_from_calls(calls, on_error="raise")
    ok = calls.where("status = 200")
    assert names_from_calls(ok, on_error="raise").count() == 4
    with pytest.raises(ValueError):
        names_from_calls(calls, on_error="ignore")


def test_retries_are_bounded_and_stop_on_success(spark):
    # A made-up transport: key 1 always answers 503, key 2 answers 503 once.
    seen = {}

    def transport(url, timeout):
        key = int(url.rsplit("=", 1)[1])
        seen[key] = seen.get(key, 0) + 1
        if key == 1 or seen[key] == 1:
            return 503, None, None
        return 200, "text/plain", b"Bia"

    keys = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    calls = fetch_keys(keys, "employee_id", "http://names.invalid/api", transport, max_attempts=3, backoff=0, partitions=1)
    attempts = sorted((r.employee_id, r.attempt, r.status) for r in calls.collect())
    assert attempts == [(1, 1, 503), (1, 2, 503), (1, 3, 503), (2, 1, 503), (2, 2, 200)]
    resolved = {r.employee_id: (r.employee_name, r.calls, r.failure) for r in resolve_with_retries(calls).collect()}
    assert resolved == {1: (None, 3, "Error 503"), 2: ("Bia", 2, None)}


def test_charsets_that_are_not_for_text_count_as_unknown(spark):
    # Made-up bodies.
    calls = spark.createDataFrame(
        [
            (1, 1, 200, "text/plain; charset=hex", "Zoë".encode(), None),
            (2, 2, 200, "text/plain; charset=nonsense", "Zoë".encode(), None),
            (3, 3, 200, "text/plain; charset=windows-1252", "Zoë €".encode("cp1252"), None),
        ],
        "call_id bigint, employee_id bigint, status int, content_type string, body binary, error string",
    )
    assert dict(tuple(r) for r in names_from_calls(calls).collect()) == {1: "Zoë", 2: "Zoë", 3: "Zoë €"}


def test_employee_api_fixture_table(spark):
    # Made-up responses, one per key, covering each failure and body shape.
    responses = {
        1: (200, "text/plain", "Ana Lima".encode()),
        2: (200, "text/plain", "João".encode("utf-8")),
        3: (200, "text/plain", b""),
        4: (200, "text/plain", b"Rui\n"),
        5: (200, "application/json", b'{"name": "Bia"}'),
        6: (204, None, None),
        7: (404, "text/html", b"<html>missing</html>"),
        8: (500, None, None),
    }

    def transport(url, timeout):
        key = int(url.rsplit("=", 1)[1])
        if key == 9:
            raise TimeoutError("timed out")
        return responses[key]

    keys = spark.createDataFrame([(k,) for k in range(1, 10)], "employee_id bigint")
    calls = fetch_keys(keys, "employee_id", "http://names.invalid/api", transport, max_attempts=2, backoff=0)
    resolved = {r.employee_id: (r.employee_name, r.failure) for r in resolve_with_retries(calls).collect()}
    assert resolved == {
        1: ("Ana Lima", None),
        2: ("João", None),
        3: ("", None),
        4: ("Rui\n", None),
        5: ('{"name": "Bia"}', None),
        6: (None, "Error 204"),
        7: (None, "Error 404"),
        8: (None, "Error 500"),
        9: (None, "timed out"),
    }
    inline = Counter(tuple(r) for r in names_from_calls(calls).collect())
    assert inline[(8, "Error 500")] == 2 and inline[(9, "timed out")] == 2 and inline[(7, "Error 404")] == 1
