"""Per-key HTTP lookups, run on the executors, and decoding of their results.

``fetch_keys`` sends one GET ``<base>?id=<key>`` per key row. Keys are
spread over tasks (``repartition``) and each task reuses one connection
pool; every call has a finite timeout and a bounded number of attempts.
The result is a *call log*, one row per attempt, with the raw status,
content type, body bytes and error text. Because a lazy plan would repeat the
calls on every action, land the log once (see ``plans.warehouse``) and read
it back.

The decoders turn a call log into names:

* ``names_from_calls(on_error="inline")``: failures stored as the name,
  ``Error <status>`` or the exception text;
* ``names_from_calls(on_error="columns")``: the name only on success, with
  separate ``status`` and ``error`` columns;
* ``resolve_with_retries``: one row per key, first success wins, else the
  label of the last failure;
* ``last_names``: one row per key, the outcome of its last call.

A body is decoded with the charset named in its content type (parameter name
and value case-insensitive), else UTF-8; invalid bytes become U+FFFD, one per
maximal invalid subpart. Nothing is trimmed or parsed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CALL_SCHEMA = (
    "employee_id bigint, attempt int, called_at timestamp_ntz, status int, "
    "content_type string, body binary, error string"
)

# Statuses worth another attempt: throttling and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# Charsets that Spark decodes itself.
UTF8_NAMES = ("utf-8", "utf8")
LATIN1_NAMES = ("iso-8859-1", "latin-1", "latin1")

Transport = Callable[[str, float], tuple[int, str | None, bytes | None]]


class CallFailed(Exception):
    """Raised by a transport that has its own text for a failure, or none at all."""

    def __init__(self, text: str | None = None):
        super().__init__(text)
        self.failure_text = text


def lookup_url(base: str, key: Column) -> Column:
    """``<base>?id=<key>`` with the key in plain decimal, URL-encoded."""
    return F.concat(F.lit(base), F.lit("?id="), F.url_encode(key.cast("string")))


def urllib_transport(url: str, timeout: float) -> tuple[int, str | None, bytes | None]:
    """GET ``url`` with the standard library; non-2xx statuses are returned, not raised."""
    req = urllib.request.Request(url, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Content-Type"), resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type") if err.headers else None, err.read()


def call_with_retries(url: str, transport: Transport, timeout: float, max_attempts: int, backoff: float, until_ok: bool) -> Iterator[tuple]:
    """Call ``url`` until it answers; yields (attempt, called_at, status, content_type, body, error) of each attempt."""
    for attempt in range(1, max_attempts + 1):
        try:
            status, ctype, body = transport(url, timeout)
            yield attempt, dt.datetime.now(), int(status), ctype, body, None
            if int(status) == 200 or not until_ok and int(status) not in RETRY_STATUSES:
                return
        except Exception as exc:  # the error text is the recorded outcome
            # Looked up by name: executors get their own copy of the class.
            yield attempt, dt.datetime.now(), None, None, None, getattr(exc, "failure_text", str(exc))
        if attempt < max_attempts and backoff > 0:
            time.sleep(backoff * 2 ** (attempt - 1))


def fetch_keys(
    keys: DataFrame,
    key: str,
    base_url: str,
    transport: Transport | None = None,
    timeout: float = 10.0,
    max_attempts: int = 3,
    backoff: float = 0.5,
    partitions: int | None = None,
    concurrency: int = 4,
    until_ok: bool = False,
) -> DataFrame:
    """Call ``<base_url>?id=<key>`` for every key row; one output row per attempt.

    ``call_id`` grows with the attempts of a key. Exceptions and transient
    statuses are tried again, with ``until_ok`` every status but 200. Repeated keys are called once per row. Keys are dealt over ``partitions``
    tasks and each task keeps up to ``concurrency`` calls in flight, so the
    remote service sees at most ``partitions * concurrency`` open requests.
    """
    send = transport or urllib_transport
    spark = keys.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    urls = keys.select(F.col(key).cast("bigint").alias("employee_id"), lookup_url(base_url, F.col(key)).alias("url"))

    def one_key(item):
        k, url = item
        return [(k, *outcome) for outcome in call_with_retries(url, send, timeout, max_attempts, backoff, until_ok)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                out = [row for rows in pool.map(one_key, zip(pdf["employee_id"], pdf["url"])) for row in rows]
                frame = pd.DataFrame(out, columns=["employee_id", "attempt", "called_at", "status", "content_type", "body", "error"])
                frame["status"] = frame["status"].astype("Int32")
                frame["attempt"] = frame["attempt"].astype("int32")
                yield frame

    calls = urls.repartition(n).mapInPandas(run, CALL_SCHEMA)
    return calls.select(F.monotonically_increasing_id().alias("call_id"), "*")


# --- decoding ---------------------------------------------------------------


def charset_of(content_type: Column) -> Column:
    """The charset parameter of a media type, lower-cased; NULL when absent."""
    found = F.regexp_extract(content_type, r'(?i)(?:^|;)\s*charset\s*=\s*"?([^";\s]+)', 1)
    return F.when(found != "", F.lower(found))


def decode_text(body: bytes | None, charset: str | None) -> str:
    """Bytes to text with the named charset (UTF-8 if none, unknown or not one for text)."""
    if body is None:
        return ""
    try:
        return bytes(body).decode(charset or "utf-8", errors="replace")
    except LookupError:
        return bytes(body).decode("utf-8", errors="replace")


@F.pandas_udf(StringType())
def decoded_body(body: pd.Series, charset: pd.Series) -> pd.Series:
    """Column version of :func:`decode_text`."""
    return pd.Series([decode_text(b, c) for b, c in zip(body, charset)], dtype=object)


def body_text(body: Column, charset: Column) -> Column:
    """A response body as text; only charsets that Spark cannot decode go through Python."""
    named = F.coalesce(charset, F.lit(UTF8_NAMES[0]))
    utf8, latin1 = named.isin(*UTF8_NAMES), named.isin(*LATIN1_NAMES)
    other = decoded_body(F.when(~utf8 & ~latin1, body), named)
    return (
        F.when(body.isNull(), F.lit(""))
        .when(utf8, F.make_valid_utf8(body.cast("string")))
        .when(latin1, F.decode(body, "ISO-8859-1"))
        .otherwise(other)
    )


def _success(status: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False))


def failure_label(status: Column, error: Column) -> Column:
    """``Error <status>`` for a received non-200 status, else the error text."""
    return F.when(status.isNotNull(), F.concat(F.lit("Error "), status.cast("string"))).otherwise(error)


def _name_on_success(calls: DataFrame) -> Column:
    return F.when(_success(F.col("status")), body_text(F.col("body"), charset_of(F.col("content_type"))))


class LookupFailedError(RuntimeError):
    """Raised by ``on_error="raise"`` when any call did not succeed."""


def names_from_calls(calls: DataFrame, key: str = "employee_id", name: str = "employee_name", on_error: str = "inline") -> DataFrame:
    """One row per call: the key as called and its name (see module notes)."""
    decoded = _name_on_success(calls)
    if on_error == "inline":
        label = F.when(_success(F.col("status")), decoded).otherwise(failure_label(F.col("status"), F.col("error")))
        return calls.select(F.col(key).cast("bigint").alias(key), label.alias(name))
    if on_error == "columns":
        return calls.select(
            F.col(key).cast("bigint").alias(key),
            decoded.alias(name),
            F.col("status").cast("int").alias("status"),
            F.when(F.col("status").isNull(), F.col("error")).alias("error"),
        )
    if on_error == "raise":
        failed = calls.where(~_success(F.col("status"))).limit(1).collect()
        if failed:
            row = failed[0]
            raise LookupFailedError(f"lookup of {key}={row[key]} failed: status {row['status']}, error {row['error']}")
        return calls.select(F.col(key).cast("bigint").alias(key), decoded.alias(name))
    raise ValueError(f"on_error must be 'inline', 'columns' or 'raise', not {on_error!r}")


def successful_names(calls: DataFrame, key: str = "employee_id", name: str = "employee_name") -> DataFrame:
    """The calls that gave a name, with their time and id."""
    return calls.where(_success(F.col("status"))).select(key, "called_at", "call_id", _name_on_success(calls).alias(name))


def is_failed() -> Column:
    """Whether a call's status is not 200; a call that raised has none."""
    return ~_success(F.col("status"))


def failed_calls(calls: DataFrame) -> DataFrame:
    """Every call whose status is not 200 (a call that raised counts), labelled."""
    return calls.where(is_failed()).select(
        "call_id", "employee_id", "attempt", "status", "error", failure_label(F.col("status"), F.col("error")).alias("label")
    )


def resolve_with_retries(calls: DataFrame, key: str = "employee_id", name: str = "employee_name") -> DataFrame:
    """One row per key: first successful name, call count, last failure label.

    Calls are ordered by (called_at, call_id). ``min_by``/``max_by`` are
    partial aggregates, so a key with many calls never gathers them in one
    place; only successful bodies are decoded.
    """
    order = F.struct(F.col("called_at"), F.col("call_id"))
    success = _success(F.col("status"))
    prepared = calls.select(
        key,
        order.alias("__order"),
        success.alias("__ok"),
        _name_on_success(calls).alias("__name"),
        failure_label(F.col("status"), F.col("error")).alias("__label"),
    )
    per_key = prepared.groupBy(key).agg(
        F.min_by("__name", F.when(F.col("__ok"), F.col("__order"))).alias(name),
        F.count(F.lit(1)).alias("calls"),
        F.max(F.col("__ok").cast("int")).alias("__any_ok"),
        F.max_by("__label", "__order").alias("__last_label"),
    )
    return per_key.select(
        F.col(key).cast("bigint").alias(key),
        name,
        "calls",
        F.when(F.col("__any_ok") == 1, F.lit(None).cast("string")).otherwise(F.col("__last_label")).alias("failure"),
    )


def last_names(calls: DataFrame, key: str = "employee_id", name: str = "employee_name") -> DataFrame:
    """One row per key: the outcome of its last call, and how many were made.

    A failure is stored as the name: ``Error <status>`` or the error text.
    """
    ok, order = _success(F.col("status")), F.struct("called_at", "call_id")
    outcome = F.when(ok, _name_on_success(calls)).otherwise(failure_label(F.col("status"), F.col("error")))
    named = calls.select(key, order.alias("__order"), outcome.alias("__name"))
    return named.groupBy(F.col(key).cast("bigint").alias(key)).agg(
        F.max_by("__name", "__order").alias(name), F.count("*").cast("int").alias("attempts")
    )


# Reference SQL (DuckDB, input tables as views): the lookup URL per employee
# key found in the sales.
EMPLOYEE_LOOKUP_URLS_SQL = """
SELECT DISTINCT employee_id, 'https://api.example.invalid/employees?id=' || CAST(employee_id AS VARCHAR) AS url
FROM sale_rows WHERE employee_id IS NOT NULL
"""

# Reference SQL: every failed call with its label.
LOOKUP_FAILURES_SQL = """
SELECT call_id, employee_id, attempt, status, error,
       CASE WHEN status IS NOT NULL THEN 'Error ' || CAST(status AS VARCHAR) ELSE error END AS label
FROM employee_api_calls WHERE status IS NULL OR status <> 200
"""


def unresolved_keys(calls: DataFrame, key: str = "employee_id") -> DataFrame:
    """Keys none of whose calls succeeded: the input of a retry run.

    One row per key with its number of calls and the status, error and time
    of its last call (calls ordered by called_at, then call_id), and that
    call's failure label.
    """
    order = F.struct(F.col("called_at"), F.col("call_id"))
    last = F.max_by(F.struct("status", "error", "called_at"), order)
    per_key = calls.groupBy(key).agg(
        F.count(F.lit(1)).alias("calls"),
        F.max(_success(F.col("status")).cast("int")).alias("__any_ok"),
        last.alias("__last"),
    )
    return per_key.where(F.col("__any_ok") == 0).select(
        F.col(key).cast("bigint").alias(key),
        "calls",
        F.col("__last.status").alias("last_status"),
        F.col("__last.error").alias("last_error"),
        F.col("__last.called_at").alias("last_called_at"),
        failure_label(F.col("__last.status"), F.col("__last.error")).alias("failure"),
    )


# Reference SQL: keys never resolved, with their last call.
EMPLOYEE_REFETCH_KEYS_SQL = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY employee_id) AS calls,
         max(CASE WHEN status = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY employee_id) AS any_ok,
         row_number() OVER (PARTITION BY employee_id ORDER BY called_at DESC, call_id DESC) AS rn
  FROM employee_api_calls
)
SELECT employee_id, CAST(calls AS BIGINT) AS calls, status AS last_status, error AS last_error,
       called_at AS last_called_at,
       CASE WHEN status IS NOT NULL THEN 'Error ' || CAST(status AS VARCHAR) ELSE error END AS failure
FROM ranked WHERE rn = 1 AND any_ok = 0
"""
