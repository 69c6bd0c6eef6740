"""Remote Parquet files: fetch by URL on the executors, decode with their own types.

``fetch_urls`` downloads each URL once per row (finite timeout, bounded
retries) and returns a *download log* (fetch_id, url, fetched_at, status, content_type,
payload). ``latest_downloads`` picks, per URL, the fetch that decides it (the
latest one; identical log rows count once) and refuses the set when any URL's
deciding fetch failed or is ambiguous. ``decode_parquet_payloads`` turns the
deciding payloads into rows with Arrow on the executors, keeping integer
columns integer even when they hold NULLs; a payload that is not a readable
Parquet file with the expected columns fails the job.
"""

from __future__ import annotations

import datetime as dt
import io
from concurrent.futures import ThreadPoolExecutor
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.http import RETRY_STATUSES, Transport, urllib_transport

DOWNLOAD_SCHEMA = "url string, fetched_at timestamp_ntz, status int, content_type string, payload binary, error string"


# How many failing URLs an error names; it always counts all of them.
SHOWN_FAILURES = 50


class DownloadError(RuntimeError):
    """A URL's deciding fetch failed, is ambiguous, or did not decode."""


def fetch_urls(
    urls: DataFrame,
    url: str = "url",
    transport: Transport | None = None,
    timeout: float = 60.0,
    max_attempts: int = 3,
    backoff: float = 1.0,
    partitions: int | None = None,
    concurrency: int = 2,
) -> DataFrame:
    """Download every URL row on the executors; one log row per attempt.

    URLs are dealt over ``partitions`` tasks, each with up to ``concurrency``
    downloads in flight.
    """
    send = transport or urllib_transport
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    columns = ("url", "fetched_at", "status", "content_type", "payload", "error")
    arrow_schema = pa.schema(
        [
            ("url", pa.string()),
            ("fetched_at", pa.timestamp("us")),
            ("status", pa.int32()),
            ("content_type", pa.string()),
            ("payload", pa.binary()),
            ("error", pa.string()),
        ]
    )

    def one_url(u):
        rows = []
        for attempt in range(1, max_attempts + 1):
            try:
                status, ctype, body = send(u, timeout)
                rows.append((u, dt.datetime.now(), int(status), ctype, body, None))
                if int(status) not in RETRY_STATUSES:
                    break
            except Exception as exc:  # the error text is the recorded outcome
                rows.append((u, dt.datetime.now(), None, None, None, str(exc)))
            if attempt < max_attempts and backoff > 0:
                time.sleep(backoff * 2 ** (attempt - 1))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                rows = [r for rs in pool.map(one_url, batch.column(0).to_pylist()) for r in rs]
                data = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
                yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return urls.select(F.col(url).alias("url")).repartition(n).mapInArrow(run, DOWNLOAD_SCHEMA).select(
        F.monotonically_increasing_id().alias("fetch_id"), "*"
    )


def latest_downloads(log: DataFrame, url: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """The deciding fetch per URL, after checking that every URL can be ingested.

    Raises ``DownloadError`` listing the URLs whose latest fetch is not a 200
    or is shared by two different log rows. Only one row per URL reaches the
    driver-side check, as counts.
    """
    # Payloads stay where they are: fetches are compared by digest, and only
    # the deciding rows' ids go back to the log.
    fetches = log.select("fetch_id", F.col(url).alias("__url"), time_col, "status", F.sha2("payload", 256).alias("__digest"))
    by_content = fetches.groupBy("__url", time_col, "status", "__digest").agg(F.min("fetch_id").alias("fetch_id"))
    latest = by_content.groupBy(F.col("__url").alias("__of")).agg(F.max(time_col).alias("__latest"))
    deciding = by_content.join(latest, (F.col("__url") == F.col("__of")) & (F.col(time_col) == F.col("__latest")))
    outcome = deciding.groupBy("__url").agg(
        F.count(F.lit(1)).alias("__fetches"),
        F.max(F.coalesce(F.col("status") != 200, F.lit(True)).cast("int")).alias("__failed"),
        F.min("fetch_id").alias("fetch_id"),
    )
    bad = outcome.where((F.col("__fetches") > 1) | (F.col("__failed") == 1))
    if shown := bad.orderBy("__url").limit(SHOWN_FAILURES).collect():
        detail = ", ".join(
            f"{r['__url']} ({'ambiguous latest fetch' if r['__fetches'] > 1 else 'latest fetch failed'})" for r in shown
        )
        total = bad.count()
        more = f" and {total - len(shown)} more" if total > len(shown) else ""
        raise DownloadError(f"cannot ingest {total} files: {detail}{more}")
    return log.join(outcome.select("fetch_id"), "fetch_id", "left_semi").select(url, time_col, "status", "payload")


def _field_ok(schema: pa.Schema, name: str, check) -> bool:
    idx = schema.get_field_index(name)
    return idx >= 0 and check(schema.field(idx).type)


def decode_parquet_payloads(downloads: DataFrame, spark_schema: str, column_types: dict, partitions: int | None = None) -> DataFrame:
    """Rows of every payload, decoded as Parquet with its own types.

    ``column_types`` maps each expected column to a predicate on its Arrow
    type; a payload missing a column or with another type raises.
    Payloads are spread over tasks so that many files decode in parallel.
    """
    names = list(column_types)
    n = partitions or downloads.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column(0).to_pylist()
            payloads = batch.column(1).to_pylist()
            for u, payload in zip(urls, payloads):
                try:
                    table = pq.read_table(io.BytesIO(payload))
                except Exception as exc:
                    raise DownloadError(f"{u}: payload is not a readable Parquet file ({exc})") from exc
                for name, check in column_types.items():
                    if not _field_ok(table.schema, name, check):
                        raise DownloadError(f"{u}: column {name} is missing or has the wrong type ({table.schema})")
                for out in table.select(names).to_batches():
                    yield out

    return downloads.select("url", "payload").repartition(n).mapInArrow(run, spark_schema)


# Expected columns of a category file and the Arrow types they may have.
CATEGORY_FILE_COLUMNS = {
    "category_id": pa.types.is_int64,
    "category_name": lambda t: pa.types.is_string(t) or pa.types.is_large_string(t),
}
CATEGORY_FILE_SCHEMA = "category_id bigint, category_name string"


def ingest_category_files(log: DataFrame) -> DataFrame:
    """Union of the deciding category files in a download log (see module notes)."""
    return decode_parquet_payloads(latest_downloads(log), CATEGORY_FILE_SCHEMA, CATEGORY_FILE_COLUMNS)
