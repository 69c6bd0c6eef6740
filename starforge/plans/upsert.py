"""Upserts into a table keyed by one column: later recordings replace earlier ones.

The table is split into hash buckets of the key. A small manifest names the
folder that holds each bucket and how many buckets there are, so the count
cannot differ between batches. A batch reads back only the buckets its keys fall
in, writes their merged rows once into a folder of its own, and then switches the
manifest to it in one step. A stop before the switch leaves the table as it was,
and the batch is simply sent again.

Every bucket keeps the distinct rows it has seen and how often each came in its
first batch. A row that is sent again, in whatever batch, is recognised by its
values and changes nothing. Rows with a NULL key cannot be merged; they are
quarantined in a bucket of their own under the same rules. Folders that the
manifest no longer names are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.plans.warehouse import FolderStore, Warehouse

MANIFEST = "_buckets.json"
BUCKET = "__bucket"
COPIES = "copies"
QUARANTINE = -1


def read_manifest(store: FolderStore, table: str) -> dict | None:
    """What names the folder of each bucket; None if there is no such table."""
    path = f"{store.location(table)}/{MANIFEST}"
    return json.loads(store.paths.read_text(path)) if store.paths.exists(path) else None


def read_buckets(store: FolderStore, table: str, manifest: dict, buckets: Sequence[int]) -> DataFrame:
    """Rows of the named buckets; a bucket without rows has no folder."""
    schema = StructType.fromJson(manifest["schema"])
    paths = [f"{store.location(table)}/{manifest['folders'][str(b)]}/{BUCKET}={b}" for b in buckets if str(b) in manifest["folders"]]
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).format(store.format).load(paths)


def write_buckets(store: FolderStore, table: str, rows: DataFrame, bucket: Column, kept: dict[str, str], **entries) -> None:
    """Write ``rows`` into a folder of their own, split by ``bucket``, then switch the table to it and the ``kept`` folders.

    ``entries`` go into the manifest. A failure before the switch leaves the table as it was.
    """
    if not isinstance(store, FolderStore):
        raise TypeError("bucketed tables need a folder-backed warehouse")
    folder = f"batch-{uuid.uuid4().hex[:12]}"
    path = f"{store.location(table)}/{folder}"
    rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.format(store.format).partitionBy(BUCKET).save(path)
    written = {name.partition("=")[2] for name in store.paths.folders(path)}
    folders = kept | dict.fromkeys(sorted(written), folder)
    entry = {**entries, "schema": json.loads(rows.schema.json()), "folders": folders}
    store.paths.replace_text(f"{store.location(table)}/{MANIFEST}", json.dumps(entry))


def read_latest(wh: Warehouse, table: str) -> DataFrame:
    """One row per key: the values of its latest version and the number of its rows."""
    manifest = read_manifest(wh.store, table)
    if manifest is None:
        raise LookupError(f"nothing has been merged into {table} yet")
    rows = read_buckets(wh.store, table, manifest, range(manifest["buckets"]))
    return rows.where("__latest").select(*manifest["columns"], F.col("__versions").alias(manifest["versions"]))


def read_quarantine(wh: Warehouse, table: str) -> DataFrame:
    """Rows with a NULL key, each once, and how many copies of it came."""
    manifest = read_manifest(wh.store, table)
    if manifest is None:
        raise LookupError(f"nothing has been merged into {table} yet")
    return read_buckets(wh.store, table, manifest, [QUARANTINE]).select(*manifest["columns"], COPIES)


def upsert_latest(
    wh: Warehouse,
    table: str,
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    versions: str = "versions",
    buckets: int = 64,
) -> DataFrame:
    """Merge ``rows`` into ``table``; returns the table afterwards.

    The version of a key is its greatest row on the ``order`` columns, NULL
    lowest. ``buckets`` counts for a new table only.
    """
    store = wh.store
    if not isinstance(store, FolderStore):
        raise TypeError("bucketed upserts need a folder-backed warehouse")
    manifest = read_manifest(store, table)
    columns = list(dict.fromkeys([key, *carry, *order]))
    count = manifest["buckets"] if manifest else buckets
    bucket = F.when(F.col(key).isNull(), QUARANTINE).otherwise(F.pmod(F.xxhash64(key), F.lit(count))).cast("int")

    seen = rows.groupBy(*columns).agg(F.count("*").alias("__new"))
    seen = seen.select(*columns, F.lit(None).cast("bigint").alias("__old"), "__new")
    folders = manifest["folders"] if manifest else {}
    if manifest:
        touched = [r[0] for r in rows.select(bucket.alias("b")).distinct().collect()]  # at most one value per bucket
        stored = read_buckets(store, table, manifest, touched)
        seen = seen.unionByName(stored.select(*columns, F.col(COPIES).alias("__old"), F.lit(None).cast("bigint").alias("__new")))
    known = seen.groupBy(*columns).agg(F.coalesce(F.max("__old"), F.max("__new")).alias(COPIES))

    merged = _with_latest(known.where(F.col(key).isNotNull()), key, order).unionByName(
        known.where(F.col(key).isNull()).select("*", F.lit(None).cast("bigint").alias("__versions"), F.lit(False).alias("__latest"))
    )
    write_buckets(store, table, merged, bucket, folders, buckets=count, columns=[key, *carry], versions=versions)
    return read_latest(wh, table)


def _with_latest(known: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Mark the greatest row of each key and count the key's rows."""
    latest: list[Column] = [F.col(c).desc_nulls_last() for c in order]
    return known.select(
        "*",
        F.sum(COPIES).over(Window.partitionBy(key)).alias("__versions"),
        (F.row_number().over(Window.partitionBy(key).orderBy(*latest)) == 1).alias("__latest"),
    )
