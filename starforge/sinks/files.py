"""File sinks: Parquet (or another format) folders, optionally partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starforge.sinks import check_mode


def write_files(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as a folder of files; Spark creates the folder when missing.

    With ``partition_by`` there is one sub-folder per value (NULL values in a
    sub-folder of their own). Rows are not shuffled by the partition columns:
    each task sorts its own rows by them and writes its own files, so a value
    holding a large share of the rows is still written by every task in
    parallel instead of by one.
    """
    writer = df.write.format(format.strip().lower()).mode(check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(path)
