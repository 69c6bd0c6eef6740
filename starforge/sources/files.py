"""File scans: Parquet (the default), CSV, JSON, ORC or any format Spark reads.

The format name is case-insensitive (``CSV`` behaves like ``csv``). CSV is
read header-first; its column types are inferred from the text unless a
schema is given (inference reads the data twice and loses information such as
leading zeros, so declare a schema for production loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_files(
    spark: SparkSession,
    path: str | list[str],
    format: str = "parquet",
    schema: StructType | str | None = None,
    empty_as_null: bool = False,
    **options: str,
) -> DataFrame:
    """Read files at ``path`` in ``format``; extra ``options`` go to the reader.

    ``empty_as_null`` turns empty text cells into NULL (CSV cannot tell them
    apart reliably).
    """
    fmt = format.strip().lower()
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
        if schema is None:
            reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    if empty_as_null:
        df = df.select(
            *[
                F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df
