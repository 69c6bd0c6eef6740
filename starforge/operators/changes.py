"""What changed between two states of a table, compared as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which one table holds more copies than the other.

    Adds ``change`` ('added' or 'removed', seen from ``old``) and ``copies``, by how
    many. NULLs are equal to each other. Both tables need the same columns. Copies
    are counted on every task first, so a row repeated very often costs little.
    """
    columns = new.columns
    both = old.select(columns).withColumn("__n", F.lit(-1)).union(new.select(columns).withColumn("__n", F.lit(1)))
    counted = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    change = F.when(F.col("__n") > 0, "added").otherwise("removed")
    return counted.select(*columns, change.alias("change"), F.abs("__n").cast("bigint").alias("copies"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new table, from the old one and its changes."""
    columns = old.columns
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    both = old.withColumn("__n", F.lit(1).cast("bigint")).union(changes.select(*columns, signed.alias("__n")))
    counted = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n > 0")
    return counted.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__n"))).select(columns)
