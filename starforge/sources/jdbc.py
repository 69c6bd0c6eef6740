"""JDBC scans, sliced on a numeric column for parallel reads.

Without a slicing column Spark reads a table in a single task over a single
connection. With ``column``, ``lower``, ``upper`` and ``slices`` it issues one
query per slice; the bounds only decide the stride, they never filter: the
first slice also takes values below ``lower`` and NULLs, the last one values
above ``upper``, so every row is read exactly once.

``read_jdbc_evenly`` chooses the slices itself, by how many rows lie where, so
one extreme value does not leave most rows in one slice.

``table`` may also be an aliased subquery, ``(SELECT ...) AS t``, which the
database evaluates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

#: A slice of an evenly sliced read holds about this many rows.
SLICE_ROWS = 1_000_000
_STEPS = 1000
# Text that agrees in this many characters is not told apart when slices are cut.
_LONGEST_PREFIX = 200


@dataclass(frozen=True)
class JdbcConnection:
    """Where a database is and how to log in; credentials come from the caller."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}


def read_jdbc(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int | None = None,
    fetchsize: int = 10_000,
    **options: str,
) -> DataFrame:
    """Read ``table`` (or an aliased subquery) over JDBC, optionally in slices.

    Timestamps without a time zone come back as TIMESTAMP_NTZ.
    """
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("fetchsize", str(fetchsize))
        .option("preferTimestampNTZ", "true")
    )
    if column is not None:  # Spark slices by equal ranges
        if lower is None or upper is None or not slices:
            raise ValueError("a sliced read needs column, lower, upper and slices")
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(slices))
        )
    if options:
        reader = reader.options(**options)
    return reader.load()


def quoted(identifier: str) -> str:
    """An ANSI-quoted identifier; Spark creates JDBC columns with quoted names."""
    return '"' + identifier.replace('"', '""') + '"'


def column_range(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    c = quoted(column)
    row = read_jdbc(spark, conn, f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {table}) bounds").first()
    return row[0], row[1]


def even_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str, slices: int) -> list[int]:
    """Values that cut the rows into about equal slices, counted by the database.

    The range is cut into equal steps and the rows of each step are counted. A
    step that alone holds more than a slice is cut again, down to single values.
    """
    c = quoted(column)
    lo, hi = column_range(spark, conn, table, column)
    if lo is None:
        return []
    counts: list[tuple[int, int]] = []  # first value of a step, rows in it
    ranges = [(int(lo), int(hi))]
    limit = None
    while ranges:
        first, last = ranges.pop()
        width = (last - first) // _STEPS + 1
        query = (
            f"(SELECT step, COUNT(*) AS n FROM (SELECT ({c} - {first}) / {width} AS step FROM {table} "
            f"WHERE {c} >= {first} AND {c} <= {last}) steps GROUP BY step) counted"
        )
        steps = [(int(r[0]), int(r[1])) for r in read_jdbc(spark, conn, query).collect()]
        limit = limit or max(1, sum(n for _, n in steps) // slices)
        for step, n in steps:
            start = first + step * width
            if n > limit and width > 1:
                ranges.append((start, min(last, start + width - 1)))
            else:
                counts.append((start, n))
    bounds, held = [], 0
    for start, n in sorted(counts):
        if held and held + n > limit:
            bounds.append(start)
            held = 0
        held += n
    return bounds


def _literal(value: str | dt.date) -> str:
    return f"{{d '{value}'}}" if isinstance(value, dt.date) else "'" + value.replace("'", "''") + "'"


def _day_counts(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> list[tuple[dt.date, int]]:
    query = f"(SELECT {quoted(column)} AS v, COUNT(*) AS n FROM {table} WHERE {quoted(column)} IS NOT NULL GROUP BY {quoted(column)}) counted"
    return [(r[0], int(r[1])) for r in read_jdbc(spark, conn, query).collect()]


def _prefix_counts(spark: SparkSession, conn: JdbcConnection, table: str, column: str, slices: int) -> list[tuple[str, int]]:
    """Rows by the first characters of a text column; a prefix with more than a slice's rows is split further."""
    c, found, limit = quoted(column), [], None
    pending = [("", 1)]
    while pending:
        start, length = pending.pop()
        inside = f"AND SUBSTR({c}, 1, {len(start)}) = {_literal(start)}" if start else ""
        query = (
            f"(SELECT p, COUNT(*) AS n, MIN(v) AS lo, MAX(v) AS hi FROM (SELECT SUBSTR({c}, 1, {length}) AS p, {c} AS v FROM {table} "
            f"WHERE {c} IS NOT NULL {inside}) prefixes GROUP BY p) counted"
        )
        groups = [(r[0], int(r[1]), commonprefix([r[2], r[3]])) for r in read_jdbc(spark, conn, query).collect()]
        limit = limit or max(1, sum(n for _, n, _ in groups) // slices // 2)
        for prefix, n, common in groups:
            if n > limit and len(common) >= len(prefix) == length and len(common) < _LONGEST_PREFIX:
                pending.append((common, len(common) + 1))
            found.append((prefix, n))
    return found


def value_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str, slices: int) -> list[str]:
    """SQL literals of a text or date column that cut the rows into about equal slices.

    The database counts the rows below each candidate, so bounds are in its own
    order whatever its collation is.
    """
    dates = isinstance(read_jdbc(spark, conn, table).schema[column].dataType, DateType)
    counts = _day_counts(spark, conn, table, column) if dates else _prefix_counts(spark, conn, table, column, slices)
    values = sorted({value for value, _ in counts})
    if not values:
        return []
    below: dict[int, str] = {}
    for at in range(0, len(values), _STEPS):
        part = [_literal(v) for v in values[at : at + _STEPS]]
        sums = ", ".join(f"SUM(CASE WHEN {quoted(column)} < {v} THEN 1 ELSE 0 END) AS b{k}" for k, v in enumerate(part))
        below |= {int(n): v for n, v in zip(read_jdbc(spark, conn, f"(SELECT {sums} FROM {table}) counted").first(), part)}
    ranks, total = sorted(below), int(read_jdbc(spark, conn, f"(SELECT COUNT({quoted(column)}) AS n FROM {table}) counted").first()[0])
    chosen = {min(ranks, key=lambda r: abs(r - total * k // slices)) for k in range(1, slices)}
    return [below[r] for r in sorted(chosen) if r > 0]


def slicing_column(spark: SparkSession, conn: JdbcConnection, table: str) -> str | None:
    """The first whole-number column, else the date or text column with the most values."""
    schema = read_jdbc(spark, conn, table).schema
    whole = [f.name for f in schema if isinstance(f.dataType, (IntegerType, LongType))]
    others = [f.name for f in schema if isinstance(f.dataType, (DateType, StringType))]
    if whole or not others:
        return whole[0] if whole else None
    return max((_distinct_values(spark, conn, table, c), c) for c in others)[1]


def _distinct_values(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> int:
    return int(read_jdbc(spark, conn, f"(SELECT COUNT(DISTINCT {quoted(column)}) AS n FROM {table}) counted").first()[0])


def read_jdbc_evenly(spark: SparkSession, conn: JdbcConnection, table: str, column: str | None = None, slices: int | None = None) -> DataFrame:
    """Read a table in slices of about equally many rows, every row once.

    ``column`` may hold whole numbers, dates or text that the database can compare;
    by default ``slicing_column`` finds one. ``slices`` defaults to one for each
    million rows. Rows that share one value of the column stay in one slice.
    """
    plain = read_jdbc(spark, conn, table)
    if slices is None:
        slices = -(-int(read_jdbc(spark, conn, f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]) // SLICE_ROWS)
    column = column or (slicing_column(spark, conn, table) if slices > 1 else None)
    if column is None or slices <= 1:
        return plain
    numbers = isinstance(plain.schema[column].dataType, (IntegerType, LongType))
    c, bounds = quoted(column), (even_bounds if numbers else value_bounds)(spark, conn, table, column, slices)
    if not bounds:
        return plain
    inner = [f"{c} >= {a} AND {c} < {b}" for a, b in zip(bounds, bounds[1:])]
    predicates = [f"{c} < {bounds[0]} OR {c} IS NULL", *inner, f"{c} >= {bounds[-1]}"]
    properties = {**conn.properties, "fetchsize": "10000", "preferTimestampNTZ": "true"}
    return spark.read.jdbc(conn.url, table, predicates=predicates, properties=properties)
