"""JDBC sink with explicit save modes and a chosen number of connections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.sinks import check_mode
from starforge.sources.jdbc import JdbcConnection

# Databases that rename with RENAME TABLE instead of ALTER TABLE.
RENAME_TABLE_URLS = ("jdbc:derby:", "jdbc:db2:")


def write_jdbc(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    mode: str = "append",
    connections: int | None = None,
    batchsize: int = 10_000,
    truncate: bool = False,
    **options: str,
) -> None:
    """Write ``df`` into ``table``: one connection and transaction per task.

    ``append`` (the default) adds rows; ``overwrite`` replaces them, dropping
    and re-creating the table unless ``truncate`` keeps its definition;
    ``ignore`` does nothing and ``error`` raises when the table exists.
    ``connections`` sets how many tasks write at once.
    """
    out = df.repartition(connections) if connections else df
    writer = (
        out.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .option("truncate", "true" if truncate else "false")
        .mode(check_mode(mode))
    )
    if connections:
        writer = writer.option("numPartitions", str(connections))
    if options:
        writer = writer.options(**options)
    writer.save()


def rename_statement(conn: JdbcConnection, table: str, name: str) -> str:
    """SQL that gives ``table`` another ``name`` in its schema."""
    form = "RENAME TABLE {} TO {}" if conn.url.startswith(RENAME_TABLE_URLS) else "ALTER TABLE {} RENAME TO {}"
    return form.format(table, name)


def run_statements(spark: SparkSession, conn: JdbcConnection, statements: Sequence[str]) -> None:
    """Run SQL statements in the database, all in one transaction."""
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for name, value in conn.properties.items():
        properties.setProperty(name, str(value))
    opened = jvm.java.sql.DriverManager.getConnection(conn.url, properties)
    try:
        opened.setAutoCommit(False)
        statement = opened.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        opened.commit()
    except Exception:
        opened.rollback()
        raise
    finally:
        opened.close()
