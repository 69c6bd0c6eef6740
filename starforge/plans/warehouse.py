"""The warehouse: named tables in layers, landing, promotion and save modes.

Tables are named ``layer.table`` (``bronze.sales``, ``gold.dim_date``). A
``FolderStore`` keeps them as folders of files under a root on shared storage;
a ``JdbcStore`` keeps them in a database. Tables keep their names from run to
run and from session to session.

A folder-backed table has two slots and a small pointer file. Replacing the
table writes the slot that is not in use, once, and then switches the pointer.
A write that fails at any step leaves the pointer, and so the table, as it was.
The pointer also holds the table's schema, so a text column that the files are
partitioned by comes back as text.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.sinks import check_mode
from starforge.sinks.files import write_files
from starforge.sinks.jdbc import rename_statement, run_statements, write_jdbc
from starforge.sources.jdbc import JdbcConnection, quoted, read_jdbc, read_jdbc_evenly

# How common JDBC drivers word a missing table (Derby, PostgreSQL, H2: "does
# not exist" / "not found"; MySQL: "doesn't exist").
MISSING_TABLE_MESSAGES = ("does not exist", "doesn't exist", "not found")

#: Called when new content is written and before it replaces the old.
Check = Callable[[], None]

POINTER = "_current.json"
SLOTS = ("slot_a", "slot_b")


class TableExistsError(RuntimeError):
    """A write in ``error`` mode found the target table already there."""


class SelfPromotionError(ValueError):
    """A promotion named the same table as source and target."""


def _norm(name: str) -> str:
    return name.strip().lower()


class _HadoopPaths:
    """Small file operations on any Hadoop-compatible file system (local, HDFS, S3A)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)

    def folders(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``."""
        p, fs = self._fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Write a small file beside ``path`` and rename it over ``path`` in one step."""
        fresh = f"{path}.{uuid.uuid4().hex[:12]}"
        p, fs = self._fs(fresh)
        stream = fs.create(p, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        how = self._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(p, self._jvm.org.apache.hadoop.fs.Path(path), how)


class FolderStore:
    """Tables as folders of files (Parquet by default) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = format
        self.paths = _HadoopPaths(spark)

    def location(self, table: str) -> str:
        return f"{self.root}/{_norm(table).replace('.', '/')}"

    def _pointer(self, table: str) -> dict | None:
        path = f"{self.location(table)}/{POINTER}"
        return json.loads(self.paths.read_text(path)) if self.paths.exists(path) else None

    def exists(self, table: str) -> bool:
        return self.paths.exists(f"{self.location(table)}/{POINTER}")

    def tables(self) -> list[str]:
        """Names of all tables that can be read."""
        names = [f"{layer}.{name}" for layer in self.paths.folders(self.root) for name in self.paths.folders(f"{self.root}/{layer}")]
        return [name for name in names if self.exists(name)]

    def read(self, table: str) -> DataFrame:
        found = self._pointer(table)
        if found is None:
            raise LookupError(f"there is no table {table} under {self.root}")
        schema = StructType.fromJson(found["schema"])
        return self.spark.read.schema(schema).format(self.format).load(f"{self.location(table)}/{found['slot']}").select(*map(_column, schema.names))

    def write(self, df: DataFrame, table: str, mode: str = "append", partition_by: Sequence[str] | None = None) -> None:
        mode = check_mode(mode)
        found = self._pointer(table)
        if mode == "error" and found:
            raise TableExistsError(f"table {table} already exists at {self.location(table)}")
        if mode == "ignore" and found:
            return
        if mode == "append" and found:
            write_files(df, f"{self.location(table)}/{found['slot']}", self.format, "append", partition_by or found["partition_by"])
            return
        self.replace(df, table, partition_by)

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] | None = None, check: Check | None = None) -> None:
        """Write ``df`` into the slot not in use, then point the table at it.

        ``check`` runs in between; if it raises, the table stays as it was.
        ``df`` may read the table itself. The slot's earlier content, two
        versions old, goes with Spark's overwrite save mode.
        """
        found = self._pointer(table)
        slot = SLOTS[1] if found and found["slot"] == SLOTS[0] else SLOTS[0]
        write_files(df, f"{self.location(table)}/{slot}", self.format, "overwrite", partition_by)
        if check is not None:
            check()
        nullable = StructType.fromJson(json.loads(df.schema.json()))
        for column in nullable.fields:
            column.nullable = True
        entry = {"slot": slot, "partition_by": list(partition_by or []), "schema": json.loads(nullable.json())}
        self.paths.replace_text(f"{self.location(table)}/{POINTER}", json.dumps(entry))


def _column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class JdbcStore:
    """Tables in a database reached over JDBC (schemas must already exist)."""

    def __init__(self, spark: SparkSession, conn: JdbcConnection, connections: int | None = None):
        self.spark = spark
        self.conn = conn
        self.connections = connections

    def location(self, table: str) -> str:
        return table

    def exists(self, table: str) -> bool:
        try:
            read_jdbc(self.spark, self.conn, table).schema
            return True
        except AnalysisException:
            return False
        except Exception as exc:  # drivers report a missing table in their own way
            message = str(exc).lower()
            if any(text in message for text in MISSING_TABLE_MESSAGES):
                return False
            raise

    def read(self, table: str) -> DataFrame:
        """The table, read in parallel slices when it has a whole-number column to slice by."""
        return read_jdbc_evenly(self.spark, self.conn, table)

    def write(self, df: DataFrame, table: str, mode: str = "append", partition_by: Sequence[str] | None = None) -> None:
        mode = check_mode(mode)
        if mode == "error" and self.exists(table):
            raise TableExistsError(f"table {table} already exists")
        write_jdbc(df, self.conn, table, mode, self.connections)

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] | None = None, check: Check | None = None) -> None:
        """Replace the table's rows, and its columns if the new ones differ.

        The rows are first written to a staging table; ``check`` runs next. With
        equal columns the database then swaps the rows in one transaction, which
        keeps the table's definition; otherwise it swaps the tables by name. If any
        step fails, the old table stays and the staging table goes.
        """
        layer, _, name = table.rpartition(".")
        staging, old = (f"{name}_{kind}_{uuid.uuid4().hex[:12]}" for kind in ("staging", "old"))
        place = lambda name: f"{layer}.{name}" if layer else name
        try:
            write_jdbc(df, self.conn, place(staging), "error", self.connections)
            if check is not None:
                check()
            staged = read_jdbc(self.spark, self.conn, place(staging))
            if not self.exists(table):
                swap = [rename_statement(self.conn, place(staging), name)]
            elif read_jdbc(self.spark, self.conn, table).dtypes == staged.dtypes:
                columns = ", ".join(quoted(c) for c in staged.columns)
                swap = [f"DELETE FROM {table}", f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {place(staging)}", f"DROP TABLE {place(staging)}"]
            else:
                renamed = [rename_statement(self.conn, table, old), rename_statement(self.conn, place(staging), name)]
                swap = [*renamed, f"DROP TABLE {place(old)}"]
            run_statements(self.spark, self.conn, swap)
        except Exception:
            if self.exists(place(staging)):
                run_statements(self.spark, self.conn, [f"DROP TABLE {place(staging)}"])
            raise


class Warehouse:
    """Layered tables with landing, promotion and explicit save modes."""

    def __init__(self, store: FolderStore | JdbcStore):
        self.store = store

    @classmethod
    def on_folder(cls, spark: SparkSession, root: str, format: str = "parquet") -> Warehouse:
        return cls(FolderStore(spark, root, format))

    def read(self, table: str) -> DataFrame:
        return self.store.read(table)

    def exists(self, table: str) -> bool:
        return self.store.exists(table)

    def write(self, df: DataFrame, table: str, mode: str = "append", partition_by: Sequence[str] | None = None) -> None:
        """Write with a save mode: append (default), overwrite, ignore or error."""
        self.store.write(df, table, mode, partition_by)

    def land(
        self, source: DataFrame | Callable[[], DataFrame], table: str, partition_by: Sequence[str] | None = None, check: Check | None = None
    ) -> DataFrame:
        """Copy a source into ``table`` unchanged, replacing the earlier content.

        If reading the source fails, or ``check`` does once the rows are written,
        the landed table stays as it was.
        """
        df = source() if callable(source) else source
        self.store.replace(df, table, partition_by, check)
        return self.read(table)

    def promote(self, source_table: str, target_table: str) -> DataFrame:
        """Copy a table under a new name with no cleaning, renaming or dedup."""
        if _norm(source_table) == _norm(target_table) or self.store.location(source_table) == self.store.location(target_table):
            raise SelfPromotionError(f"cannot promote {source_table} onto itself")
        self.store.replace(self.read(source_table), target_table)
        return self.read(target_table)

    def row_count(self, table: str) -> int:
        return self.read(table).count()
