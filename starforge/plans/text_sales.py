"""Sales exported by a second system as CSV: validate, type and quarantine.

Every line is checked cell by cell with strict rules (see
``functions.parsing``): a line is valid when its sale_id is present and
valid and every other present cell is valid. Valid lines become typed sales
rows; the others go to a quarantine table naming the first failing column
and its raw cell, so together they account for every line exactly once.
All of it is map-only built-in expressions, with no shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import parse_amount, parse_date, parse_id, stripped
from starforge.plans.warehouse import Warehouse
from starforge.sources.files import read_files

# The five cells of a sales export line, in file order.
CELL_COLUMNS = ("sale_id", "employee_id", "category_id", "sale_date", "amount")

# Schema of an export file: every cell read as text, nothing inferred.
EXPORT_SCHEMA = "sale_id string, employee_id string, category_id string, sale_date string, amount string"

_PARSERS = {
    "sale_id": parse_id,
    "employee_id": parse_id,
    "category_id": parse_id,
    "sale_date": parse_date,
    "amount": parse_amount,
}


def read_sale_exports(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read export CSV files header-first with the all-text schema.

    Files whose cells hold line breaks need ``line_breaks``, which reads each
    file in one task; others are split. Adds what the checks report about a line: ``source_file`` (the file it
    came from) and a unique ``row_no``. CSV readers do not expose line
    numbers, so ``line_no`` is NULL for lines read this way.
    """
    df = read_files(spark, path, "csv", EXPORT_SCHEMA, multiLine=str(line_breaks).lower(), escape='"')
    return df.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        *CELL_COLUMNS,
    )


def check_sale_text(rows: DataFrame) -> DataFrame:
    """Input columns plus __<cell> (parsed) and __reason (first failing cell).

    Three projections, each computing its expressions once per row: strip
    every cell, parse the stripped cells, then name the first failure.
    """
    step1 = rows.select("*", *[stripped(F.col(c)).alias(f"__s_{c}") for c in CELL_COLUMNS])
    step2 = step1.select("*", *[_PARSERS[c](F.col(f"__s_{c}")).alias(f"__{c}") for c in CELL_COLUMNS])
    reason = F.lit(None).cast("string")
    for c in reversed(CELL_COLUMNS):
        present = F.col(f"__s_{c}").isNotNull()
        parsed = F.col(f"__{c}").isNotNull()
        # sale_id is required: a missing one fails like an invalid one.
        failed = ~parsed if c == "sale_id" else present & ~parsed
        reason = F.when(failed, F.lit(c)).otherwise(reason)
    return step2.select("*", reason.alias("__reason")).drop(*[f"__s_{c}" for c in CELL_COLUMNS])


def valid_rows(checked: DataFrame) -> DataFrame:
    """Valid lines of a checked frame as typed sales."""
    return checked.where(F.col("__reason").isNull()).select("row_no", *[F.col(f"__{c}").alias(c) for c in CELL_COLUMNS])


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Invalid lines of a checked frame: origin, first failing column, raw cell."""
    raw = F.lit(None).cast("string")
    for c in CELL_COLUMNS:
        raw = F.when(F.col("__reason") == c, F.col(c)).otherwise(raw)
    return checked.where(F.col("__reason").isNotNull()).select(
        "row_no", "source_file", "line_no", F.col("__reason").alias("reason"), raw.alias("raw")
    )


def parse_sale_text(rows: DataFrame) -> DataFrame:
    """Valid lines as typed sales: row_no and the five parsed values."""
    return valid_rows(check_sale_text(rows))


def quarantine_sale_text(rows: DataFrame) -> DataFrame:
    """Invalid lines: where they came from, the first failing column, its raw cell."""
    return rejected_rows(check_sale_text(rows))


def land_sale_text(wh: Warehouse, rows: DataFrame, valid_table: str, quarantine_table: str) -> tuple[DataFrame, DataFrame]:
    """Check every line once and land valid rows and rejects side by side.

    The checked lines are kept (memory, spilling to disk) for the two writes,
    so each line is parsed once; lost blocks are recomputed from the input.
    """
    checked = check_sale_text(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.land(rejected_rows(checked), quarantine_table)
        wh.land(valid_rows(checked), valid_table)
    finally:
        checked.unpersist()
    return wh.read(valid_table), wh.read(quarantine_table)
