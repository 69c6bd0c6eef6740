"""The daily refresh: raw layer, then dimensions, then the fact.

``refresh_bronze`` lands the three sources independently (one failing
source leaves its landed table as it was and does not stop the others; the
failure is raised once all were tried). ``refresh_dimensions`` rebuilds the
three dimensions from the raw layer. ``refresh_star`` runs both and then the
fact, which reads the calendar written in the same run. Every table is
replaced whole, in one step, so rerunning after a stop needs no cleanup and a
finished refresh rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.operators.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_dimension
from starforge.operators.schema import require_schema
from starforge.plans.fact import EXPECTED_SALES_SCHEMA, ReconciliationError, drop_reason, reconcile, sales_fact
from starforge.plans.warehouse import FolderStore, Warehouse

BRONZE_CATEGORIES = "bronze.categories"
BRONZE_SALES = "bronze.sales"
BRONZE_EMPLOYEES = "bronze.employees"
DIM_CATEGORY = "gold.dim_category"
DIM_EMPLOYEE = "gold.dim_employee"
DIM_DATE = "gold.dim_date"
FACT_SALES = "gold.fact_sales"

STAR_TABLES = (BRONZE_CATEGORIES, BRONZE_SALES, BRONZE_EMPLOYEES, DIM_CATEGORY, DIM_EMPLOYEE, DIM_DATE, FACT_SALES)


@dataclass(frozen=True)
class Sources:
    """How to read each raw input; each callable returns a fresh DataFrame."""

    categories: Callable[[], DataFrame]
    sales: Callable[[], DataFrame]
    employees: Callable[[], DataFrame]


class RefreshError(RuntimeError):
    """One or more landings failed; the others completed."""


# Optional hook called after each table is written, e.g. to report progress.
StepHook = Callable[[str], None]


def _done(hook: StepHook | None, table: str) -> None:
    if hook is not None:
        hook(table)


def refresh_bronze(wh: Warehouse, sources: Sources, on_table: StepHook | None = None) -> list[str]:
    """Land categories, sales and employees; return the tables written."""
    landed, failures = [], []
    for table, source in ((BRONZE_CATEGORIES, sources.categories), (BRONZE_SALES, sources.sales), (BRONZE_EMPLOYEES, sources.employees)):
        try:
            wh.land(source, table)
        except Exception as exc:  # keep landing the other sources
            failures.append(f"{table}: {exc}")
            continue
        landed.append(table)
        _done(on_table, table)
    if failures:
        raise RefreshError("landing failed for " + "; ".join(failures))
    return landed


def refresh_dimensions(wh: Warehouse, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END, on_table: StepHook | None = None) -> list[str]:
    """Promote categories and employees, and generate the calendar."""
    wh.promote(BRONZE_CATEGORIES, DIM_CATEGORY)
    _done(on_table, DIM_CATEGORY)
    wh.promote(BRONZE_EMPLOYEES, DIM_EMPLOYEE)
    _done(on_table, DIM_EMPLOYEE)
    wh.land(date_dimension(wh.store.spark, start, end), DIM_DATE)
    _done(on_table, DIM_DATE)
    return [DIM_CATEGORY, DIM_EMPLOYEE, DIM_DATE]


def build_fact(wh: Warehouse, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END, on_table: StepHook | None = None) -> str:
    """Rebuild the fact from the landed sales and the calendar just written.

    The landed sales' columns and types are checked first. Sales and fact rows
    are counted while the fact is written; if they do not agree, the build stops
    and the earlier fact stays.
    """
    sales = require_schema(wh.read(BRONZE_SALES), EXPECTED_SALES_SCHEMA)
    calendar = wh.read(DIM_DATE).select("calendar_date", "date_id")
    if isinstance(wh.store, FolderStore):
        # Spark counts the sales as they pass on their way into the fact.
        landed, written = Observation("landed sales"), Observation("fact rows")
        belongs = F.count_if(drop_reason("sale_date", start, end).isNull())
        fact = sales_fact(sales.observe(landed, F.count(F.lit(1)).alias("sales"), belongs.alias("belong")), calendar)
        fact = fact.observe(written, F.count(F.lit(1)).alias("rows"))
        wh.land(fact, FACT_SALES, check=lambda: compare_counts(written.get["rows"], landed.get["belong"], landed.get["sales"]))
    else:
        wh.land(sales_fact(sales, calendar), FACT_SALES)
        check_fact(wh, start, end)
    _done(on_table, FACT_SALES)
    return FACT_SALES


def compare_counts(rows: int, belong: int, sales: int) -> None:
    """Fail unless the fact has a row for each sale whose date lies in the calendar."""
    if rows != belong:
        raise ReconciliationError(f"{FACT_SALES} has {rows} rows, but {belong} of {sales} landed sales belong in it")


def check_fact(wh: Warehouse, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> None:
    """Compare a stored fact with the landed sales, reading both again."""
    counts = dict(tuple(r) for r in reconcile(wh.read(BRONZE_SALES), start, end).collect())
    compare_counts(wh.row_count(FACT_SALES), counts["fact_rows"], counts["input_rows"])


def refresh_star(wh: Warehouse, sources: Sources, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END, on_table: StepHook | None = None) -> list[str]:
    """Raw layer, then dimensions, then the fact: seven tables."""
    refresh_bronze(wh, sources, on_table)
    refresh_dimensions(wh, start, end, on_table)
    build_fact(wh, start, end, on_table)
    return list(STAR_TABLES)


def table_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """One row per table with its row count, counted in a single job."""
    spark = wh.store.spark
    labelled = None
    for t in tables:
        part = wh.read(t).select(F.lit(t).alias("table_name"))
        labelled = part if labelled is None else labelled.unionByName(part)
    counts = labelled.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return names.join(F.broadcast(counts), "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
