"""Entry points: one function per job, each taking (spark, input_folder).

``input_folder`` holds the raw inputs as one Parquet file per table
(``sale_rows``, ``sale_text_rows``, ``category_rows``, ``category_downloads``,
``employee_api_calls``). Each function reads what it needs, runs the job and
returns the result as a DataFrame. Jobs that write tables take the warehouse
they write to as ``wh`` and return the table as read back. Without one they use
a new warehouse under the session's shared folder (``spark.checkpoint.dir``),
which suits a trial run; a scheduled job passes its lasting warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.catalog import read_table, table_path
from starforge.functions.dates import as_date, date_parts
from starforge.operators import approx, quality, sketches
from starforge.operators.calendar import covering_date_dimension, covering_date_series, date_dimension
from starforge.operators.changes import table_changes
from starforge.operators.keys import lookup_key, with_gap_free_key
from starforge.operators.schema import compare_schema, require_schema
from starforge.plans import fact as fact_plan
from starforge.plans import api_history, refresh, reports, text_sales, versions
from starforge.plans.reporting_star import build_reporting_star
from starforge.plans.backfill import backfill_months, build_monthly_fact
from starforge.plans.forecast import forecast_category_sales
from starforge.plans.upsert import upsert_latest
from starforge.plans.warehouse import SelfPromotionError, Warehouse
from starforge.sinks.files import write_files
from starforge.sources.files import read_files
from starforge.sources.http import failed_calls, lookup_url, names_from_calls, resolve_with_retries, unresolved_keys
from starforge.sources.remote_files import ingest_category_files
from starforge.storage import new_work_dir

RECORDED_CALENDAR_START = "2016-10-01"
RECORDED_CALENDAR_END = "2022-12-31"

EXPECTED_SALES_SCHEMA = fact_plan.EXPECTED_SALES_SCHEMA

# Address of the employee name API; one GET per key as <base>?id=<key>.
EMPLOYEE_API_BASE = "https://api.example.invalid/employees"

# Sale rows recorded more than this many days after the sale are late.
LATE_AFTER_DAYS = 7


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_rows")


# --- calendar ---------------------------------------------------------------


def date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the earliest to the latest sale date, both included."""
    return covering_date_series(spark, _sales(spark, folder), "sale_date")


def dim_date_covering(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension spanning the earliest to the latest sale date."""
    return covering_date_dimension(spark, _sales(spark, folder), "sale_date")


def sale_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every sale's date (NULL parts for a NULL date)."""
    return _sales(spark, folder).select("sale_id", "sale_date", *date_parts("sale_date"))


def recorded_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar key of the day each sale row was recorded (time of day dropped)."""
    calendar = date_dimension(spark, RECORDED_CALENDAR_START, RECORDED_CALENDAR_END)
    return lookup_key(
        _sales(spark, folder),
        calendar,
        fact_value=as_date("recorded_at"),
        dim_value="calendar_date",
        dim_key="date_id",
        key_alias="date_id",
        keep=("sale_id", "recorded_at", "date_id"),
        calendar=True,
    )


# --- fact -------------------------------------------------------------------


def fact_sales(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """The sales fact against the standard 2017-2020 calendar.

    The landed sales' schema is checked first; a mismatch stops the build.
    The calendar is rebuilt and written as gold.dim_date, the fact is built
    against that written calendar and written as gold.fact_sales (each
    replacing earlier content), and the fact is returned as written.
    """
    sales = require_schema(_sales(spark, folder), EXPECTED_SALES_SCHEMA)
    wh = wh or _warehouse(spark)
    calendar = wh.land(date_dimension(spark), refresh.DIM_DATE)
    return wh.land(fact_plan.sales_fact_between(sales, calendar=calendar), refresh.FACT_SALES)


def fact_sales_covering(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact against a calendar covering every sale date present."""
    return fact_plan.covering_sales_fact(_sales(spark, folder))


def fact_dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales the standard fact drops, with the reason."""
    return fact_plan.dropped_sales(_sales(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Input, kept and dropped counts of the standard fact; fails if they differ."""
    return fact_plan.reconcile(_sales(spark, folder))


# --- reports ----------------------------------------------------------------


def sales_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and sales total per calendar month and category (NULL is a group)."""
    return reports.sales_by_month_category(_sales(spark, folder))


def sales_by_employee_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and sales total per calendar year and seller (NULL is a group)."""
    return reports.sales_by_employee_year(_sales(spark, folder))


def sales_by_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and sales total per ISO week, keyed by the ISO week-year."""
    return reports.sales_by_iso_week(_sales(spark, folder))


def daily_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and sales total for every calendar day, zero when none."""
    return reports.daily_sales_totals(_sales(spark, folder))


def weekend_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's sales total, its weekend part and the weekend share."""
    return reports.weekend_share_by_year(_sales(spark, folder))


def category_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's sales total per year and its share of the year's total."""
    return reports.category_share_by_year(_sales(spark, folder))


def sales_by_category_name(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per category display name."""
    return reports.sales_by_category_name(_sales(spark, folder), read_table(spark, folder, "category_rows"))


def rolling_distinct_sales(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Rows, distinct sales and active sellers of the last 30 days, for every calendar day.

    The daily summaries are kept as gold.daily_sales_summaries and answer other
    spans, too.
    """
    summaries = sketches.daily_summaries(_sales(spark, folder), "sale_date", ["sale_id", "employee_id"])
    stored = (wh or _warehouse(spark)).land(summaries, "gold.daily_sales_summaries")
    counted = sketches.rolling_counts(stored, date_dimension(spark), days=30)
    return counted.select(
        "calendar_date", F.col("row_count").alias("sale_count"), F.col("sale_id").alias("distinct_sales"), F.col("employee_id").alias("active_sellers")
    )


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and active sellers by month and category, with all subtotals and the grand total."""
    return reports.sales_subtotals(_sales(spark, folder))


def sales_with_name_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the seller name that was known when it was recorded."""
    return api_history.sales_with_name_at_time(_sales(spark, folder), read_table(spark, folder, "employee_api_calls"))


def api_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which the name API kept failing, and the sales recorded meanwhile."""
    return api_history.api_outages(read_table(spark, folder, "employee_api_calls"), _sales(spark, folder))


def seller_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: first and last sale day, days with sales, sale count and total."""
    return reports.seller_activity(_sales(spark, folder))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals with the change from the previous month."""
    return reports.monthly_sales_growth(_sales(spark, folder))


# --- data quality -----------------------------------------------------------


def validate_sales_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The landed sales' columns and types against the fact build's expectations."""
    return compare_schema(spark, _sales(spark, folder), EXPECTED_SALES_SCHEMA)


def exact_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows stored two or more times with all six columns equal."""
    return quality.exact_duplicates(_sales(spark, folder))


def conflicting_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale numbers whose rows disagree in seller, category, date or amount."""
    return quality.conflicting_versions(
        _sales(spark, folder),
        key="sale_id",
        attributes=("employee_id", "category_id", "sale_date", "amount"),
        time_column="recorded_at",
    )


def late_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows recorded more than a week after the sale day."""
    late = quality.late_rows(_sales(spark, folder), "sale_date", "recorded_at", LATE_AFTER_DAYS)
    return late.select("sale_id", "sale_date", "recorded_at", "days_late")


LATEST_ORDER = ("recorded_at", "sale_date", "amount", "employee_id", "category_id")
LATEST_COLUMNS = ("employee_id", "category_id", "sale_date", "amount", "recorded_at")


def latest_sale_version(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Upsert the sales into gold.sales_latest, keyed by sale number.

    Later recordings replace earlier ones (ties broken by date, amount,
    employee, category); rows with a NULL sale number go to quarantine.
    """
    return upsert_latest(
        wh or _warehouse(spark), "gold.sales_latest", _sales(spark, folder),
        key="sale_id", order=LATEST_ORDER, carry=LATEST_COLUMNS,
    )


def reporting_star(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the reporting star; returns its fact, each sale once with keys that all have one dimension row."""
    wh = wh or _warehouse(spark)
    calls, categories = (read_table(spark, folder, name) for name in ("employee_api_calls", "category_rows"))
    return build_reporting_star(wh, latest_sale_version(spark, folder, wh), categories, calls)


def sale_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sale with the time in which it was the valid one."""
    return versions.sale_version_history(_sales(spark, folder))


def restated_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's sales as known at its close and today, split into late and corrected ones."""
    return versions.restated_monthly_totals(_sales(spark, folder))


REFRESHED_BEFORE = "2020-07-01 00:00:00"


def refresh_changes(spark: SparkSession, folder: str, since: str = REFRESHED_BEFORE) -> DataFrame:
    """Sales rows added to or removed from the source's table since an earlier refresh."""
    sales = _sales(spark, folder)
    return table_changes(versions.sales_known_at(sales, since), versions.sales_known_at(sales))


BOOKS_CLOSED = "2020-01-01 00:00:00"


def fact_backfill(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """The fact as known when 2019 closed, with that year's last quarter rebuilt from all sales since."""
    wh, sales = wh or _warehouse(spark), _sales(spark, folder)
    known = sales.where(F.col("recorded_at") < F.lit(BOOKS_CLOSED).cast("timestamp_ntz"))
    build_monthly_fact(wh, "gold.fact_sales_monthly", known)
    return backfill_months(wh, "gold.fact_sales_monthly", sales, "2019-10-01", "2019-12-31")


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected number of sales per category and month of 2020, as known at its start."""
    return forecast_category_sales(_sales(spark, folder), 2020)


def suspicious_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose amount is over 100 times the typical one of their category."""
    return quality.amounts_out_of_range(_sales(spark, folder))


def category_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Category names equal once case, outer spaces and Unicode form are ignored."""
    return quality.name_collisions(read_table(spark, folder, "category_rows"), "category_name", "category_id")


def approx_distinct_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct sale numbers per sale month."""
    sales = _sales(spark, folder).where(F.col("sale_date").isNotNull())
    return approx.approx_distinct_by(
        sales,
        [F.year("sale_date").alias("year"), F.month("sale_date").alias("month")],
        "sale_id",
        rows="rows",
        estimate="approx_distinct_sale_ids",
    )


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile sale amount per category."""
    return approx.approx_quantiles_by(_sales(spark, folder), "category_id", "amount", {"p50": 0.5, "p90": 0.9})


# --- surrogate keys and URLs ------------------------------------------------


def category_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows numbered 1..N in name order (code points, NULL first), then id."""
    cats = read_table(spark, folder, "category_rows")
    keyed = with_gap_free_key(cats, [F.col("category_name").asc_nulls_first(), F.col("category_id").asc_nulls_first()], "category_key")
    return keyed.select("category_key", "category_id", "category_name")


def sale_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row numbered 1..N in arrival order, without gaps."""
    order = ["recorded_at", "sale_id", "sale_date", "amount", "employee_id", "category_id"]
    keyed = with_gap_free_key(_sales(spark, folder), [F.col(c).asc_nulls_first() for c in order], "row_key")
    return keyed.select("row_key", "sale_id", "employee_id", "category_id", "sale_date", "amount", "recorded_at")


def employee_lookup_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The name-API URL of every employee key that appears in the sales."""
    keys = _sales(spark, folder).where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    return keys.select("employee_id", lookup_url(EMPLOYEE_API_BASE, F.col("employee_id")).alias("url"))


# --- warehouse: landing, promotion, refreshes --------------------------------


def _warehouse(spark: SparkSession) -> Warehouse:
    """For a single run: a warehouse in a fresh folder under the shared storage."""
    return Warehouse.on_folder(spark, new_work_dir(spark, "warehouse"))


def file_sources(spark: SparkSession, folder: str) -> refresh.Sources:
    """Raw inputs as delivered in ``folder``: the category file (Parquet, read
    with its own schema), the sales table and the employee API's call log,
    whose outcomes become names with failures stored inline."""
    return refresh.Sources(
        categories=lambda: read_files(spark, table_path(folder, "category_rows")),
        sales=lambda: read_files(spark, table_path(folder, "sale_rows")),
        employees=lambda: names_from_calls(read_table(spark, folder, "employee_api_calls"), on_error="inline"),
    )


def land_categories(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Land the category file unchanged as bronze.categories."""
    return (wh or _warehouse(spark)).land(file_sources(spark, folder).categories, refresh.BRONZE_CATEGORIES)


def land_employees(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Land one employee name per API call as bronze.employees, failures inline."""
    return (wh or _warehouse(spark)).land(file_sources(spark, folder).employees, refresh.BRONZE_EMPLOYEES)


def dim_category(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """gold.dim_category: an unchanged copy of the landed categories."""
    wh = wh or _warehouse(spark)
    wh.land(file_sources(spark, folder).categories, refresh.BRONZE_CATEGORIES)
    return wh.promote(refresh.BRONZE_CATEGORIES, refresh.DIM_CATEGORY)


def dim_employee(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """gold.dim_employee: an unchanged copy of the landed employee names."""
    wh = wh or _warehouse(spark)
    wh.land(file_sources(spark, folder).employees, refresh.BRONZE_EMPLOYEES)
    return wh.promote(refresh.BRONZE_EMPLOYEES, refresh.DIM_EMPLOYEE)


def promote_table(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Land the sales, then promote bronze.sales to gold.sales unchanged."""
    wh = wh or _warehouse(spark)
    wh.land(file_sources(spark, folder).sales, refresh.BRONZE_SALES)
    return wh.promote(refresh.BRONZE_SALES, "gold.sales")


def self_promotion_rejected(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Promoting bronze.sales onto itself is refused and leaves it intact."""
    wh = wh or _warehouse(spark)
    wh.land(file_sources(spark, folder).sales, refresh.BRONZE_SALES)
    try:
        wh.promote(refresh.BRONZE_SALES, refresh.BRONZE_SALES)
    except SelfPromotionError:
        return wh.read(refresh.BRONZE_SALES)
    raise AssertionError("a promotion onto itself was not refused")


def parquet_sink_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales as Parquet split by sale year, then read the folder back."""
    path = new_work_dir(spark, "sales_by_year")
    sales = _sales(spark, folder).withColumn("sale_year", F.year("sale_date"))
    write_files(sales, path, "parquet", "overwrite", partition_by=["sale_year"])
    back = read_files(spark, path, "parquet")
    return back.select(*[c for c in back.columns if c != "sale_year"], F.col("sale_year").cast("int").alias("sale_year"))


def refresh_bronze(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Land all three sources; row count of each landed table."""
    wh = wh or _warehouse(spark)
    return refresh.table_counts(wh, refresh.refresh_bronze(wh, file_sources(spark, folder)))


def refresh_dimensions(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Rebuild the three dimensions from freshly landed tables; their row counts."""
    wh = wh or _warehouse(spark)
    sources = file_sources(spark, folder)
    wh.land(sources.categories, refresh.BRONZE_CATEGORIES)
    wh.land(sources.employees, refresh.BRONZE_EMPLOYEES)
    return refresh.table_counts(wh, refresh.refresh_dimensions(wh))


def refresh_star(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """The full daily refresh; row count of each of the seven tables."""
    wh = wh or _warehouse(spark)
    return refresh.table_counts(wh, refresh.refresh_star(wh, file_sources(spark, folder)))


# --- employee name API ------------------------------------------------------


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_api_calls")


def lookup_error_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per-call names with status and error in their own columns."""
    return names_from_calls(_calls(spark, folder), on_error="columns")


def lookup_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key: first successful name, calls made, last failure."""
    return resolve_with_retries(_calls(spark, folder))


def lookup_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed API call, labelled, for monitoring and retries."""
    return failed_calls(_calls(spark, folder))


def employee_refetch_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys none of whose calls succeeded, with their last failure."""
    return unresolved_keys(_calls(spark, folder))


def employee_name_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee key in the sales: resolved name, whether called, sale rows."""
    per_key = (
        _sales(spark, folder)
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("sale_rows"))
    )
    calls = _calls(spark, folder)
    names = resolve_with_retries(calls).select("employee_id", "employee_name", F.lit(True).alias("called"))
    return per_key.join(names, "employee_id", "left").select(
        "employee_id", "employee_name", F.coalesce("called", F.lit(False)).alias("called"), "sale_rows"
    )


def _category_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category id with one of its non-NULL names."""
    cats = read_table(spark, folder, "category_rows").where(F.col("category_id").isNotNull())
    return cats.groupBy("category_id").agg(F.max("category_name").alias("category_name"))


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to its calendar day, employee name and category name.

    Each dimension is first reduced to one row per key, so a repeated key
    never multiplies fact rows, and joined with a left join so a missing key
    never drops one.
    """
    rows, _ = reports.fact_with_calendar(_sales(spark, folder))
    calls = _calls(spark, folder)
    names = resolve_with_retries(calls).select("employee_id", "employee_name")
    cats = _category_names(spark, folder)
    wide = rows.join(names, "employee_id", "left").join(
        cats, "category_id", "left"
    )
    return wide.select(
        "sale_id", "date_id", "calendar_date", "year", "month",
        "employee_id", "employee_name", "category_id", "category_name", "amount",
    )


def top_employees_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the largest sales total per calendar year."""
    calls = _calls(spark, folder)
    names = resolve_with_retries(calls).select("employee_id", "employee_name")
    return reports.top_employees_by_year(_sales(spark, folder), names)


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact employee and category keys with no row in their dimension."""
    fact = fact_plan.sales_fact_between(_sales(spark, folder))
    calls = _calls(spark, folder)
    cats = read_table(spark, folder, "category_rows")
    emp_ids = calls.select(F.col("employee_id").alias("key_value")).distinct()
    cat_ids = cats.select(F.col("category_id").alias("key_value")).distinct()
    out = None
    for kind, column, ids in (("employee", "employee_id", emp_ids), ("category", "category_id", cat_ids)):
        counted = fact.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows"))
        known = ids.where(F.col("key_value").isNotNull())
        orphans = counted.join(known, "key_value", "left_anti")
        part = orphans.select(F.lit(kind).alias("key_kind"), F.col("key_value").cast("bigint").alias("key_value"), "fact_rows")
        out = part if out is None else out.unionByName(part)
    return out


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys carried by two or more rows, per dimension."""
    cats = read_table(spark, folder, "category_rows")
    emps = names_from_calls(_calls(spark, folder))
    return quality.duplicate_keys(cats, "category_id", "category_name", refresh.DIM_CATEGORY).unionByName(
        quality.duplicate_keys(emps, "employee_id", "employee_name", refresh.DIM_EMPLOYEE)
    )


# --- CSV exports and remote files -------------------------------------------


def _text_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_text_rows")


EXPORTS = "bronze.sales_exports"
EXPORTS_QUARANTINE = "bronze.sales_exports_quarantine"


def parse_sale_text(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Validate and type the export lines; valid rows land, rejects are quarantined."""
    valid, _ = text_sales.land_sale_text(wh or _warehouse(spark), _text_rows(spark, folder), EXPORTS, EXPORTS_QUARANTINE)
    return valid


def quarantine_sale_text(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Export lines failing validation, with the first failing column and raw cell."""
    _, rejected = text_sales.land_sale_text(wh or _warehouse(spark), _text_rows(spark, folder), EXPORTS, EXPORTS_QUARANTINE)
    return rejected


def fact_sales_all_sources(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """One fact from the database sales and the valid export lines, tagged by source.

    The export lines are checked and landed first (rejects to quarantine);
    the fact then reads the landed valid rows, and both sources share one
    calendar lookup (a single broadcast join over their union).
    """
    wh = wh or _warehouse(spark)
    exports, _ = text_sales.land_sale_text(wh, _text_rows(spark, folder), EXPORTS, EXPORTS_QUARANTINE)
    cols = ["sale_id", "employee_id", "category_id", "sale_date", "amount"]
    both = (
        _sales(spark, folder).select(*cols, F.lit("database").alias("source"))
        .unionByName(exports.select(*cols, F.lit("export").alias("source")))
    )
    calendar = date_dimension(spark)
    fact = lookup_key(
        both, calendar, fact_value=as_date("sale_date"), dim_value="calendar_date", dim_key="date_id",
        key_alias="date_id", keep=(*fact_plan.FACT_COLUMNS, "source"), calendar=True,
    )
    return wh.land(fact, "gold.fact_sales_all_sources")


def remote_category_ingest(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Land the union of the latest downloaded category files as bronze.categories.

    Fails, writing nothing, when any file's latest fetch failed, is ambiguous
    or does not decode; decoded files are staged before the table is replaced.
    """
    wh = wh or _warehouse(spark)
    return wh.land(lambda: ingest_category_files(read_table(spark, folder, "category_downloads")), refresh.BRONZE_CATEGORIES)


# Reference SQL (DuckDB, input tables as views) for the landing, promotion
# and refresh jobs: what each written table must hold.
LAND_CATEGORIES_SQL = "SELECT category_id, category_name FROM category_rows"
DIM_CATEGORY_SQL = LAND_CATEGORIES_SQL
PROMOTE_TABLE_SQL = "SELECT sale_id, employee_id, category_id, sale_date, amount, recorded_at FROM sale_rows"
SELF_PROMOTION_REJECTED_SQL = PROMOTE_TABLE_SQL
PARQUET_SINK_PARTITIONED_SQL = """
SELECT sale_id, employee_id, category_id, sale_date, amount, recorded_at,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM sale_rows
"""
REFRESH_BRONZE_SQL = """
SELECT 'bronze.categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM category_rows
UNION ALL SELECT 'bronze.sales', CAST(count(*) AS BIGINT) FROM sale_rows
UNION ALL SELECT 'bronze.employees', CAST(count(*) AS BIGINT) FROM employee_api_calls
"""
REFRESH_DIMENSIONS_SQL = """
SELECT 'gold.dim_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM category_rows
UNION ALL SELECT 'gold.dim_employee', CAST(count(*) AS BIGINT) FROM employee_api_calls
UNION ALL SELECT 'gold.dim_date', CAST(1461 AS BIGINT)
"""
REFRESH_STAR_SQL = REFRESH_BRONZE_SQL + """
UNION ALL SELECT 'gold.dim_category', CAST(count(*) AS BIGINT) FROM category_rows
UNION ALL SELECT 'gold.dim_employee', CAST(count(*) AS BIGINT) FROM employee_api_calls
UNION ALL SELECT 'gold.dim_date', CAST(1461 AS BIGINT)
UNION ALL SELECT 'gold.fact_sales', CAST(count(*) AS BIGINT) FROM sale_rows
  WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'
"""
FACT_ORPHAN_KEYS_SQL = """
WITH f AS (SELECT * FROM sale_rows WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31')
SELECT 'employee' AS key_kind, employee_id AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM f
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employee_api_calls)
GROUP BY employee_id
UNION ALL
SELECT 'category', category_id, CAST(count(*) AS BIGINT) FROM f
WHERE category_id IS NULL
   OR category_id NOT IN (SELECT category_id FROM category_rows WHERE category_id IS NOT NULL)
GROUP BY category_id
"""
