"""What the employee name API's call log says about the sales recorded meanwhile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.intervals import join_latest, join_spans, outages
from starforge.sources.http import is_failed, successful_names
from starforge.storage import cut_lineage

#: Failed calls no further apart than this belong to one outage.
OUTAGE_GAP = dt.timedelta(seconds=10)


def sales_with_name_at_time(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Each sale with its seller's name as known when it was recorded.

    The latest successful call at or before the recording counts; failed calls
    never hide an earlier name, and later calls change nothing.
    """
    known = successful_names(calls).withColumnRenamed("called_at", "name_called_at")
    rows = join_latest(sales.select("sale_id", "employee_id", "recorded_at"), "recorded_at", known, "name_called_at", on="employee_id", tie="call_id")
    return rows.select("sale_id", "employee_id", "recorded_at", "employee_name", "name_called_at")


def api_outages(calls: DataFrame, sales: DataFrame, gap: dt.timedelta = OUTAGE_GAP) -> DataFrame:
    """Runs of failed calls, however many succeed in between, with the sales recorded from first to last."""
    failed = calls.where(is_failed()).select("called_at", "employee_id")
    found = cut_lineage(outages(failed, "called_at", gap))
    minute = dt.timedelta(minutes=1)
    affected = join_spans(failed, "called_at", found, "started_at", "ended_at", minute).groupBy("started_at", "ended_at")
    affected = affected.agg(F.count("*").alias("failed_calls"), F.count_distinct("employee_id").alias("failed_keys"))
    recorded = join_spans(sales.select("recorded_at"), "recorded_at", found, "started_at", "ended_at", minute)
    recorded = recorded.groupBy("started_at").agg(F.count("*").alias("sales_recorded"))
    return affected.join(recorded, "started_at", "left").select(
        "started_at", "ended_at", "failed_calls", "failed_keys", F.coalesce("sales_recorded", F.lit(0)).alias("sales_recorded")
    )


# Reference SQL (DuckDB, input tables as views): each sale with the time of the
# call that gave its seller's name.
NAME_TIMES_SQL = """
WITH known AS (SELECT DISTINCT employee_id, called_at FROM employee_api_calls WHERE status = 200)
SELECT s.sale_id, s.employee_id, s.recorded_at, k.called_at AS name_called_at
FROM sale_rows s ASOF LEFT JOIN known k ON s.employee_id = k.employee_id AND s.recorded_at >= k.called_at
"""

# Reference SQL: runs of failed calls and the sales recorded meanwhile.
API_OUTAGES_SQL = """
WITH failed AS (
  SELECT *, lag(called_at) OVER (ORDER BY called_at) AS before FROM employee_api_calls WHERE status IS DISTINCT FROM 200
), runs AS (
  SELECT *, sum(CASE WHEN called_at <= before + INTERVAL 10 SECOND THEN 0 ELSE 1 END)
            OVER (ORDER BY called_at ROWS UNBOUNDED PRECEDING) AS run FROM failed
), o AS (
  SELECT min(called_at) AS started_at, max(called_at) AS ended_at, CAST(count(*) AS BIGINT) AS failed_calls,
         CAST(count(DISTINCT employee_id) AS BIGINT) AS failed_keys FROM runs GROUP BY run
)
SELECT o.*, CAST((SELECT count(*) FROM sale_rows WHERE recorded_at BETWEEN started_at AND ended_at) AS BIGINT) AS sales_recorded FROM o
"""
