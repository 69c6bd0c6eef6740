"""Sellers whose weekly number of sales suddenly surges or slumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.warehouse import FolderStore

#: Weeks whose average a week is compared with.
WEEKS_BEFORE = 4
#: Weekly sales below which nothing is alarming.
LEAST_SALES = 10


def weekly_sales(sales: DataFrame) -> DataFrame:
    """(employee_id, week_start, sale_count) by the day of recording; works on a stream."""
    return sales.groupBy("employee_id", F.date_trunc("week", "recorded_at").cast("date").alias("week_start")).agg(F.count("*").alias("sale_count"))


def sales_alerts(weekly: DataFrame) -> DataFrame:
    """Weeks in which a seller had twice the average of the four weeks before, or half of it.

    Judged are the weeks from a seller's fifth up to the last complete one, also
    those without any sale. Every count is sent to the weeks it matters for, so no
    week needs a row of its own.
    """
    complete = weekly.agg(F.date_sub(F.max("week_start"), 7).alias("last_week"))
    firsts = weekly.groupBy("employee_id").agg(F.date_add(F.min("week_start"), 7 * WEEKS_BEFORE).alias("first_judged"))
    later = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))).alias("later")
    sent = weekly.where(F.col("employee_id").isNotNull()).select("employee_id", "week_start", "sale_count", later)
    counts = sent.groupBy("employee_id", F.date_add("week_start", F.col("later") * 7).alias("week_start")).agg(
        F.sum(F.when(F.col("later") == 0, F.col("sale_count")).otherwise(0)).alias("sale_count"),
        F.sum(F.when(F.col("later") > 0, F.col("sale_count")).otherwise(0)).alias("previous_count"),
    )
    now, before = F.col("sale_count"), F.col("previous_count")
    surge = (now >= LEAST_SALES) & (now * WEEKS_BEFORE >= before * 2)
    slump = (before >= LEAST_SALES * WEEKS_BEFORE) & (now * WEEKS_BEFORE * 2 <= before)
    judged = counts.join(firsts, "employee_id").where("week_start >= first_judged").join(F.broadcast(complete), F.col("week_start") <= F.col("last_week"))
    alerts = judged.withColumn("alert", F.when(surge, "surge").when(slump, "slump"))
    return alerts.where("alert is not null").select("employee_id", "week_start", "alert", "sale_count", "previous_count")


def start_alert_stream(sales: DataFrame, store: FolderStore, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the alerts of all sales seen so far.

    The weekly counts of each seller are the stream's saved state. Each batch
    replaces the alerts as a whole, so a batch run twice changes nothing.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        store.replace(sales_alerts(counts), table)

    writer = weekly_sales(sales).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB, input tables as views): every week of every seller, with
# those before counted anew.
SELLER_SALES_ALERTS_SQL = """
WITH w AS (
  SELECT employee_id, CAST(date_trunc('week', recorded_at) AS DATE) AS week, count(*) AS n FROM sale_rows
  WHERE employee_id IS NOT NULL GROUP BY ALL
), last AS (SELECT CAST(date_trunc('week', max(recorded_at)) AS DATE) - 7 AS last_week FROM sale_rows),
sellers AS (SELECT employee_id, min(week) AS first_week FROM w GROUP BY 1),
judged AS (
  SELECT employee_id, CAST(g AS DATE) AS week_start
  FROM sellers, last, LATERAL (SELECT unnest(generate_series(CAST(first_week + 28 AS TIMESTAMP), CAST(last_week AS TIMESTAMP), INTERVAL 7 DAY)) AS g)
), counted AS (
  SELECT j.employee_id, week_start, coalesce(sum(n) FILTER (WHERE week = week_start), 0) AS now,
         coalesce(sum(n) FILTER (WHERE week < week_start), 0) AS before
  FROM judged j LEFT JOIN w ON w.employee_id = j.employee_id AND week BETWEEN week_start - 28 AND week_start GROUP BY ALL
)
SELECT employee_id, week_start, CASE WHEN now >= 10 AND now >= before / 2 THEN 'surge' ELSE 'slump' END AS alert,
       CAST(now AS BIGINT) AS sale_count, CAST(before AS BIGINT) AS previous_count
FROM counted WHERE (now >= 10 AND now >= before / 2) OR (before >= 40 AND now <= before / 8)
"""
