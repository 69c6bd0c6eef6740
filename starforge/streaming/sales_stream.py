"""The sales fact and per-day totals, kept up to date from a stream of sales.

Sales arrive as files in a folder (one or more files per delivery). All
queries save their progress in a checkpoint folder on shared storage, so a
restart resumes after the last committed micro-batch: nothing is repeated
and nothing lost.

* ``start_fact_stream`` turns each arriving sale into its fact row with a
  stream-static join against the broadcast calendar and appends it to a
  Parquet sink (exactly-once through the sink's own commit log). A late
  sale is never dropped: there is no watermark on the fact.
* ``start_distinct_stream`` takes in deliveries that may repeat and keeps each
  row once, remembering rows for a limited time.
* ``start_daily_totals_stream`` keeps a running count and sum per sale date
  in the state store; a late row updates its own day however late it comes.
  Each micro-batch replaces the totals table with the complete, current
  totals, so re-running a batch after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.operators.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_dimension
from starforge.plans.fact import sales_fact
from starforge.plans.warehouse import FolderStore


def read_sales_stream(spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int | None = 1) -> DataFrame:
    """Sales files in ``folder`` as a stream, oldest files first.

    None takes in all files that have arrived at once: for deliveries of several
    files that are in no order of time among themselves.
    """
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(folder)


def start_fact_stream(
    sales: DataFrame,
    sink: str,
    checkpoint: str,
    start=DEFAULT_CALENDAR_START,
    end=DEFAULT_CALENDAR_END,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the fact rows of every arriving sale to the Parquet ``sink``."""
    spark = sales.sparkSession
    fact = sales_fact(sales, date_dimension(spark, start, end))
    writer = fact.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_distinct_stream(sales: DataFrame, sink: str, checkpoint: str, remember: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Append every distinct sale row once, though deliveries may repeat.

    Rows are copies when all columns are equal, NULLs included. Copies carry one
    recording time, so a row is remembered only until the stream is ``remember``
    past it; rows that arrive later than that are dropped as copies.
    """
    timed = sales.withColumn("__time", F.col("recorded_at").cast("timestamp")).withWatermark("__time", remember)
    distinct = timed.dropDuplicates().drop("__time")
    writer = distinct.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB, input tables as views): each sale row once.
DISTINCT_SALES_SQL = "SELECT DISTINCT * FROM sale_rows"


def daily_totals(sales: DataFrame) -> DataFrame:
    """Count and sum of amounts per non-NULL sale date (works on a stream)."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("total_amount"))
    )


def start_daily_totals_stream(
    sales: DataFrame,
    store: FolderStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` equal to the running per-day totals of the stream."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, table)

    writer = (
        daily_totals(sales)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
