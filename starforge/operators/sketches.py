"""Distinct counts over any span of days, from small daily summaries.

A day's summary holds its number of rows and a HyperLogLog sketch per column.
Sketches merge, so a span needs the summaries of its days and never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 % in at most 16 KB a day.
_LOG_REGISTERS = 14


def daily_summaries(df: DataFrame, day: str, columns: Sequence[str]) -> DataFrame:
    """(day, row_count, <column>_sketch ...) for each day that has rows."""
    sketches = [F.hll_sketch_agg(c, _LOG_REGISTERS).alias(f"{c}_sketch") for c in columns]
    return df.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(F.count("*").alias("row_count"), *sketches)


def _estimate(sketch: str, over: Window | None = None) -> Column:
    merged = F.hll_union_agg(sketch)
    return F.coalesce(F.hll_sketch_estimate(merged.over(over) if over is not None else merged), F.lit(0))


def count_span(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: the rows and distinct values of the days from ``first`` to ``last``."""
    sketches = [c for c in summaries.columns if c.endswith("_sketch")]
    span = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), *[_estimate(c).alias(c.removesuffix("_sketch")) for c in sketches])


def rolling_counts(summaries: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """For each ``calendar_date``, the rows and distinct values of it and the ``days - 1`` days before.

    The window runs over one summary per day, however many rows those stand for.
    """
    sketches = [c for c in summaries.columns if c.endswith("_sketch")]
    every_day = summaries.join(calendar.select(F.col("calendar_date"), F.col("calendar_date").alias("day")), "day", "full")
    span = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    counted = every_day.select(
        "calendar_date",
        F.coalesce(F.sum("row_count").over(span), F.lit(0)).alias("row_count"),
        *[_estimate(c, span).alias(c.removesuffix("_sketch")) for c in sketches],
    )
    return counted.where(F.col("calendar_date").isNotNull())
