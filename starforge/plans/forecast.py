"""Forecast next year's monthly number of sales per category.

Two forecasts are blended. One takes the same month of the year before, which
follows a category's own season but also its chance ups and downs. The other spreads
the category's last year over the months as all sales are spread, which is steadier.
How much to trust the first is learned from the year before: the blend that would have
forecast it best, by squared error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _counts(years_ago: int, year: int) -> Column:
    return F.count_if(F.year("sale_date") == year - years_ago).cast("double").alias(f"n{years_ago}")


def forecast_category_sales(sales: DataFrame, year: int) -> DataFrame:
    """Expected sales of every category and month of ``year``, from what was recorded before it.

    Returns (category_id, month, forecast_count) for each category sold in the three
    years before. Repeated rows count; rows without a category or date don't. Sales are counted
    by category and month in one pass; everything after works on those counts.
    """
    known = sales.where(
        (F.col("recorded_at") < F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
        & F.col("category_id").isNotNull()
        & (F.col("sale_date") >= F.lit(f"{year - 3}-01-01").cast("date"))
        & (F.col("sale_date") < F.lit(f"{year}-01-01").cast("date"))
    )
    past = ("n1", "n2", "n3")
    counted = known.groupBy("category_id", F.month("sale_date").alias("month")).agg(*[_counts(k, year) for k in (1, 2, 3)])
    months = counted.select("category_id").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    counts = months.join(counted, ["category_id", "month"], "left").na.fill(0.0, list(past))

    totals = {r["month"]: r for r in counts.groupBy("month").agg(*[F.sum(c).alias(c) for c in past]).collect()}  # 12 rows
    category = Window.partitionBy("category_id")

    def steady(last: str, before: str) -> Column:
        """A category's total of the last year, spread over the months like all sales of two years."""
        both = [totals[m][last] + totals[m][before] if totals else 0.0 for m in range(1, 13)]
        shares = F.array(*[F.lit(n / sum(both) if sum(both) else 1 / 12) for n in both])
        return F.sum(last).over(category) * F.element_at(shares, F.col("month"))

    seen = counts.select("category_id", "month", *past, steady("n1", "n2").alias("steady"), steady("n2", "n3").alias("steady_before"))
    own = F.col("n2") - F.col("steady_before")  # how far a month departed from the steady forecast, and how much of that came again
    fit = seen.agg(F.sum(own * (F.col("n1") - F.col("steady_before"))).alias("again"), F.sum(own * own).alias("all")).first()
    trust = min(1.0, max(0.0, fit["again"] / fit["all"])) if fit["all"] else 0.0
    return seen.select("category_id", "month", (F.lit(trust) * F.col("n1") + F.lit(1 - trust) * F.col("steady")).alias("forecast_count"))
