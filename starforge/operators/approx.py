"""Approximate statistics for monitoring large tables cheaply.

Both use mergeable sketches that Spark builds per task and merges after the
shuffle (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so memory per group stays bounded however hot the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, keys: Sequence[Column], value: str, rows: str, estimate: str) -> DataFrame:
    """Exact row count and estimated distinct non-NULL ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows),
        F.approx_count_distinct(value, DISTINCT_RSD).alias(estimate),
    )


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact count of non-NULL ``value`` and its estimated quantiles per ``key``."""
    probs = list(quantiles.values())
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col(value).cast("double"), probs, QUANTILE_ACCURACY).alias("__q"),
    )
    return agg.select(key, "rows", *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])
