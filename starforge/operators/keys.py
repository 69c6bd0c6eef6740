"""Key operators: surrogate-key lookup and gap-free surrogate keys.

``lookup_key`` swaps a natural value (a date, a code) for a dimension's
surrogate key with an inner equi-join. Spark chooses the join by the sizes it
knows. Only a calendar, whose size follows from its two dates, is marked for
broadcast, because Spark cannot know the size of a generated table.

``with_gap_free_key`` numbers rows 1..N in a total order without sending all
rows to one task: they are dealt to tasks by sampled ranges of the whole order,
numbered there, and shifted by the rows of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.storage import write_and_read


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    fact_value: Column,
    dim_value: str,
    dim_key: str,
    key_alias: str,
    keep: Sequence[str],
    calendar: bool = False,
) -> DataFrame:
    """Inner-join facts to ``dim`` on a value and return ``keep`` plus the key.

    Facts whose value is NULL or absent from the dimension are dropped; repeated
    facts are kept. The dimension is narrowed to its two columns and renamed
    before the join, so fact columns with any names (``id``, ``year``) never
    clash with it. ``keep`` names the output columns in order, with
    ``key_alias`` among them where the key belongs. ``calendar`` says that the
    dimension is a calendar, one short row per day.
    """
    value_col = "__lookup_value"
    key_col = "__lookup_key"
    narrowed = dim.select(F.col(dim_value).alias(value_col), F.col(dim_key).alias(key_col))
    narrowed = F.broadcast(narrowed) if calendar else narrowed
    fact_cols = [c for c in keep if c != key_alias]
    left = facts.select(*[F.col(c) for c in fact_cols], fact_value.alias(value_col))
    joined = left.join(narrowed, on=value_col, how="inner")
    return joined.select(*[F.col(key_col).alias(c) if c == key_alias else F.col(c) for c in keep])


def rank_in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``__range`` and ``__place``: rows lie in ranges of the order, numbered from 0 in each.

    Spark samples the order to make ranges of about equally many rows. Rows that
    are equal on every order column may be split between ranges, so a value
    repeated on very many rows fills no range of its own. The ranked rows are
    stored: range bounds are sampled anew each time a plan runs.
    """
    numbered = df.withColumn("__at", F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(*order, "__at").sortWithinPartitions(*order, "__at")
    # The upper bits of the generated number are the task's, the lower 33 count its rows.
    placed = write_and_read(ranged.withColumn("__at", F.monotonically_increasing_id()), "ranked")
    return placed.select(*df.columns, F.shiftright("__at", 33).alias("__range"), F.col("__at").bitwiseAND((1 << 33) - 1).alias("__place"))


def with_gap_free_key(df: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Add ``key`` = 1..N without gaps, increasing with ``order``.

    Rows equal on every order column take consecutive keys in an unspecified
    order.
    """
    ranked = rank_in_ranges(df, order)
    sizes = ranked.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: the running total runs over a small table.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    keyed = ranked.join(before, "__range").withColumn(key, (F.col("__before") + F.col("__place") + 1).cast("bigint"))
    return keyed.drop("__range", "__place", "__before")


# Reference SQL (DuckDB, input tables as views): category rows numbered in
# name order (NULL first), then id order.
CATEGORY_SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category_name ASC NULLS FIRST, category_id ASC NULLS FIRST) AS BIGINT)
         AS category_key, category_id, category_name
FROM category_rows
"""

# Reference SQL: sale rows numbered in arrival order.
SALE_ROW_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY recorded_at NULLS FIRST, sale_id NULLS FIRST, sale_date NULLS FIRST,
         amount NULLS FIRST, employee_id NULLS FIRST, category_id NULLS FIRST) AS BIGINT) AS row_key,
       sale_id, employee_id, category_id, sale_date, amount, recorded_at
FROM sale_rows
"""
