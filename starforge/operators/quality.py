"""Data-quality checks over raw tables: repeats, conflicts, collisions, lateness.

Every check is a grouping whose aggregates are algebraic (count, min, max),
so Spark combines them on each task before the shuffle; a value repeated on
a third of all rows shrinks to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import folded_name


def exact_duplicates(df: DataFrame, columns: Sequence[str] | None = None, copies: str = "copies") -> DataFrame:
    """Distinct rows stored two or more times (NULL equals NULL), with their count."""
    cols = list(columns or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) >= 2)
    )


def conflicting_versions(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Keys whose rows carry two or more distinct attribute combinations.

    Output: key, versions (distinct combinations, NULL equal to NULL), rows,
    first_<time> and last_<time>. Two grouping steps, both with map-side
    combining: first per (key, combination), then per key.
    """
    per_version = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.min(time_column).alias("__first"),
            F.max(time_column).alias("__last"),
        )
    )
    return (
        per_version.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("__rows").alias("rows"),
            F.min("__first").alias(f"first_{time_column}"),
            F.max("__last").alias(f"last_{time_column}"),
        )
        .where(F.col("versions") >= 2)
    )


def late_rows(df: DataFrame, event_date: str, recorded_at: str, max_days: int) -> DataFrame:
    """Rows recorded more than ``max_days`` whole days after their event date."""
    days_late = F.datediff(F.to_date(recorded_at), F.col(event_date))
    return df.select("*", days_late.cast("int").alias("days_late")).where(
        F.col(event_date).isNotNull() & (F.col("days_late") > max_days)
    )


def latest_versions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    versions: str = "versions",
    weight: str | None = None,
) -> DataFrame:
    """Upsert semantics as one aggregation: the greatest row per key wins.

    Rows are compared on ``order`` (NULL lowest in every field); ``carry`` are
    the columns returned from the winning row. ``max`` over a struct is a
    partial aggregate, so the winner is found without sorting any group.
    ``versions`` counts the rows per key, or sums ``weight`` when given (a
    stored row standing for several earlier ones). Rows with a NULL key are
    not merged and are left out.
    """
    fields = list(order) + [c for c in carry if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias("__w")
    count = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    merged = df.where(F.col(key).isNotNull()).groupBy(key).agg(winner, count.alias(versions))
    return merged.select(key, *[F.col(f"__w.{c}").alias(c) for c in carry], versions)


def name_collisions(df: DataFrame, name: str, key: str) -> DataFrame:
    """Names that differ as stored but fold to the same normalised form.

    The form is NFC, outer white space removed, then full case folding.
    Output: normalized_name, variants (distinct stored names), rows (rows
    holding any of them) and ids (distinct non-NULL keys among those rows).
    Rows are first reduced to distinct (name, key) pairs with their counts,
    so the Python folding runs once per pair, not once per row.
    """
    pairs = df.where(F.col(name).isNotNull()).groupBy(name, key).agg(F.count(F.lit(1)).alias("__rows"))
    folded = pairs.select(name, key, "__rows", folded_name(F.col(name)).alias("normalized_name"))
    return (
        folded.groupBy("normalized_name")
        .agg(
            F.countDistinct(name).alias("variants"),
            F.sum("__rows").alias("rows"),
            F.countDistinct(key).alias("ids"),
        )
        .where(F.col("variants") >= 2)
        .select("normalized_name", "variants", F.col("rows").cast("bigint").alias("rows"), "ids")
    )


def duplicate_keys(df: DataFrame, key: str, name: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows (NULL is its own value)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(name).alias("distinct_names"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "rows", "distinct_names")
    )


# Reference SQL (DuckDB, input tables as views): repeated sale rows.
EXACT_DUPLICATE_SALES_SQL = """
SELECT sale_id, employee_id, category_id, sale_date, amount, recorded_at, CAST(count(*) AS BIGINT) AS copies
FROM sale_rows GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL: sale numbers with two or more distinct versions.
CONFLICTING_SALE_IDS_SQL = """
WITH v AS (
  SELECT sale_id, employee_id, category_id, sale_date, amount,
         count(*) AS n, min(recorded_at) AS f, max(recorded_at) AS l
  FROM sale_rows WHERE sale_id IS NOT NULL GROUP BY ALL
)
SELECT sale_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       min(f) AS first_recorded_at, max(l) AS last_recorded_at
FROM v GROUP BY sale_id HAVING count(*) >= 2
"""

# Reference SQL: rows recorded more than 7 days after the sale day.
LATE_SALE_ROWS_SQL = """
SELECT sale_id, sale_date, recorded_at,
       CAST(date_diff('day', sale_date, CAST(recorded_at AS DATE)) AS INTEGER) AS days_late
FROM sale_rows
WHERE sale_date IS NOT NULL AND date_diff('day', sale_date, CAST(recorded_at AS DATE)) > 7
"""

# Reference SQL: the latest recording per sale number.
LATEST_SALE_VERSION_SQL = """
SELECT sale_id, employee_id, category_id, sale_date, amount, recorded_at, versions FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY sale_id) AS BIGINT) AS versions,
         row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC NULLS LAST,
           sale_date DESC NULLS LAST, amount DESC NULLS LAST, employee_id DESC NULLS LAST,
           category_id DESC NULLS LAST) AS rn
  FROM sale_rows WHERE sale_id IS NOT NULL
) WHERE rn = 1
"""


def amounts_out_of_range(sales: DataFrame, times: int = 100) -> DataFrame:
    """Sales whose amount, without its sign, is over ``times`` the typical one of their category.

    The typical amount is the smallest that at least half of the category's rows
    don't exceed. Rows are counted per amount before amounts are put in order, so a
    hot category costs its distinct amounts and not its rows.
    """
    known = sales.where(F.col("amount").isNotNull())
    counts = known.groupBy("category_id", F.abs("amount").alias("size")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("category_id")
    reached = counts.select("category_id", "size", F.sum("n").over(whole.orderBy("size")).alias("up_to"), F.sum("n").over(whole).alias("rows"))
    typical = reached.where(F.col("up_to") * 2 >= F.col("rows")).groupBy(F.col("category_id").alias("__of")).agg(F.min("size").alias("typical_amount"))
    joined = known.join(typical.where("typical_amount > 0"), F.col("category_id").eqNullSafe(F.col("__of")))
    return joined.where(F.abs("amount") > F.col("typical_amount") * times).drop("__of")


# Reference SQL: sales over 100 times the typical amount of their category.
SUSPICIOUS_AMOUNTS_SQL = """
WITH typical AS (
  SELECT category_id, quantile_disc(abs(amount), 0.5) AS typical_amount FROM sale_rows WHERE amount IS NOT NULL GROUP BY category_id
)
SELECT s.*, CAST(t.typical_amount AS DECIMAL(18,2)) AS typical_amount
FROM sale_rows s JOIN typical t ON s.category_id IS NOT DISTINCT FROM t.category_id
WHERE typical_amount > 0 AND abs(s.amount) > 100 * typical_amount
"""
