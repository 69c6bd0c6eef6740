"""Connected components of a link table, computed with joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    `links` has two long columns, `a` and `b`; direction, repeats, self-links
    and nulls do not matter. Returns (node, root) for nodes that have a link to
    another node. Links are rewired towards the smallest neighbour in turns
    (large stars, then small stars) until nothing changes, which takes a number
    of passes logarithmic in the longest chain. A node with very many links
    contributes one partial minimum per task.
    """
    stars = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u <> v")
        .distinct()
    )
    stars = cut_lineage(stars)
    before = _summary(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(small.union(least).distinct())
        after = _summary(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _summary(stars: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
