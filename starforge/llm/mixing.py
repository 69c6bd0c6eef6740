"""Mix document sources to target weights with a low-discrepancy schedule.

Every source is a stream of its documents in shuffled order, cut into blocks of
equally many words and repeated as often as its target asks. Slots of the mix
are handed to sources by golden-ratio points on the cumulative weights, so any
stretch of the mix holds each source in nearly its final share. The r-th slot of
a source takes the r-th block of its stream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GOLDEN = (math.sqrt(5) - 1) / 2
_GROUP_ROWS = 512


@dataclass(frozen=True)
class SourceTarget:
    """What the mix takes from one source, in words."""

    source: str | None
    size: int
    target: float


def with_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of each text, separated by ASCII white space; null has none."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(F.col("doc_id").cast("long"), "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_sizes(sized: DataFrame) -> list[tuple[str | None, int]]:
    """Sources in code-point order, null last, with their words. The list of sources is configuration-sized."""
    found = [(r.source, r.words) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    return sorted(found, key=lambda x: (x[0] is None, x[0] or ""))


def share_targets(sizes: list[tuple[str | None, int]], weights: list[float], repeats: int = 3) -> list[SourceTarget]:
    """Share all words by weight, no source above `repeats` times its size.

    What a source cannot take is shared again by weight among the others, until
    no source is above its limit.
    """
    left, open_, targets = float(sum(n for _, n in sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > repeats * sizes[k][1]}
        for k in full or open_:
            targets[k] = float(repeats * sizes[k][1]) if full else unit * weights[k]
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return [SourceTarget(s, n, t) for (s, n), t in zip(sizes, targets)]


def _start(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add `start`: the sum of `value` over the earlier rows of the group, by (bucket, order).

    Sums run within small buckets and then over the buckets' totals, so a group
    with a large share of all rows is spread over many tasks.
    """
    totals = rows.groupBy(group, "bucket").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(group).orderBy("bucket")
    totals = totals.select(group, "bucket", (F.sum("total").over(earlier) - F.col("total")).alias("before"))
    inside = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("inside", F.sum(value).over(inside) - F.col(value))
        .join(totals, [group, "bucket"])
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("before", "inside", "bucket")
    )


def mix_sources(sized: DataFrame, targets: list[SourceTarget], block_words: int = 256, seed: int = 0) -> DataFrame:
    """Pieces of documents in the order of the mix.

    Takes (doc_id, source, size) rows. Returns (slot, source, doc_id, pass int,
    first_word, words): the slot takes that many words of the document, from
    that word on, in that pass over its source. The words of a source add up to
    its target, rounded down. Documents without words are never taken. The same
    rows and seed give the same mix. An empty table or no targets give no rows.
    """
    spark = sized.sparkSession
    plan = [(k, t.source, t.size, math.floor(t.target)) for k, t in enumerate(targets)]
    need = [-(-quota // block_words) for *_, quota in plan]
    n_slots = sum(need)
    listed = F.broadcast(spark.createDataFrame(plan, "k int, source string, source_words long, quota long"))
    docs = sized.where("size > 0").alias("d").join(listed.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    docs = docs.select("k", "d.source", "doc_id", "size", "source_words", "quota")

    buckets = max(1, sized.count() // _GROUP_ROWS)
    docs = docs.withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed)))
    docs = docs.withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    stream = _start(docs, "k", ["shuffled", "doc_id", "size"], "size")
    passes = F.floor((F.col("quota") - F.col("start") - 1) / F.col("source_words")).cast("int")
    stream = (
        stream.where("start < quota")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes)))
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_words"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("quota")))
        .withColumn("block", F.explode(F.sequence(_block("start", block_words), _block("end", block_words, -1))))
    )

    slots = _schedule(spark.range(n_slots).withColumnRenamed("id", "slot"), need)
    first = F.greatest("start", F.col("block") * block_words)
    return stream.join(slots, ["k", "block"]).select(
        "slot",
        "source",
        "doc_id",
        "pass",
        (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("words"),
    )


def _block(at: str, block_words: int, shift: int = 0) -> Column:
    return F.floor((F.col(at) + shift) / block_words).cast("long")


def _schedule(slots: DataFrame, need: list[int]) -> DataFrame:
    """(k, block, slot): the source of each slot and the slot's rank among those of its source.

    Golden-ratio points hit each source's interval as often as its length asks,
    give or take a few. Sources hit too often leave those slots unused; sources
    hit too rarely get the missing ones at the end.
    """
    total = max(sum(need), 1)
    bounds = F.array(*[F.lit(sum(need[: k + 1]) / total) for k in range(len(need))] or [F.lit(1.0)])
    point = (F.col("slot") + 0.5) * F.lit(_GOLDEN)
    slots = slots.withColumn("point", point - F.floor(point))
    slots = slots.withColumn("k", F.size(F.filter(bounds, lambda b: b <= F.col("point"))))
    slots = slots.withColumn("one", F.lit(1)).withColumn("bucket", F.floor(F.col("slot") / _GROUP_ROWS))
    ranked = _start(slots, "k", ["slot"], "one").select("k", F.col("start").alias("block"), "slot")

    wanted = F.broadcast(slots.sparkSession.createDataFrame(list(enumerate(need)), "k int, need long"))
    short = wanted.join(slots.groupBy("k").agg(F.count("*").alias("given")), "k", "left").na.fill(0, ["given"])
    closing = short.where("given < need").select("k", F.explode(F.sequence("given", F.col("need") - 1)).alias("block"))
    return ranked.union(closing.withColumn("slot", F.col("block") + total))
