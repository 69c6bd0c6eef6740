"""Deal rows to shards of exactly equal size, in uniformly random order.

How many rows of each partition go to which shard is drawn first, without
replacement, so that the counts add up to the exact shard sizes. Each partition
then permutes its rows and deals them out by these counts, and each shard
permutes what it received. Only built-in functions are used.

The counts are drawn down a tree of partitions: a node's rows are split among up
to `_FAN` children, whose rows are split in turn. No task sees more than one
node, however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.storage import cut_lineage

_FAN = 64
#: Rows that one task orders within a shard.
_BUCKET_ROWS = 10_000
#: The matrix of counts is broadcast up to this many numbers (32 MB).
_BROADCAST_COUNTS = 4_000_000
_LOW_BITS = 33


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0, without gaps, per shard).

    Every order of the rows is equally likely, whatever they hold: repeated rows,
    nulls and equal texts are dealt one by one. Shard sizes differ by at most
    one, and an empty table gives none. Input columns named `shard` or `slot` are
    replaced; others keep their names. The same files, read in the same
    partitions, and the same seed give the same result.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = F.monotonically_increasing_id().alias("at")  # the partition, and the place in it
    permuted = rows.select(F.struct(*map(_quoted, columns)).alias("row"), numbered).sortWithinPartitions(F.xxhash64("at", F.lit(seed)))
    permuted = permuted.select("row", numbered).select(
        "row", F.shiftright("at", _LOW_BITS).alias("part"), F.col("at").bitwiseAND((1 << _LOW_BITS) - 1).alias("place")
    )
    permuted = cut_lineage(permuted)
    sizes = permuted.groupBy("part").agg(F.count("*").alias("n"))
    counts, total, parts = _communication_matrix(sizes, shards, seed)
    ends = counts.select("part", _running_totals(F.col("take")).alias("ends"))
    ends = F.broadcast(ends) if parts * shards <= _BROADCAST_COUNTS else ends

    dealt = permuted.join(ends, "part").select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.xxhash64("part", "place", F.lit(seed + 1)).alias("order"),
    )
    buckets = max(1, total // (shards * _BUCKET_ROWS))
    dealt = dealt.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sizes = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket")
    starts = sizes.select("shard", "bucket", (F.sum("n").over(earlier) - F.col("n")).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order"))
    placed = dealt.withColumn("rank", rank).join(starts, ["shard", "bucket"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the rows as Parquet, one folder `shard=k` for each shard, with files in slot order."""
    dealt = shuffle_to_shards(rows, shards, seed)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _communication_matrix(sizes: DataFrame, shards: int, seed: int) -> tuple[DataFrame, int, int]:
    """(part, take array<long>): rows that each partition sends to each shard; also all rows and partitions."""
    total, last = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("part"), F.lit(0))).first()
    level, tree, width = sizes.withColumnRenamed("part", "id"), [], last + 1
    while not tree or width > 1:
        child = F.struct("id", "n")
        level = level.groupBy(F.floor(F.col("id") / _FAN).alias("parent")).agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(child)).alias("children"))
        tree.append(level)
        level, width = level.select(F.col("parent").alias("id"), "n"), -(-width // _FAN)

    each, more = divmod(total, shards)
    room = F.array(*[F.lit(each + (s < more)).cast("long") for s in range(shards)])
    nodes = tree.pop().select(_split("children", room, len(tree), seed).alias("split"))
    while tree:
        nodes = nodes.select(F.inline("split")).join(tree.pop(), F.col("id") == F.col("parent"))
        nodes = nodes.select(_split("children", F.col("take"), len(tree), seed).alias("split"))
    counts = cut_lineage(nodes.select(F.inline("split")).withColumnRenamed("id", "part"))
    return counts, total, last + 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _split(children: str, room: Column, level: int, seed: int) -> Column:
    """array<(id, take)>: the room in each shard, split among the children by drawing without replacement."""

    def next_child(state: Column, child: Column) -> Column:
        take = _draw_shares(child, state["room"], level, seed)
        return _let(
            take,
            lambda drawn: F.struct(
                F.zip_with(state["room"], drawn, lambda a, b: a - b).alias("room"),
                F.concat(state["split"], F.array(F.struct(child["id"].alias("id"), drawn.alias("take")))).alias("split"),
            ),
        )

    none = F.array().cast("array<struct<id:bigint,take:array<bigint>>>")
    return F.aggregate(children, F.struct(room.alias("room"), none.alias("split")), next_child, lambda state: state["split"])


def _draw_shares(child: Column, room: Column, level: int, seed: int) -> Column:
    """array<long>: how many of the child's rows fall into the room of each shard."""

    def next_shard(state: Column, shard: Column) -> Column:
        chance = F.xxhash64(child["id"], shard["s"], F.lit(level), F.lit(seed))
        chance = F.shiftrightunsigned(chance, 11) * F.lit(2.0**-53)
        drawn = _hypergeometric(state["pool"], shard["room"], state["need"], chance)
        return _let(
            drawn,
            lambda k: F.struct(
                (state["pool"] - shard["room"]).alias("pool"),
                (state["need"] - k).alias("need"),
                F.concat(state["take"], F.array(k)).alias("take"),
            ),
        )

    pool = F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(pool.alias("pool"), child["n"].alias("need"), F.array().cast("array<bigint>").alias("take"))
    numbered = F.transform(room, lambda r, s: F.struct(r.alias("room"), s.alias("s")))
    return F.aggregate(numbered, start, next_shard, lambda state: state["take"])


def _hypergeometric(pool: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """Marked rows among `drawn` rows of a pool, by inverting the exact distribution.

    Weights follow from each other by their ratio, over nine standard deviations
    to either side of the mean: what lies beyond is less likely than the last bit
    of `chance`.
    """
    size, hits, draws = F.greatest(pool, F.lit(1)).cast("double"), marked.cast("double"), drawn.cast("double")
    mean = draws * hits / size
    spread = 9 * F.sqrt(F.greatest(mean * (1 - hits / size) * (1 - draws / size), F.lit(0.0)))
    low = F.greatest(F.lit(0), drawn + marked - pool, F.floor(mean - spread - 1)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread + 30)).cast("long")

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (hits - k) * (draws - k) / ((k + 1) * (size - hits - draws + k + 1))

    def sum_weights(state: Column, k: Column) -> Column:
        return F.struct(next_weight(state["weight"], k).alias("weight"), (state["sum"] + state["weight"]).alias("sum"))

    def walk(state: Column, k: Column) -> Column:
        left = state["left"] - state["weight"]
        passed = F.when(left >= 0, 1).otherwise(0).cast("long")
        return F.struct(next_weight(state["weight"], k).alias("weight"), left.alias("left"), (state["k"] + passed).alias("k"))

    def invert(support: Column) -> Column:
        one = F.lit(1.0).alias("weight")
        total = F.aggregate(support, F.struct(one, F.lit(0.0).alias("sum")), sum_weights, lambda state: state["sum"])
        start = F.struct(one, (chance * total).alias("left"), support[0].alias("k"))
        return F.least(F.aggregate(support, start, walk, lambda state: state["k"]), F.element_at(support, -1))

    return _let(F.sequence(low, high), invert)


def _running_totals(counts: Column) -> Column:
    """array<long>: sums of the first 1, 2, ... numbers."""
    none = F.array().cast("array<bigint>")
    add = lambda sums, n: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n))
    return F.aggregate(counts, none, add)
