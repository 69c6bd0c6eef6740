"""Sharding: exact sizes, gapless slots, uniform counts and a round trip through files."""

from __future__ import annotations

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from starforge.llm import sharding
from tests.llm.samples import SCHEMA, documents


@pytest.mark.parametrize("rows, partitions", [(0, 1), (1, 1), (5, 3), (1000, 7), (300, 150)])
def test_shards_are_equal_and_slots_have_no_gaps(spark, rows, partitions):
    dealt = sharding.shuffle_to_shards(spark.range(0, rows, 1, partitions), 16).collect()
    assert sorted(r.id for r in dealt) == list(range(rows))
    sizes = Counter(r.shard for r in dealt)
    assert sorted((r.shard, r.slot) for r in dealt) == [(s, k) for s in range(16) for k in range(sizes[s])]
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(16)), default=0) <= 1


def test_large_shards_are_ordered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKET_ROWS", 50)
    dealt = sharding.shuffle_to_shards(spark.range(0, 2000, 1, 4), 3).collect()
    assert sorted((r.shard, r.slot) for r in dealt) == [(s, k) for s in range(3) for k in range(667 - (s == 2))]
    # Neighbours in a shard come from anywhere in the table.
    ids = [r.id for r in sorted(dealt, key=lambda r: (r.shard, r.slot))]
    assert 500 < sum(abs(a - b) for a, b in zip(ids, ids[1:])) / len(ids) < 830


def test_any_rows_keep_their_columns(spark):
    rows = documents()
    docs = spark.createDataFrame(rows + rows[:9], SCHEMA).withColumn("slot", F.lit("clash")).withColumn("a.b", F.lit(1))
    dealt = sharding.shuffle_to_shards(docs, 4)
    assert dealt.columns == [c for c in docs.columns if c != "slot"] + ["shard", "slot"]
    assert Counter(r.doc_id for r in dealt.collect()) == Counter(r[0] for r in rows + rows[:9])


def test_draws_follow_the_hypergeometric_distribution(spark):
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) * F.lit(2.0**-53)
    pool, marked, drawn = (F.lit(n).cast("long") for n in (50, 20, 13))
    found = spark.range(100_000).groupBy(sharding._hypergeometric(pool, marked, drawn, chance).alias("k")).count().collect()
    got = {r.k: r["count"] / 100_000 for r in found}
    for k in range(14):
        assert got.get(k, 0) == pytest.approx(comb(20, k) * comb(30, 13 - k) / comb(50, 13), abs=0.006)


def test_large_pools_can_be_drawn_from(spark):
    pool, marked, drawn = (F.lit(n).cast("long") for n in (10**12, 10**11, 10**10))
    low, high = spark.range(1).select(
        *[sharding._hypergeometric(pool, marked, drawn, F.lit(c)) for c in (0.001, 0.999)]
    ).first()
    # three standard deviations of 30,000 to either side of the mean
    assert 10**9 - 100_000 < low < 10**9 - 80_000 and 10**9 + 80_000 < high < 10**9 + 100_000


def test_written_shards_hold_their_rows_in_order(spark, scratch):
    sharding.write_shards(spark.range(0, 500, 1, 3), f"{scratch}/shards", 4)
    for shard in range(4):
        back = spark.read.parquet(f"{scratch}/shards/shard={shard}")
        assert back.count() == 125
        assert {r.slot for r in back.collect()} == set(range(125))
    assert spark.read.parquet(f"{scratch}/shards").select("id").distinct().count() == 500
