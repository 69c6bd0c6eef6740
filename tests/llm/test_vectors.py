"""Embedding operators against brute force on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starforge.llm import embedding_dedup, neighbours
from starforge.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, size int, code string"


def rows(n: int = 300, size: int = 12, seed: int = 5) -> list[tuple]:
    """Random directions, chains of near copies, and odd vectors. The last two columns only clash in name."""
    rng = np.random.default_rng(seed)
    vectors = [rng.normal(size=size) for _ in range(n)]
    for k in range(40, 80):
        vectors[k] = vectors[k - 1] + rng.normal(size=size) * 0.03
    vectors[90] = 1e-30 * vectors[89]
    vectors[91] = 1e30 * vectors[89]
    found = [(k, [float(np.float32(x)) for x in v], k % 3 if k < 40 else 1 if k % 17 else None) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf, *[0.0] * (size - 1)], [None, *[1.0] * (size - 1)], [1.0, 2.0]]
    found += [(n + k, v, 1) for k, v in enumerate(odd)]
    return [(*r, 7, "clash") for r in found]


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def cosine(a, b) -> float:
    a, b = (np.array([*v, *[0.0] * (12 - len(v))]) for v in (a, b))
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / math.sqrt((a @ a) * (b @ b)))


@pytest.fixture(scope="module")
def data():
    return rows()


@pytest.fixture(scope="module")
def vectors(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


def test_cosines_just_below_the_threshold_do_not_link(spark):
    rows = [(2 * k + at, v, k) for k, c in enumerate((0.98 - 5e-10, 0.98 + 5e-10)) for at, v in enumerate(([1.0, 0.0], [c, math.sqrt(1 - c * c)]))]
    groups = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id, r.n_links) for r in groups.collect()) == [(0, 0), (1, 0), (2, 1), (3, 1)]


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_embedding_groups_match_all_pairs(vectors, data, tile_rows):
    good = [r for r in data if usable(r[1]) and r[2] is not None]
    linked = {r[0]: set() for r in data}
    for a in good:
        for b in good:
            if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98:
                linked[a[0]].add(b[0])
                linked[b[0]].add(a[0])
    want = {}
    for start in sorted(linked):
        if start in want:
            continue
        waiting, group = [start], {start}
        while waiting:
            new = linked[waiting.pop()] - group
            group |= new
            waiting += new
        want |= dict.fromkeys(group, start)
    got = embedding_dedup.embedding_groups(vectors, tile_rows=tile_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(linked[i]), want[i], want[i] == i) for i in linked
    }
    assert max(len(x) for x in linked.values()) > 2


def test_search_finds_the_nearest_and_scores_exactly(vectors, data):
    graph = neighbours.build_graph(vectors, neighbours=12, rounds=3, starts=3, cell_rows=64, block_rows=100)
    asked = vectors.where("vec_id % 5 = 0").selectExpr("vec_id AS query_id")
    got: dict[int, list] = {}
    for r in sorted(neighbours.search(graph, vectors, asked).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r)
    good = {r[0]: r[1] for r in data if usable(r[1])}
    assert set(got) == {i for i in good if i % 5 == 0}
    hits = 0
    for i, found in got.items():
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        scores = {j: cosine(good[i], good[j]) for j in good if j != i}
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in found)
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
        hits += len({r.vec_id for r in found} & set(sorted(scores, key=lambda j: (-scores[j], j))[:5]))
    assert hits >= 0.9 * 5 * len(got)


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], "vec_id long, embedding array<float>, label int")
    graph = neighbours.build_graph(three, rounds=1, starts=2)
    found = neighbours.search(graph, three, three.selectExpr("vec_id AS query_id")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    none = three.where("vec_id < 0")
    assert embedding_dedup.embedding_groups(none).count() == 0
    assert neighbours.search(neighbours.build_graph(none, rounds=1, starts=1), none, none.selectExpr("vec_id AS query_id")).count() == 0


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(k, k + 1) for k in range(50)]
    star = [(100, k) for k in range(101, 160)]
    odd = [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    want = {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 160)} | {201: 200}
    assert got == want
