"""Approximate nearest neighbours by cosine, over a graph built with NN-descent.

Each vector keeps its best neighbours found so far. A round brings vectors that
lie together into one cell, with their links, and compares each vector with the
neighbours of its neighbours there, for these are likely neighbours too. Every
round cuts the space anew, so pairs parted in one round meet in another, and a
vector travels to a fixed number of cells however many vectors there are. The
first links come from smaller cells. Queries then walk the graph greedily: the
best vectors seen so far are opened, and what they link to is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starforge.llm.embedding_dedup import matrix, unit, usable
from starforge.storage import cut_lineage

_LISTS = "vec_id long, near binary, scores binary"
_PARCELS = "parcel long, vec_id binary, near binary, scores binary"
_KINDS = ("<i8", "<i8", "<f4")
#: Cosines of equal vectors in single precision reach this; no link can be better.
_EQUAL = 1 - 1e-6


def best_links(a: np.ndarray, b: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """The `keep` best distinct partners b of each a, ties to the smaller b."""
    order = np.lexsort((b, a))
    a, b, score = a[order], b[order], score[order]
    once = np.ones(len(a), bool)
    once[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, score = a[once], b[once], score[once]
    order = np.lexsort((b, -score, a))
    a, b, score = a[order], b[order], score[order]
    new = np.concatenate(([True], a[1:] != a[:-1])) if len(a) else np.zeros(0, bool)
    best = np.arange(len(a)) - np.maximum.accumulate(np.where(new, np.arange(len(a)), 0)) < keep
    return a[best], b[best], score[best]


def _lists(a: np.ndarray, *links: np.ndarray) -> pa.Table:
    """One row per a; links of one a stand together."""
    cuts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else np.zeros(0, int)
    spans = list(zip(cuts.tolist(), np.append(cuts[1:], len(a)).tolist()))
    columns = [x.astype(kind) for x, kind in zip(links, _KINDS[1:])]
    packed = [pa.array([x[i:j].tobytes() for i, j in spans], pa.binary()) for x in columns]
    return pa.table([pa.array(a[cuts], pa.int64()), *packed], names=["vec_id", "near", "scores"])


def _joined(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """The numbers of all lists, one after the other."""
    return np.frombuffer(b"".join(x.as_py() or b"" for x in column), kind)


def _links(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Back from lists to links."""
    sizes = [len(x.as_py()) // 8 for x in table["near"]]
    return np.repeat(table["vec_id"].to_numpy(), sizes), _joined(table["near"], "<i8"), _joined(table["scores"], "<f4")


def _parcels(parcels: int, *links: np.ndarray) -> pa.Table:
    """Links packed by a hash of their first vector, so few rows travel."""
    to = ((links[0].astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(parcels)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(parcels + 1, dtype="u8")).tolist()
    full = [k for k in range(parcels) if cuts[k] < cuts[k + 1]]
    columns = [x[order].astype(kind) for x, kind in zip(links, _KINDS)]
    packed = [pa.array([x[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary()) for x in columns]
    return pa.table([pa.array(full, pa.int64()), *packed], names=["parcel", "vec_id", "near", "scores"])


def _codes(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table["code"]), "<f4").reshape(len(table), -1)


@dataclass(frozen=True)
class NeighbourGraph:
    """items: (vec_id, code), code being the unit vector; lists: each vector's links, best first."""

    items: DataFrame
    lists: DataFrame
    neighbours: int
    blocks: int

    @property
    def parcels(self) -> int:
        return 8 * self.blocks

    def both_ways(self) -> DataFrame:
        """(vec_id, member): links and reversed links; vectors linked very often keep a random share of those."""

        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b, _ = _links(batch)
                own = np.arange(2 * len(a)) < len(a)
                columns = [np.concatenate(x) for x in ((a, b), (b, a))]
                yield pa.record_batch([pa.array(c) for c in (*columns, own)], names=["vec_id", "member", "own"])

        links = self.lists.mapInArrow(turn, "vec_id long, member long, own boolean")
        by = Window.partitionBy("vec_id").orderBy(F.desc("own"), F.xxhash64("member"), "member")
        return links.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= 3 * self.neighbours).drop("rank", "own")

    def block(self, column: str) -> F.Column:
        return F.pmod(F.xxhash64(column, F.lit("block")), F.lit(self.blocks)).cast("int")


def _indexed(vectors: DataFrame) -> DataFrame:
    """Unit vectors as bytes; shorter vectors are filled up with zeros."""
    found = usable(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    size = found.agg(F.max(F.size("embedding"))).first()[0] or 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), size), "<f4")
            lengths = np.array([len(v) for v in batch["embedding"]], int)
            for length in np.unique(lengths).tolist():
                mine = lengths == length
                rows[mine, :length] = unit(matrix(batch["embedding"].filter(pa.array(mine))))
            yield pa.record_batch({"vec_id": batch["vec_id"], "code": pa.array([r.tobytes() for r in rows], pa.binary())})

    return cut_lineage(found.mapInArrow(encode, "vec_id long, code binary").dropDuplicates(["vec_id"]))


def _merge(parcels: DataFrame, keep: int) -> DataFrame:
    """Each vector's best links of all that travelled."""

    def merge(table: pa.Table) -> pa.Table:
        return _lists(*best_links(*(_joined(table[c], k) for c, k in zip(("vec_id", "near", "scores"), _KINDS)), keep))

    return parcels.groupBy("parcel").applyInArrow(merge, _LISTS)


def _in_cells(rows: DataFrame, n: int, cell_rows: int, cuts: range, copies: int = 1) -> DataFrame:
    """Add (cell, part): where rows with a `code` lie after each of several random cuts of the space.

    A cell holds about `cell_rows` of the n vectors. Further copies of a row go
    across the planes next to it. Cells that many vectors share are dealt in parts.
    """
    bits = max(0, math.ceil(math.log2(max(n, 1) / cell_rows)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch)
            for cut in cuts:
                side = codes @ np.random.default_rng(cut).normal(size=(codes.shape[1], bits)).astype("f4")
                home = ((side > 0) @ (1 << np.arange(bits))).astype("i8")
                planes = np.argsort(np.abs(side), axis=1)
                for copy in range(min(copies, bits + 1)):
                    cell = home ^ (1 << planes[:, copy - 1]) if copy else home
                    yield pa.record_batch([*batch.columns, pa.array(cell * len(cuts) + cut - cuts.start)], names=[*batch.schema.names, "cell"])

    placed = rows.mapInArrow(place, StructType([*rows.schema.fields, StructField("cell", LongType())]))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * cell_rows * copies)).alias("parts"))
    return placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id", "cell"), "parts")).drop("parts")


def _first_links(items: DataFrame, n: int, keep: int, parcels: int, starts: int, cell_rows: int) -> DataFrame:
    """Links within small cells of several random cuts."""

    def compare(table: pa.Table) -> pa.Table:
        ids, rows = table["vec_id"].to_numpy(), _codes(table)
        found = []
        for at in range(0, len(ids), 512):
            score = rows[at : at + 512] @ rows.T
            score[np.arange(len(score)), np.arange(at, at + len(score))] = -2
            best = np.argpartition(-score, min(keep, len(ids) - 1), axis=1)[:, : min(keep, len(ids) - 1)]
            found.append((np.repeat(ids[at : at + 512], best.shape[1]), ids[best].ravel(), np.take_along_axis(score, best, 1).ravel()))
        return _parcels(parcels, *best_links(*(np.concatenate(x) for x in zip(*found)), keep))

    return _merge(_in_cells(items, n, cell_rows, range(starts)).groupBy("cell", "part").applyInArrow(compare, _PARCELS), keep)


def _descend(graph: NeighbourGraph, n: int, cell_rows: int, cut: int) -> DataFrame:
    """One round: compare each vector with its neighbours' neighbours in its cells, and keep what improves its list."""
    keep, parcels = graph.neighbours, graph.parcels
    weakest = F.when(F.length("near") >= 8 * keep, F.substring("scores", -4, 4))  # a better link would replace it
    linked = graph.items.join(graph.lists.select("vec_id", "near", weakest.alias("bar")), "vec_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, rows = table["vec_id"].to_numpy(), _codes(table)
        bar = np.array([-2.0 if x is None else np.frombuffer(x, "<f4")[0] for x in table["bar"].to_pylist()], "f4")
        a = np.repeat(np.arange(len(ids)), [len(x.as_py()) // 8 for x in table["near"]])
        near = _joined(table["near"], "<i8")
        b = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        a, b = a[ids[b] == near], b[ids[b] == near]
        a, b = np.divmod(np.unique(np.concatenate((a * len(ids) + b, b * len(ids) + a))), len(ids))
        starts = np.searchsorted(a, np.arange(len(ids) + 1))
        linked_to = np.zeros((len(ids), -(-len(ids) // 8)), "u1")  # one bit for each pair of the cell
        np.bitwise_or.at(linked_to, (a, b >> 3), np.left_shift(1, b & 7).astype("u1"))
        found = [(np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "f4"))]
        waiting = np.flatnonzero((bar < _EQUAL) & (np.diff(starts) > 0))
        for strip in np.array_split(waiting, -(-len(waiting) // 256)) if len(waiting) else ():
            met = np.stack([np.bitwise_or.reduce(linked_to[b[starts[at] : starts[at + 1]]], axis=0) for at in strip.tolist()])
            met = np.unpackbits(met & ~linked_to[strip], axis=1, count=len(ids), bitorder="little").view(bool)
            met[np.arange(len(strip)), strip] = False
            score = rows[strip] @ rows.T
            row, column = np.divmod(np.flatnonzero((score > bar[strip, None]) & met), len(ids))
            found.append(best_links(ids[strip[row]], ids[column], score[row, column], keep))
        return _parcels(parcels, *(np.concatenate(x) for x in zip(*found)))

    def known_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _parcels(parcels, *_links(batch)).to_batches()

    better = _in_cells(linked, n, cell_rows, range(cut, cut + 1), copies=3).groupBy("cell", "part").applyInArrow(compare, _PARCELS)
    return _merge(graph.lists.mapInArrow(known_links, _PARCELS).union(better), keep)


def build_graph(
    vectors: DataFrame, neighbours: int = 48, rounds: int = 4, starts: int = 6, cell_rows: int = 1024, block_rows: int = 8192
) -> NeighbourGraph:
    """Link every usable (vec_id, embedding) row to about its `neighbours` nearest others."""
    items = _indexed(vectors)
    n = items.count()
    blocks = max(1, -(-n // block_rows))
    lists = cut_lineage(_first_links(items, n, neighbours, 8 * blocks, starts, cell_rows))
    graph = NeighbourGraph(items, lists, neighbours, blocks)
    for cut in range(starts, starts + rounds):
        graph = NeighbourGraph(items, cut_lineage(_descend(graph, n, block_rows, cut)), neighbours, blocks)
    return graph


def _scored(graph: NeighbourGraph, pairs: DataFrame) -> DataFrame:
    """Add the cosine to distinct (query_id, vec_id) pairs, where the vectors are."""
    pairs = pairs.withColumn("block", graph.block("vec_id"))
    asked = pairs.select("block", F.col("query_id").alias("vec_id")).distinct().join(graph.items, "vec_id").select("block", "vec_id", "code")
    stored = graph.items.select(graph.block("vec_id").alias("block"), "vec_id", "code")
    rows = asked.union(stored).select(F.col("block").alias("place"), "vec_id", "code")

    def score(pairs: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(pairs):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float32())})
        rows = rows.sort_by("vec_id")
        ids, codes = rows["vec_id"].to_numpy(), _codes(rows)
        at = [np.searchsorted(ids, pairs[c].to_numpy()) for c in ("query_id", "vec_id")]
        found = [np.einsum("ij,ij->i", codes[at[0][k : k + 65536]], codes[at[1][k : k + 65536]]) for k in range(0, len(pairs), 65536)]
        return pa.table({"query_id": pairs["query_id"], "vec_id": pairs["vec_id"], "score": np.concatenate(found)})

    schema = "query_id long, vec_id long, score float"
    return pairs.groupBy("block").cogroup(rows.groupBy("place")).applyInArrow(score, schema)


def search(graph: NeighbourGraph, vectors: DataFrame, queries: DataFrame, nearest: int = 5, beam: int = 96, opened: int = 24, hops: int = 2) -> DataFrame:
    """The nearest other vectors of indexed ones, by greedy search from their own links.

    queries: (query_id), ids of indexed vectors; others give no row. Every hop
    opens the `opened` best vectors not opened yet among the `beam` best. The
    best found are scored again in double precision on the original vectors.
    Returns (query_id, rank, vec_id, score), ties to the smaller vec_id.
    """
    links = cut_lineage(graph.both_ways())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = queries.select(F.col("query_id").cast("long")).distinct()
    first = queries.join(links, F.col("query_id") == F.col("vec_id")).select("query_id", F.col("member").alias("vec_id"))
    pool = cut_lineage(_scored(graph, first.where("query_id <> vec_id").distinct()).withColumn("open", F.lit(False)))
    for _ in range(hops):
        pool = pool.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam)
        waiting = Window.partitionBy("query_id", "open").orderBy("rank")
        pool = pool.withColumn("turn", ~F.col("open") & (F.row_number().over(waiting) <= opened))
        turned = pool.where("turn").select("query_id", F.col("vec_id").alias("at"))
        seen = turned.join(links, F.col("at") == F.col("vec_id")).select("query_id", F.col("member").alias("vec_id"))
        new = seen.where("query_id <> vec_id").distinct().join(pool.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_anti")
        old = pool.select("query_id", "vec_id", "score", (F.col("open") | F.col("turn")).alias("open"))
        pool = cut_lineage(old.union(_scored(graph, new).withColumn("open", F.lit(False))))
    found = pool.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2 * nearest).select("query_id", "vec_id")

    originals = vectors.select(F.col("vec_id").cast("long"), "embedding").dropDuplicates(["vec_id"])
    asked = originals.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    exact = found.join(originals, "vec_id").join(asked, "query_id")
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    both = F.zip_with("asked", "embedding", lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)))
    product = F.aggregate(both, F.lit(0.0), lambda s, x: s + x)
    exact = exact.select("query_id", "vec_id", (product / (norm("asked") * norm("embedding"))).alias("score"))
    ranked = exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
