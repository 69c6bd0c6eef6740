"""Near-duplicate embeddings, found by comparing tiles of PCA-ordered vectors.

Unit vectors are turned so that their leading coordinates hold most of their
length. A tile compares two blocks: products of the leading coordinates come
first, and what the rest can still add is at most the product of the rests'
norms, so most pairs are given up early. Blocks are cut by the first coordinate,
and blocks too far apart in it are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.storage import cut_lineage

_SLACK = 1e-9
_PAIRS = 1 << 18
_TILE = "group_id int, low int, part int, next_part int"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is not null, not all zero, and has neither null nor non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; scaled by their largest component first, so squares stay in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes of greatest spread first, for each vector length; each task sends one matrix per length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes).tolist():
                rows = unit(matrix(batch["embedding"].filter(pa.array(sizes == size))))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        yield pa.record_batch({"size": pa.array(list(sums), pa.int32()), "moments": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        summed = sum(np.frombuffer(m.as_py(), "f8") for m in table["moments"])
        return pa.table({"size": table["size"][:1], "moments": pa.array([summed.tobytes()], pa.binary())})

    schema = "size int, moments binary"
    found = vectors.select("embedding").mapInArrow(moments, schema).groupBy("size").applyInArrow(total, schema).collect()
    return {r.size: np.linalg.eigh(np.frombuffer(r.moments, "f8").reshape(r.size, r.size))[1][:, ::-1] for r in found}


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two blocks of turned unit vectors whose product is at least `threshold`, or less by rounding errors.

    same: both blocks are one, and each pair is wanted once.
    """
    size = left.shape[1]
    steps = [0, *sorted({min(size, s) for s in (8, 24, size)})]
    rest = [[np.sqrt(np.clip((b[:, s:] ** 2).sum(1), 0, None)) for s in steps] for b in (left, right)]
    rows = max(1, _PAIRS // max(len(right), 1))
    for at in range(0, len(left), rows):
        part = slice(at, at + rows)
        product = left[part, : steps[1]] @ right[:, : steps[1]].T
        possible = product + rest[0][1][part, None] * rest[1][1] >= threshold - _SLACK
        if same:
            possible &= np.arange(len(right)) > np.arange(at, at + len(product))[:, None]
        i, j = np.nonzero(possible)
        so_far = product[i, j]
        i += at
        for k in range(1, len(steps) - 1):
            axes = slice(steps[k], steps[k + 1])
            so_far = so_far + np.einsum("ij,ij->i", left[i, axes], right[j, axes])
            open_ = so_far + rest[0][k + 1][i] * rest[1][k + 1][j] >= threshold - _SLACK
            i, j, so_far = i[open_], j[open_], so_far[open_]
        yield i, j


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked items; every item points to the smallest item of its group."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def embedding_groups(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 16_384) -> DataFrame:
    """Link vectors of one label whose cosine is at least `threshold`, and group what links connect.

    Takes (vec_id, embedding, label). Returns (vec_id, n_links, component_id,
    kept) for every row: its direct links, the smallest vec_id that it reaches,
    and whether that is itself. Rows with a null label, and vectors that are null,
    zero, or hold null or non-finite components, link with nothing, as do vectors
    of different lengths. Blocks larger than `tile_rows` are split, and a tile
    gives one row per linked vector, however many links there are.
    """
    rows = cut_lineage(usable(vectors.select(F.col("vec_id").cast("long"), "embedding", "label").where("label is not null")))
    axes = principal_axes(rows)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            low = np.zeros(len(sizes), np.int32)
            for size in np.unique(sizes).tolist():
                mine = sizes == size
                lead = unit(matrix(batch["embedding"].filter(pa.array(mine)))) @ axes[size][:, 0]
                low[mine] = np.floor(lead / reach)
            yield pa.record_batch({**{n: batch[n] for n in batch.schema.names}, "size": pa.array(sizes, pa.int32()), "band": low})

    kinds = dict(rows.dtypes)
    placed = rows.mapInArrow(place, f"vec_id long, embedding {kinds['embedding']}, label {kinds['label']}, size int, band int")
    group = ["label", "size"]
    bands = placed.groupBy(*group, "band").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    along = Window.partitionBy(*group).orderBy("band")
    near = lambda f, step: F.when(f("band").over(along) == F.col("band") + step, f("parts").over(along)).otherwise(0)
    bands = bands.select(*group, "band", "parts", near(F.lag, -1).alias("before"), near(F.lead, 1).alias("after"))

    # a tile is (lower band, part in it, part in the same band or, from 0 on with `across`, in the next one)
    tile = lambda low, across, a, b, side: F.struct(low.alias("low"), F.lit(across).alias("across"), a.alias("a"), b.alias("b"), F.lit(side).alias("side"))
    span = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    part, band = F.col("part"), F.col("band")
    inside = F.transform(span("parts"), lambda q: F.struct(band.alias("low"), F.lit(False).alias("across"), F.least(part, q).alias("a"), F.greatest(part, q).alias("b"), (part > q).cast("int").alias("side")))
    upward = F.transform(span("after"), lambda q: tile(band, True, part, q, 0))
    downward = F.transform(span("before"), lambda q: tile(band - 1, True, q, part, 1))
    dealt = (
        placed.join(bands, [*group, "band"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        .withColumn("tile", F.explode(F.concat(inside, upward, downward)))
        .select(*group, "tile.*", "vec_id", "embedding")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, units = table["vec_id"].to_numpy(), unit(matrix(table["embedding"]))
        turned = units @ axes[units.shape[1]]
        same = not table["across"][0].as_py() and table["a"][0].as_py() == table["b"][0].as_py()
        side = table["side"].to_numpy()
        left, right = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        roots, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i, j in similar_pairs(turned[left], turned[right], threshold, same):
            i, j = left[i], right[j]
            exact = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[exact], j[exact]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            roots = join_roots(roots, i, j)
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "root": ids[roots[linked]], "links": links[linked]})

    found = cut_lineage(dealt.groupBy(*group, "low", "across", "a", "b").applyInArrow(compare, "vec_id long, root long, links long"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(links, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
