"""SimHash near-duplicates, found by fuzzy hashing with the binary Golay code.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most four bits, some two segments differ in at most two bits each. Every
segment gets the indices of all Golay codewords that it, or a word one bit
away, decodes to: two segments at most two bits apart share such an index.
Pairs of segment indices are therefore join keys that miss no link, and each
candidate pair is verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.storage import cut_lineage

#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
#: Lowest bit and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4
_SHORT_RUN = 24


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles; 0 without any word.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], seed) for a, b in zip(starts[: len(words) - k].tolist(), ends[k:].tolist())), "<u8", len(words) - k
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 high bits, and the error pattern of each remainder."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GENERATOR << (bit - 11)
        return word

    high = np.array([remainder(m << 11) for m in range(4096)], np.uint32)
    errors = np.zeros(2048, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return high, errors


_HIGH, _ERRORS = _golay_tables()


def codeword_indices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices near each word of `width` bits, and a mask of the distinct ones."""
    near = words[:, None] ^ np.array([0, *(1 << b for b in range(width))], np.uint32)
    index = np.sort((near ^ _ERRORS[_HIGH[near >> 11] ^ (near & 2047)]) >> 11, axis=1)
    first = np.ones(index.shape, bool)
    first[:, 1:] = index[:, 1:] != index[:, :-1]
    return index, first


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row number, key) pairs of the fingerprints."""
    near = []
    for low, width in _SEGMENTS:
        index, first = codeword_indices((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32), width)
        order = np.argsort(~first, axis=1, kind="stable")[:, : first.sum(1).max(initial=1)]
        near.append((np.take_along_axis(index, order, 1).astype(np.int64), np.take_along_axis(first, order, 1)))
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        key = pair << 24 | near[a][0][:, :, None] << 12 | near[b][0][:, None, :]
        row, i, j = np.nonzero(near[a][1][:, :, None] & near[b][1][:, None, :])
        rows.append(row), keys.append(key[row, i, j])
    return np.concatenate(rows), np.concatenate(keys)


def links_in_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a run of equal keys that are within `distance`.

    Short runs are compared pair by pair. Long runs are searched breadth first,
    each fingerprint leaving the search once it is reached, so a run of many
    near copies gives one link per fingerprint and not one per pair.
    """
    a, b = [], []
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(cuts)
    size_at = np.repeat(sizes, sizes)
    at = np.flatnonzero(size_at <= _SHORT_RUN)
    for shift in range(1, min(_SHORT_RUN, int(sizes.max(initial=1)))):
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
        a.append(prints[near]), b.append(prints[near + shift])
    for k in np.flatnonzero(sizes > _SHORT_RUN):
        left = prints[cuts[k] : cuts[k + 1]]
        while len(left):
            frontier, left = [left[0]], left[1:]
            while frontier and len(left):
                one = frontier.pop()
                near = np.bitwise_count(left ^ one) <= distance
                if near.any():
                    reached, left = left[near], left[~near]
                    a.append(np.full(len(reached), one)), b.append(reached)
                    frontier.extend(reached)
    return np.concatenate([*a, np.zeros(0, np.uint64)]), np.concatenate([*b, np.zeros(0, np.uint64)])


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes (doc_id, text); returns (doc_id, fingerprint long, component_id), the
    smallest doc_id of the group. Null and empty texts have fingerprint zero
    and link like any other. `max_distance` may be 0 to 4. Only distinct
    fingerprints are compared, so exact copies cost one row per task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = np.array([fingerprint(x.as_py(), shingle_words, seed) for x in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": got.view(np.int64)})

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_prints = batch["fingerprint"].to_numpy()
            for at in range(0, len(all_prints), 4096):
                part = all_prints[at : at + 4096]
                rows, keys = join_keys(part.view(np.uint64))
                yield pa.record_batch({"key": keys.astype(np.int32), "fingerprint": part[rows]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.zeros(0, np.int32), np.zeros(0, np.int64)

        def linked(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_runs(keys, found.view(np.uint64), max_distance)
            pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0).view(np.int64)
            return pa.record_batch({"a": np.ascontiguousarray(pairs[:, 0]), "b": np.ascontiguousarray(pairs[:, 1])})

        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy()))
            found = np.concatenate((found, batch["fingerprint"].to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last run may go on
            if whole >= 1 << 17:
                yield linked(keys[:whole], found[:whole])
                keys, found = keys[whole:], found[whole:]
        if len(keys):
            yield linked(keys, found)

    printed = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint long"))
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = (
        distinct.select("fingerprint")
        .mapInArrow(keyed, "key int, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
    )
    roots = connected_components(links).withColumnsRenamed({"node": "fingerprint"})
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(firsts, "root").select("fingerprint", "component_id")
    return printed.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
