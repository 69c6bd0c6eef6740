"""Remove passages that an earlier document already holds, by sorting suffixes.

Sorting every suffix would move each text many times over. It is enough to sort
those at anchors: in every window of `min_bytes` bytes the k-gram with the least
hash is its anchor, so equal windows have equal anchors, at the same place.
Consecutive windows with one anchor travel together as a section of text.

Sections are dealt to buckets by the range of the anchor's leading bytes, with
splitters taken from a sample. Each bucket sorts by leading bytes, then sorts
the windows of anchors that several documents share word by word, as multikey
quicksort does: only runs still equal go on to the next word. A bucket first
sorts what one task holds, so passages repeated within a task travel once.

An anchor that many documents hold in differing surroundings would fill one
bucket alone. Its windows are dealt by more of their text: by the anchor and the
bytes on its longer side, and where even those are common, by the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K = 12
_BLOCK = 1 << 20
_TEXT_PER_SORT = 8 << 20
_WINDOWS_PER_SORT = 1 << 20
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SECTION = [("at", "<i8"), ("doc", "<i8"), ("start", "<i8"), ("n", "<i4"), ("anchor", "<i4")]
_ROWS = "bucket int, doc_id long, payload binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as a number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class Sections:
    """Pieces of text in one buffer; piece i holds n[i] windows, from `start` on in document `doc`.

    at: place of its first window in the buffer; anchor: the anchor's distance from there.
    """

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        self.data, self.rows = data, rows

    @classmethod
    def join(cls, parts: list[Sections]) -> Sections:
        shift = np.cumsum([0] + [len(p.data) for p in parts])
        rows = np.concatenate([p.rows for p in parts])
        rows["at"] += np.repeat(shift[:-1], [len(p.rows) for p in parts])
        return cls(np.concatenate([p.data for p in parts]), rows)

    def pick(self, chosen: np.ndarray, min_bytes: int) -> Sections:
        """The chosen sections alone, with their text copied together."""
        rows = self.rows[chosen].copy()
        sizes = rows["n"].astype("i8") + min_bytes - 1
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(rows["at"] - (ends - sizes), sizes)
        rows["at"] = ends - sizes
        return Sections(self.data[take], rows)

    def pack(self) -> bytes:
        """Text and places, compressed."""
        r = self.rows
        numbers = np.diff(r["doc"], prepend=0), np.diff(r["start"], prepend=0), r["n"].astype("u1"), r["anchor"].astype("u1")
        columns = [self.data.tobytes(), *(x.tobytes() for x in numbers)]
        sizes = np.array([len(r), *map(len, columns)], "<i8")
        return sizes.tobytes() + b"".join(_squeeze(c) for c in columns)

    @classmethod
    def unpack(cls, packed: bytes, min_bytes: int) -> Sections:
        n, *sizes = np.frombuffer(packed, "<i8", 6).tolist()
        at, columns = 48, []
        for size in sizes:
            length = int.from_bytes(packed[at : at + 8], "little")
            columns.append(np.frombuffer(_zstd().decompress(packed[at + 8 : at + 8 + length], size, asbytes=True), "u1"))
            at += 8 + length
        rows = np.zeros(n, _SECTION)
        rows["doc"], rows["start"] = np.cumsum(columns[1].view("<i8")), np.cumsum(columns[2].view("<i8"))
        rows["n"], rows["anchor"] = columns[3], columns[4]
        ends = np.cumsum(rows["n"].astype("i8") + min_bytes - 1)
        rows["at"] = np.concatenate(([0], ends[:-1]))[:n]
        return cls(columns[0], rows)


def _zstd() -> pa.Codec:
    return pa.Codec("zstd", 3)


def _squeeze(column: bytes) -> bytes:
    packed = _zstd().compress(column, asbytes=True)
    return len(packed).to_bytes(8, "little") + packed


def sections(docs: list[tuple[int, bytes]], min_bytes: int) -> Sections:
    """All windows of the documents, grouped into sections by anchor."""
    data = np.frombuffer(b"".join(t for _, t in docs) + bytes(min_bytes + 8), "u1")
    sizes = np.array([len(t) for _, t in docs], "i8")
    first = np.cumsum(sizes) - sizes
    owner, total = np.repeat(np.arange(len(docs), dtype="i4"), sizes), int(sizes.sum())
    last = first + sizes - min_bytes
    span, found = min_bytes - _K + 1, [np.zeros((4, 0), "i8")]
    for low in range(0, total, _BLOCK):
        word = _words(data[low : low + _BLOCK + min_bytes + 8])
        rank = ((word[: 8 - _K] * _MIX[0]) ^ (word[_K - 8 :] * _MIX[1])) * _MIX[0]
        # the place breaks ties, so the first of equal k-grams wins
        rank = (rank >> np.uint64(21) << np.uint64(21)) | np.arange(len(rank), dtype="u8")
        width = 1
        while width < span:  # least rank of `width` places, for every place
            step = min(width, span - width)
            rank, width = np.minimum(rank[:-step], rank[step:]), width + step
        doc = owner[low : low + _BLOCK]
        anchor = (rank[: len(doc)] & np.uint64((1 << 21) - 1)).astype("i8")
        whole = np.arange(low, low + len(doc)) <= last[doc]
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1]))))
        n, kept = np.diff(np.append(new, len(doc))), whole[new]
        found.append(np.stack((new + low, n, anchor[new] - new, doc[new]))[:, kept])
    at, n, anchor, doc = np.concatenate(found, 1)
    rows = np.zeros(len(at), _SECTION)
    rows["at"], rows["n"], rows["anchor"] = at, n, anchor
    rows["doc"], rows["start"] = np.array([d for d, _ in docs], "i8")[doc], at - first[doc]
    return Sections(data, rows)


def _digest(word: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes (eight or more) from each place on."""
    digest = np.zeros(len(at), "u8")
    for shift in [*range(0, size - 8, 8), size - 8]:
        digest = (digest ^ word[at + shift]) * _MIX[0]
        digest ^= digest >> np.uint64(29)
    return digest


def _cut_windows(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Windows low to high of each section, as sections of their own."""
    rows = rows.copy()
    rows["at"] += low
    rows["start"] += low
    rows["anchor"] -= low
    rows["n"] = high - low
    return rows


def halves(found: Sections, rows: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sections split by the longer side of their windows, and a hash of what a half's windows share.

    First come the halves whose windows reach further right of the anchor, then
    the others, some without any window. Equal windows are in halves of equal hash.
    """
    word, half = _words(found.data), (min_bytes - _K) // 2
    split = np.clip(rows["anchor"] - (min_bytes - _K - half), 0, rows["n"])
    right, left = _cut_windows(rows, split, rows["n"]), _cut_windows(rows, np.zeros_like(split), split)
    anchor = rows["at"] + rows["anchor"]
    shared = _digest(word, np.where(right["n"] > 0, anchor, 0), _K + half), _digest(word, np.where(left["n"] > 0, anchor - half, 0), _K + half)
    return np.concatenate((right, left)), np.concatenate(shared)


@dataclass(frozen=True)
class Buckets:
    """splitters: bounds of the leading bytes; anchors, halves: leading bytes and hashes that fill a bucket alone."""

    splitters: np.ndarray
    anchors: np.ndarray
    halves: np.ndarray

    @classmethod
    def from_sample(cls, leads: np.ndarray, shared: np.ndarray, n_buckets: int) -> Buckets:
        """leads: leading bytes of sampled sections; shared: hashes of their halves that hold windows."""
        leads = np.sort(leads)
        at = np.linspace(0, len(leads) - 1, n_buckets + 1).astype(int)[1:-1]
        common = []
        for values in (leads, shared):
            value, n = np.unique(values, return_counts=True)
            common.append(value[n > max(1, len(leads) / n_buckets)])
        return cls(np.unique(leads[at]) if len(leads) else leads, *common)

    def deal(self, found: Sections, chosen: np.ndarray, min_bytes: int) -> tuple[Sections, np.ndarray]:
        """The chosen sections, those of common anchors in parts, and the bucket of each."""
        rows = found.rows[chosen]
        lead = leading_bytes(Sections(found.data, rows))
        common = np.isin(lead, self.anchors)
        parts, buckets = [rows[~common]], [np.searchsorted(self.splitters, lead[~common], "right")]
        if common.any():
            n_buckets = np.uint64(len(self.splitters) + 1)
            half, shared = halves(found, rows[common], min_bytes)
            single = np.isin(shared, self.halves)
            whole = ~single & (half["n"] > 0)
            n = half["n"][single].astype("i8")
            low = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            windows = _cut_windows(np.repeat(half[single], n), low, low + 1)
            parts += [half[whole], windows]
            buckets += [(h % n_buckets).astype("i8") for h in (shared[whole], _digest(_words(found.data), windows["at"], min_bytes))]
        return Sections(found.data, np.concatenate(parts)), np.concatenate(buckets)


def leading_bytes(found: Sections) -> np.ndarray:
    """The anchor's first eight bytes, ordered as text."""
    return _words(found.data)[found.rows["at"] + found.rows["anchor"]].byteswap()


def _shared(order: np.ndarray, new: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the runs that hold several documents; new marks where a run starts."""
    cuts = np.flatnonzero(new)
    if not len(cuts):
        return order, new
    docs = doc[order]
    several = np.minimum.reduceat(docs, cuts) != np.maximum.reduceat(docs, cuts)
    keep = np.repeat(several, np.diff(np.append(cuts, len(order))))
    return order[keep], new[keep]


def _once_per_content(word: np.ndarray, rows: np.ndarray, chosen: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sections into those to compare and those that a smaller document holds whole."""
    last = rows["n"][chosen] + min_bytes - 9
    words = [word[rows["at"][chosen] + np.minimum(shift, last)] for shift in range(0, 2 * min_bytes - _K, 8)]
    words.append((rows["n"][chosen].astype("u8") << np.uint64(32)) | rows["anchor"][chosen].astype("u8"))
    digest = words[-1]
    for w in words[:-1]:
        digest = (digest ^ w) * _MIX[0]
        digest ^= digest >> np.uint64(29)
    order = np.argsort(digest)
    new = np.concatenate(([True], digest[order][1:] != digest[order][:-1]))
    cuts = np.flatnonzero(new)
    sizes = np.diff(np.append(cuts, len(order)))
    head = np.repeat(order[cuts], sizes)
    same = np.ones(len(order), bool)  # equal digests are checked word by word
    for w in words:
        same &= w[order] == w[head]
    doc = rows["doc"][chosen][order]
    owner = np.minimum.reduceat(np.where(same, doc, np.iinfo("i8").max), cuts)
    held = np.zeros(len(order), bool)
    held[order] = same & (doc > np.repeat(owner, sizes))
    return chosen[~held], chosen[held]


def _may_match(word: np.ndarray, rows: np.ndarray, chosen: np.ndarray, min_bytes: int) -> np.ndarray:
    """Sections of which some window may occur in another document.

    A window holds its anchor and at least half of the other bytes on one side,
    so two documents that share it agree on that half.
    """
    half = (min_bytes - _K) // 2
    at, doc = rows["at"][chosen] + rows["anchor"][chosen], rows["doc"][chosen]
    rightward = rows["anchor"][chosen] + _K + half <= rows["n"][chosen] + min_bytes - 1
    leftward = rows["anchor"][chosen] >= half
    possible = np.zeros(len(chosen), bool)
    for there, low in ((rightward, 0), (leftward, -half)):
        mine = np.flatnonzero(there)
        if not len(mine):
            continue
        digest = _digest(word, at[mine] + low, _K + half)
        order = np.argsort(digest)
        order, _ = _shared(order, np.concatenate(([True], digest[order][1:] != digest[order][:-1])), doc[mine])
        possible[mine[order]] = True
    return chosen[possible]


def repeated_windows(found: Sections, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start in a document with a smaller id: (section number, window in it)."""
    word, rows = _words(found.data), found.rows
    if not len(rows):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    lead = [word[rows["at"] + rows["anchor"] + shift] for shift in (0, _K - 8)]
    order = np.lexsort(lead[::-1])
    new = np.concatenate(([True], (lead[0][order][1:] != lead[0][order][:-1]) | (lead[1][order][1:] != lead[1][order][:-1])))
    run = np.zeros(len(rows), "i8")
    run[order] = np.cumsum(new)
    order, _ = _shared(order, new, rows["doc"])
    if not len(order):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    open_, held = _once_per_content(word, rows, order, min_bytes)
    open_ = _may_match(word, rows, open_, min_bytes)
    open_ = open_[np.argsort(run[open_], kind="stable")]
    n = rows["n"][held].astype("i8")
    out = [(np.repeat(held, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))]
    windows, low = np.cumsum(rows["n"][open_]), 0
    starts = np.flatnonzero(np.diff(run[open_], prepend=-1))
    while low < len(open_):  # whole runs, so many windows at a time; longer runs by the anchor's distance
        limit = (windows[low - 1] if low else 0) + _WINDOWS_PER_SORT
        cut = int(np.append(starts, len(open_))[np.searchsorted(starts, np.searchsorted(windows, limit, "right"), "right") - 1])
        if windows[-1] <= limit:
            cut = len(open_)
        elif cut <= low:
            cut = int(np.append(starts, len(open_))[np.searchsorted(starts, low, "right")])
        part = open_[low:cut]
        if windows[cut - 1] <= limit:
            out.append(_compare(word, rows, part, run[part], min_bytes))
        else:
            for distance in range(min_bytes - _K + 1):
                window = rows["anchor"][part] - distance
                there = (window >= 0) & (window < rows["n"][part])
                single = _cut_windows(rows[part[there]], window[there], window[there] + 1)
                again, _ = _compare(word, single, np.arange(len(single)), run[part[there]], min_bytes)
                out.append((part[there][again], window[there][again].astype("i8")))
        low = cut
    return tuple(np.concatenate(c) for c in zip(*out))


def _compare(word: np.ndarray, rows: np.ndarray, chosen: np.ndarray, run: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of some sections word by word; runs of equal windows belong to their smallest document."""
    if not len(chosen):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    n = rows["n"][chosen].astype("i8")
    section = np.repeat(chosen, n)
    window = np.arange(len(section)) - np.repeat(np.cumsum(n) - n, n)
    place, doc = rows["at"][section] + window, rows["doc"][section]
    # equal windows share the anchor and its distance
    kind = np.repeat(run, n) * min_bytes + rows["anchor"][section] - window
    order = np.argsort(kind, kind="stable")
    new = np.concatenate(([True], kind[order][1:] != kind[order][:-1]))
    order, new = _shared(order, new, doc)
    for shift in [*range(0, min_bytes - 8, 8), min_bytes - 8]:
        if not len(order):
            break
        key, level = word[place[order] + shift], np.cumsum(new)
        by = np.lexsort((key, level))
        order, key, level = order[by], key[by], level[by]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (level[1:] != level[:-1])))
        order, new = _shared(order, new, doc)
    if not len(order):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    cuts = np.flatnonzero(new)
    owner = np.repeat(np.minimum.reduceat(doc[order], cuts), np.diff(np.append(cuts, len(order))))
    again = order[doc[order] > owner]
    return section[again], window[again]


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _span_rows(found: Sections, section: np.ndarray, window: np.ndarray, min_bytes: int) -> Iterator[tuple[int, bytes]]:
    """(doc_id, spans) of repeated windows; spans are pairs of 64-bit numbers."""
    doc, start = found.rows["doc"][section], found.rows["start"][section] + window
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + min_bytes))) if len(doc) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    spans = np.stack((start[first], start[np.append(first[1:], len(start)) - 1] + min_bytes), 1) if len(doc) else np.zeros((0, 2), "i8")
    owner = doc[first]
    cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else first
    for low, high in zip(cuts.tolist(), np.append(cuts[1:], len(owner)).tolist()):
        yield int(owner[low]), spans[low:high].tobytes()


def _rows(buckets: list[int], docs: list[int | None], payloads: list[bytes]) -> dict:
    return {"bucket": pa.array(buckets, pa.int32()), "doc_id": pa.array(docs, pa.int64()), "payload": pa.array(payloads, pa.binary())}


def repeated_spans(docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 4 << 20, splitter_docs: int = 2000) -> DataFrame:
    """Spans of every text that repeat an earlier document.

    Takes (doc_id, text). Returns (doc_id, spans) rows, a document having any
    number of rows; spans are pairs of 64-bit byte positions. A byte is in a span
    if a string of `min_bytes` (24 to 255) UTF-8 bytes around it also starts in a
    document with a smaller id. About `splitter_docs` documents set the bounds of
    the buckets, which affects their sizes only. A bucket stands for `bucket_bytes`
    of text; its sections overlap, so it holds about four times as much.
    """
    spark = docs.sparkSession
    texts = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    n_docs, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(n_bytes or 0) // bucket_bytes))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = sections([(doc, text.encode("utf-8", "replace"))], min_bytes)
                values = leading_bytes(found)
                chosen = np.argsort(values)[:: max(1, len(values) // 64)]
                half, shared = halves(found, found.rows[chosen], min_bytes)
                shared = shared[half["n"] > 0]
                values = np.concatenate((values[chosen], shared)).view("i8")
                yield pa.record_batch({"value": values, "is_lead": pa.array(np.arange(len(values)) < len(chosen))})

    share = round(1_000_000 * min(1.0, splitter_docs / max(n_docs, 1)))
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("splitters")), F.lit(1_000_000)) < share)
    sampled = sample.mapInArrow(lead, "value long, is_lead boolean").collect()
    leads, shared = (np.array([r.value for r in sampled if r.is_lead == kind], "i8").view("u8") for kind in (True, False))
    buckets = Buckets.from_sample(leads, shared, n_buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sort_held() -> pa.RecordBatch:
            found = sections(held, min_bytes)
            section, window = repeated_windows(found, min_bytes)
            spans = list(_span_rows(found, section, window, min_bytes))
            # a section travels unless all of its windows belong to smaller documents here
            open_ = np.flatnonzero(np.bincount(section, minlength=len(found.rows)) < found.rows["n"])
            dealt, bucket = buckets.deal(found, open_, min_bytes)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(len(buckets.splitters) + 2))
            full = [b for b in range(len(buckets.splitters) + 1) if cuts[b] < cuts[b + 1]]
            packed = [dealt.pick(order[cuts[b] : cuts[b + 1]], min_bytes).pack() for b in full]
            return pa.record_batch(_rows([*full, *(d % n_buckets for d, _ in spans)], [*[None] * len(full), *(d for d, _ in spans)], [*packed, *(s for _, s in spans)]))

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc, text.as_py().encode("utf-8", "replace")))
                size += len(held[-1][1])
                if size >= _TEXT_PER_SORT:
                    yield sort_held()
                    held, size = [], 0
        if held:
            yield sort_held()

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_valid(table["doc_id"])).select(["doc_id", "payload"]).rename_columns(["doc_id", "spans"])
        packed = table.filter(pc.is_null(table["doc_id"]))["payload"]
        parts = [Sections.unpack(p.as_py(), min_bytes) for p in packed]
        if not parts:
            return known
        found = Sections.join([*parts, Sections(np.zeros(8, "u1"), np.zeros(0, _SECTION))])
        del parts  # the joined copy is enough
        rows = list(_span_rows(found, *repeated_windows(found, min_bytes), min_bytes))
        new = pa.table({"doc_id": pa.array([d for d, _ in rows], pa.int64()), "spans": pa.array([s for _, s in rows], pa.binary())})
        return pa.concat_tables([known, new]).combine_chunks()

    return texts.mapInArrow(deal, _ROWS).groupBy("bucket").applyInArrow(compare, "doc_id long, spans binary")


def remove_repeats(docs: DataFrame, min_bytes: int = 50, carry: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """Cut from every text what an earlier document holds; see `repeated_spans`.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept binary), kept being the
    remaining bytes joined, and the columns named in `carry`. A null text counts
    as empty. A cut can split a character in two, as matches are made of bytes;
    with `whole_characters` what is left of it goes too.
    """
    spans = repeated_spans(docs, min_bytes).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode("utf-8", "replace") for t in batch["text"]]
            packed = pa.array([_zstd().compress(t, asbytes=True) for t in texts], pa.binary())
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": sizes, "packed": packed, "carried": batch["carried"]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, size, found in zip(batch["packed"], batch["n_bytes"].to_pylist(), batch["spans"]):
                data = _zstd().decompress(packed.as_py(), size, asbytes=True) if size else b""
                pairs = np.frombuffer(b"".join(found.as_py() or ()), "<i8").reshape(-1, 2)
                start, end = merge_spans(pairs[:, 0], pairs[:, 1])
                pieces = [data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)])]
                if whole_characters and len(start):
                    pieces = [p.decode("utf-8", "ignore").encode("utf-8") for p in pieces]
                kept = b"".join(pieces)
                rows.append((len(data), len(data) - len(kept), len(start), kept))
            names = ("n_bytes", "n_removed", "n_spans", "kept")
            columns = [pa.array(c, pa.binary() if name == "kept" else pa.int64()) for c, name in zip(zip(*rows) if rows else [()] * 4, names)]
            yield pa.record_batch([batch["doc_id"], *columns, batch["carried"]], names=["doc_id", *names, "carried"])

    # texts travel compressed to meet their spans
    carried = F.struct(*(carry or [F.lit(0).alias("none")])).alias("carried")
    texts = docs.select(F.col("doc_id").cast("long"), "text", carried)
    kind = texts.schema["carried"].dataType.simpleString()
    texts = texts.mapInArrow(squeeze, f"doc_id long, n_bytes long, packed binary, carried {kind}")
    kept = texts.join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, carried {kind}"
    )
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", *(f"carried.{c}" for c in carry or []))
