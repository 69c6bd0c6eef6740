"""Tokenise documents and pack them into sequences of bounded length.

Packing is hierarchical: groups of pieces are packed best fit on their own,
nearly full sequences are final, and the underfull ones become the items of the
next round, in fewer groups, until one group is left.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.bytelevel import to_byte_letters
from starforge.storage import cut_lineage

_MEMO = 1_000_000
_KEPT = 200_000
#: Words that only need lower-casing: ASCII and Latin-1 letters, with at most one mark after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]?)")


class WordIds(dict):
    """Token ids (32 bits each) of white-space separated words, remembered up to a bound."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {mark: [t.id for t in self.tokenizer.model.tokenize(mark)] for mark in ".,!?;:"}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if plain := _PLAIN.fullmatch(text):
            letters, mark = plain.groups()
            merge = self.tokenizer.model.tokenize
            ids = [t.id for t in merge(letters.lower() if text.isascii() else to_byte_letters(letters.lower()))]
            if mark:
                ids += self.marks[mark]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= _MEMO:
            self.trim()
        self[word] = found = array("I", ids).tobytes()
        return found

    def trim(self) -> None:
        """Forget all but the words met first, which are the frequent ones."""
        kept = dict(islice(self.items(), _KEPT))
        self.clear()
        self.update(kept)


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def word_tokenizer_path(folder: str | None = None) -> str:
    """The lower-casing word BPE vocabulary in `folder`, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every whole document, cut only where it exceeds `capacity`.

    Takes (doc_id, text) and the path of a tokenizer that drops white space and
    joins no words across it. Returns (doc_id, piece, start, length, ids), ids
    being 32-bit little-endian. Each document ends with `end_id`; null and empty
    texts hold nothing else.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = b"".join(map(words.__getitem__, (text.as_py() or "").encode("utf-8").split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                if len(rows) >= 2048:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
        words.trim()  # the worker process outlives the task

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, where it leaves the least room; returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need = lengths[item]
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left := room - need:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_items: int = 4096, nearly_full: float = 0.995) -> DataFrame:
    """Place (doc_id, piece, length) rows into sequences of at most `capacity` tokens.

    Returns all columns of the pieces with sequence_id and offset; offsets are
    gapless from 0. Lengths must be 1 to `capacity`. The same rows give the same packing. Groups
    hold about `group_items` items; rounds end when one group has been packed or
    a round no longer lowers the number of underfull sequences.
    """

    def pack(table: pa.Table) -> pa.Table:
        level, group = table["level"][0].as_py(), table["bucket"][0].as_py()
        items = sorted(table["members"].to_pylist(), key=lambda m: (m[0]["doc_id"], m[0]["piece"]))
        used = [m[-1]["offset"] + m[-1]["length"] for m in items]
        rows = []
        for n, chosen in enumerate(best_fit(used, capacity)):
            members, at = [], 0
            for k in chosen:
                members += [m | {"offset": m["offset"] + at} for m in items[k]]
                at += used[k]
            rows.append((level << 56 | group << 24 | n, at, at >= nearly_full * capacity, members))
        member = pa.struct([pa.field(f.name, f.type) for f in table["members"].type.value_type])
        kinds = {"sequence_id": pa.int64(), "used": pa.int32(), "full": pa.bool_(), "members": pa.list_(member)}
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    waiting = pieces.select(F.array(F.struct(*pieces.columns, F.lit(0).cast("long").alias("offset"))).alias("members"))
    sequence = f"sequence_id long, used int, full boolean, members {dict(waiting.dtypes)['members']}"
    left, final, level = waiting.count(), [], 0
    while left:
        groups = -(-left // group_items)
        level += 1
        first = F.col("members")[0]
        bucket = F.pmod(F.xxhash64(first["doc_id"], first["piece"], F.lit(level)), F.lit(groups))
        dealt = waiting.withColumns({"level": F.lit(level), "bucket": bucket})
        packed = cut_lineage(dealt.groupBy("bucket").applyInArrow(pack, sequence))
        underfull = packed.where("not full").count()
        if groups == 1 or underfull > 0.9 * left:
            final.append(packed)
            break
        final.append(packed.where("full"))
        waiting, left = packed.where("not full").select("members"), underfull
    if not final:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sequences = final[0]
    for more in final[1:]:
        sequences = sequences.union(more)
    placed = sequences.select("sequence_id", F.explode("members").alias("m"))
    return placed.select(*(f"m.{c}" for c in pieces.columns), "sequence_id", "m.offset")
