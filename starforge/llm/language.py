"""Language identification with Bloom filters that answer for all languages at once.

Every language owns one bit of each filter slot. Looking up the slots of an
n-gram and combining them with AND gives a bitmask of all languages that
contain it. A text's language is the one whose bit is set for the most
n-grams, after the hits expected from filter collisions are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_SLOT_BITS = 20
_HASHES = (np.uint32(2654435761), np.uint32(2246822519))
#: ASCII characters that are not letters separate words.
_SEPARATE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_PIECE = 1 << 20
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """languages: in bit order; slots: one byte per slot for every eight languages."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    def counts(self, text: str) -> tuple[int, np.ndarray]:
        """Number of n-grams, and of those in each language, corrected for collisions."""
        total, found = 0, np.zeros(8 * len(self.slots), np.int64)
        for grams in ngrams(text):
            total += len(grams)
            at = [(grams * h) >> np.uint32(32 - _SLOT_BITS) for h in _HASHES]
            for k, lane in enumerate(self.slots):
                hits = np.bincount(lane[at[0]] & lane[at[1]], minlength=256)
                found[8 * k : 8 * k + 8] += hits @ _BITS
        n = len(self.languages)
        return total, np.clip((found[:n] - total * self.false_hits) / (1 - self.false_hits), 0, None)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """All windows of four UTF-8 bytes of the lower-cased words, piece by piece."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(_SEPARATE) + b"  "
    for start in range(0, len(data) - 3, _PIECE):
        piece = data[start : start + _PIECE + 3]
        yield np.ndarray((len(piece) - 3,), "<u4", piece, strides=(1,))


def fit_language_filters(
    docs: DataFrame, fit_docs: int = 20_000, min_count: int = 3, typical: float = 0.2, max_ngrams: int = 500_000
) -> LanguageFilters:
    """Learn the filters from (doc_id, text, lang) rows whose text and lang are not null.

    About `fit_docs` rows of each language, chosen by a hash of their id, are
    used, so a rare language is learned as well in a large table as in a small
    one. An n-gram belongs to each language in which it is at least `typical`
    times as frequent as in the language where it is most frequent; rarer than
    `min_count` it belongs to none. Each language keeps its most frequent
    `max_ngrams`. Only the finished filters reach the driver.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.col("docs")) < fit_docs
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for grams in ngrams(" ".join(texts)):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(gram)), "gram": gram.astype("i8"), "n": n})

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    typical_counts = (
        counts.join(F.broadcast(totals), "lang")
        .withColumn("rate", rate)
        .withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
        .where((F.col("n") >= min_count) & (F.col("rate") >= typical * F.col("most")))
        .select("lang", "gram", "n")
    )

    def fill(table: pa.Table) -> pa.Table:
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
        grams = gram[np.lexsort((gram, -n))[:max_ngrams]].astype("u4")
        lane = np.zeros(1 << _SLOT_BITS, bool)
        for h in _HASHES:
            lane[(grams * h) >> np.uint32(32 - _SLOT_BITS)] = True
        return pa.table({"lang": table["lang"][:1], "lane": pa.array([np.packbits(lane).tobytes()], pa.binary())})

    lanes = {r.lang: r.lane for r in typical_counts.groupBy("lang").applyInArrow(fill, "lang string, lane binary").collect()}
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    slots = np.zeros((max(1, -(-len(languages) // 8)), 1 << _SLOT_BITS), np.uint8)
    filled = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        if lang in lanes:
            lane = np.unpackbits(np.frombuffer(lanes[lang], np.uint8))
            slots[k // 8] |= lane << np.uint8(k % 8)
            filled[k] = lane.mean()
    return LanguageFilters(languages, slots, filled ** len(_HASHES))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of every whole text.

    Returns (doc_id, lang_pred, score, coverage). `score` is the winner's share
    of all languages' corrected counts and `coverage` the share of the text's
    n-grams that the winner contains, both 0 to 1. A null text, a text without
    any letter, and every text when nothing was learned give `und` with zeros.
    Ties go to the language with more training text.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, coverage = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                if text is None or not filters.languages or not any(map(str.isalpha, text)):
                    lang.append(UNDETERMINED), score.append(0.0), coverage.append(0.0)
                    continue
                n, found = filters.counts(text)
                best = int(found.argmax())
                lang.append(filters.languages[best])
                score.append(min(1.0, float(found[best] / max(found.sum(), 1e-9))))
                coverage.append(min(1.0, float(found[best] / n)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64()), "coverage": pa.array(coverage, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, coverage double"
    )
