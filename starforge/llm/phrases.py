"""Mine phrases whose words belong together, by sampling and an exact full pass.

A sample proposes phrases that may be frequent. One pass over all texts then
counts the proposals and their border: phrases that were not proposed, though
their parts (without the first, and without the last word) were. If a phrase of
the border proves frequent, others around it may have been missed, and a further
pass counts these. When no border phrase is frequent, every frequent phrase has
been counted exactly, whatever the sample held.

Proposals are kept as marks in a bitmap of fixed size, which is all that the
driver and the tasks hold. The first border is large and nearly all of it rare,
so its phrases travel as hashes; those that may be frequent are counted by name in
the next pass. Phrases that share a mark or a hash only cause more to be counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.storage import write_and_read

#: The bitmap of proposals has 2 to this power bits (8 MB).
_BITMAP_POWER = 26
#: Text that a task counts at a time, in bytes.
_CHUNK_BYTES = 2_000_000
#: Hashes whose counts a task adds up before it hands them on.
_HELD_HASHES = 500_000
#: Bits of a border phrase's hash that travel; they include those of its mark.
_BORDER_BITS = np.uint64(0xFFFFFFFFFF000000)
#: Copies of a word's count, which spread the phrases that start or end with it.
_SPREAD = 16

_COUNTED = "lang string, phrase string, hash long, count long"
_COUNTED_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("count", pa.int64())])

# ASCII letters in lower case, marks that end a piece as full stops, tabs as spaces.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(46 if b in _PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mine_collocations(
    docs: DataFrame, min_count: int = 30, top: int = 2000, max_words: int = 4, absorbed_percent: int = 80, sample_share: float = 0.1
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language.

    A phrase has 2 to `max_words` words of one piece of text and `a` >= `min_count`
    occurrences. Cut in two parts that occur l and r times, it scores
    floor(2000000 * a / (l + r)) at the cut where this is least, the first of
    equals. A phrase is left out if a longer one that holds it occurs at least
    `absorbed_percent` % as often. `n` counts all words of the language.

    Takes text and lang. Null text reads as empty, null lang as `und`. Repeated
    rows count again. Tables without frequent phrases give no rows. The sample
    decides how many passes are needed, never the result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = count_frequent_phrases(texts, min_count, max_words, sample_share)
    sizes = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    frequent = frequent.where("words > 0").select("lang", "phrase", "words", "count")
    kept = _drop_absorbed(frequent.where("words > 1"), absorbed_percent)
    scored = _score_weakest_cut(kept, frequent)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def count_frequent_phrases(texts: DataFrame, min_count: int, max_words: int, sample_share: float) -> DataFrame:
    """(lang, phrase, words, count): all phrases that occur at least `min_count` times, exactly counted.

    A row with 0 words holds the number of words of each language.
    """
    sample = texts.sample(sample_share, seed=0).mapInArrow(_sample_counter(max_words), "hash long, count long")
    likely = max(2, round(min_count * sample_share))
    before, proposed = None, _mark(sample.groupBy("hash").agg(F.sum("count").alias("n")).where(F.col("n") >= likely))
    found = None
    while True:
        passed = texts.mapInArrow(_phrase_counter(texts.sparkSession, max_words, before, proposed), _COUNTED)
        counted = passed.groupBy("lang", "phrase", "hash").agg(F.sum("count").alias("count"))
        words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
        counted = counted.where((F.col("count") >= min_count) | (F.col("phrase") == "")).withColumn("words", words)
        counted = write_and_read(counted, "phrases")
        found = counted if found is None else found.union(counted)
        beyond = _mark(counted.where(F.col("phrase").isNull() | F.col("words").between(1, max_words - 1))) & ~proposed
        if not beyond.any():
            return found.where("phrase is not null").select("lang", "phrase", "words", "count").distinct()
        before, proposed = proposed, proposed | beyond


def _mark(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the marks of the phrases' hashes; Spark combines the marks of each 64 bits."""
    slot = F.shiftrightunsigned("hash", 64 - _BITMAP_POWER)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _BITMAP_POWER}) & 63 as int))")
    marks = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_BITMAP_POWER - 6), "i8")
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - _BITMAP_POWER)
    return (bitmap.view("u8")[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of a language, joined up to the size of a chunk; long texts are cut between pieces."""
    held, size = defaultdict(list), 0

    def joined() -> Iterator[tuple[str, bytes]]:
        for lang, texts in held.items():
            data, start = b".".join(texts), 0
            while start < len(data):
                end = data.find(b".", start + _CHUNK_BYTES)
                end = len(data) if end < 0 else end
                yield lang, data[start:end]
                start = end

    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text.translate(_LETTERS)
            held[lang].append(text)
            size += len(text)
            if size >= _CHUNK_BYTES:
                yield from joined()
                held, size = defaultdict(list), 0
    yield from joined()


class _Words:
    """The words of a chunk, numbered, with full stops between pieces."""

    def __init__(self, lang: str, data: bytes):
        encoded = pa.array([b".", *data.replace(b".", b" . ").split()], pa.binary()).dictionary_encode()
        self.names, self.ids = encoded.dictionary, encoded.indices.to_numpy()[1:].astype("i8")  # number 0 is the full stop
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.array([xxhash.xxh64_intdigest(name, seed) for name in self.names.to_pylist()], "u8")

    def phrases(self, max_words: int, may_extend: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the words (one row for each phrase), hashes, counts, and the numbers of the two parts one word shorter.

        `may_extend` tells by their hashes which phrases may be parts of longer ones.
        """
        at = np.flatnonzero(self.ids)
        numbers, phrase, counts = np.unique(self.ids[at], return_inverse=True, return_counts=True)
        words, hashes = numbers[:, None], self.hashes[numbers]
        yield words, hashes, counts, np.empty((0, 2), "i8")
        for length in range(2, max_words + 1):
            extends = may_extend(hashes)[phrase]
            both = np.flatnonzero(extends[:-1] & extends[1:] & (np.diff(at) == 1))
            last = self.ids[at[both] + length - 1]
            _, first, inverse, counts = np.unique(phrase[both] * len(self.names) + last, return_index=True, return_inverse=True, return_counts=True)
            parts = np.stack([phrase[both[first]], phrase[both[first] + 1]], axis=1)
            words = np.concatenate([words[parts[:, 0]], last[first, None]], axis=1)
            longer = hashes[parts[:, 0]]
            hashes = (longer ^ longer >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[last[first]]
            at, phrase = at[both], inverse
            yield words, hashes, counts, parts


class _HashCounts:
    """Counts of hashes, added up over the chunks of a task."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((hashes, counts))

    def take(self, at_least: int = 1) -> tuple[np.ndarray, np.ndarray] | None:
        """Hand on all counts once there are `at_least` many; less if equal hashes took up half of the room."""
        if sum(len(hashes) for hashes, _ in self.held) < at_least:
            return None
        hashes, counts = (np.concatenate(part) for part in zip(*self.held))
        order = np.argsort(hashes)
        first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        hashes, counts = hashes[order[first]], np.add.reduceat(counts[order], first)
        if 2 * len(hashes) < at_least:
            self.held = [(hashes, counts)]
            return None
        self.held = []
        return hashes.view("i8"), counts


def _sample_counter(max_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count all phrases by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _HashCounts()
        for lang, data in _chunks(batches):
            for _, hashes, counts, _ in _Words(lang, data).phrases(max_words, lambda h: np.ones(len(h), bool)):
                found.add(hashes & _BORDER_BITS, counts)
            if full := found.take(_HELD_HASHES):
                yield pa.RecordBatch.from_arrays([*map(pa.array, full)], names=["hash", "count"])
        if rest := found.take():
            yield pa.RecordBatch.from_arrays([*map(pa.array, rest)], names=["hash", "count"])

    return count


def _phrase_counter(
    spark: SparkSession, max_words: int, before: np.ndarray | None, proposed: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases whose parts are proposed.

    The first pass counts proposed phrases by name and the border by hash. Later
    ones count by name what is new since the pass `before`: the phrases whose
    parts were not all proposed then, and those that have been proposed since.
    """
    bitmaps = spark.sparkContext.broadcast((before, proposed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, proposed = bitmaps.value
        border = _HashCounts()
        for lang, data in _chunks(batches):
            words = _Words(lang, data)
            known = None  # which of the phrases one word shorter were proposed before, with all their parts
            for numbers, hashes, counts, parts in words.phrases(max_words, lambda h: _marked(proposed, h)):
                named = _marked(proposed, hashes)
                if before is None:
                    border.add(hashes[~named] & _BORDER_BITS, counts[~named])
                else:
                    counted = known[parts].all(axis=1) if known is not None else np.ones(len(hashes), bool)
                    known = counted & _marked(before, hashes)
                    named = ~counted | named & ~known
                columns = [words.names.take(pa.array(column)) for column in numbers[named].T]
                phrases = columns[0] if len(columns) == 1 else pc.binary_join_element_wise(*columns, b" ")
                yield _counted(lang, phrases.cast(pa.string()), hashes[named].view("i8"), counts[named])
                if before is None and len(columns) == 1:
                    yield _counted(lang, pa.array([""]), np.zeros(1, "i8"), counts.sum(keepdims=True))
            if full := border.take(_HELD_HASHES):
                yield _counted(None, pa.nulls(len(full[0]), pa.string()), *full)
        if rest := border.take():
            yield _counted(None, pa.nulls(len(rest[0]), pa.string()), *rest)

    return count


def _counted(lang: str | None, phrases: pa.Array, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases, pa.array(hashes), pa.array(counts)], schema=_COUNTED_ARROW)


def _drop_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that nearly always occur inside one longer phrase."""
    longer = phrases.where("words > 2").select("lang", "count", "words", F.split("phrase", " ").alias("w"))
    longer = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inner = longer.groupBy("lang", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("count").alias("longest"))
    absorbed = F.coalesce(F.col("longest").cast("decimal(20,0)") * 100 >= F.col("count").cast("decimal(20,0)") * percent, F.lit(False))
    return phrases.join(inner, ["lang", "phrase"], "left").where(~absorbed).drop("longest")


def _score_weakest_cut(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) at the cut with the lowest score.

    A common word starts or ends very many phrases, so counts of single words are
    looked up in several copies.
    """
    words = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", F.split("phrase", " ").alias("w"))
    cuts = words.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    copy = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).cast("int")
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.when(F.col("k") == 1, copy).otherwise(0).alias("left_copy"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"),
        F.when(F.col("k") == F.col("words") - 1, copy).otherwise(0).alias("right_copy"),
    )
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, _SPREAD - 1).otherwise(0)))
    counts = frequent.select("lang", "phrase", "count", copies.alias("copy"))
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("copy").alias(f"{side}_copy"), F.col("count").alias(count))
        cuts = cuts.join(part, ["lang", side, f"{side}_copy"])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
