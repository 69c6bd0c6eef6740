"""Find sources whose wording departs from that of others in the same language.

Equal texts of a language are first collapsed to one, with the number of copies
in each source. Each text is then split into terms once, and its counts are added
to every source with the copies as weight. Sources are compared over the terms
that they hold: where both lack a term, the difference is the same for all terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.storage import cut_lineage, write_and_read

#: Shares are whole numbers: parts of this many.
SHARE_UNIT = 1_000_000_000
#: Added to every count, so that a missing term has a share too.
SMOOTHING = 5
#: Counts that a task holds before it hands them on.
_HELD_COUNTS = 500_000
#: Term counts of one language that are compared at a time.
_BLOCK_COUNTS = 200_000

_COUNTS = "lang string, term string, docs long, counts array<struct<source: string, count: long>>"
_PAIRS = "lang string, source string, item string, value long"
_PAIRS_ARROW = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])

# ASCII letters in lower case and all bytes of other characters stay; anything else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` holds the other sources of the language, the most different first.
    Part `term` holds the terms that the source uses more than its language does.
    A term counts if at least `min_docs` documents of the language hold it. Its
    share is 1 + floor(SHARE_UNIT * (count + 5) / (all counts + 5 * terms)), and
    `value` the difference of two shares, for pairs added up over all terms.

    Takes text, lang and source; null reads as ''. Ids do not matter, so repeated
    rows count as documents of their own. A language without such terms gives
    pairs of value 0, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    held = write_and_read(_common_terms(collapse_copies(docs).mapInArrow(_count_terms, _COUNTS), min_docs), "terms")
    languages = held.groupBy("lang", "term").agg(F.first("total").alias("total"))
    languages = languages.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    sizes = held.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = cut_lineage(groups.na.fill(0, ["size", "terms", "lang_size"]))

    shares = held.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "size").alias("share"), _share("total", "lang_size").alias("lang_share")
    )
    pairs = _pair_differences(shares, groups, blocks=max(1, held.count() // _BLOCK_COUNTS)).withColumn("part", F.lit("pair"))
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).select(columns).union(typical.select(columns))


def collapse_copies(docs: DataFrame) -> DataFrame:
    """(lang, text, copies): one row per text of a language, with its number of copies in each source.

    Copies are combined on every task before texts travel, so a text that fills
    a third of the table moves once per task.
    """
    keyed = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", F.col("text").cast("binary").alias("text"), "copies")


def _common_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, count, total) of the terms that enough documents hold; `total` counts all sources.

    The counts of a term travel together, and are added up where they arrive.
    """
    counted = counted.repartition("lang", "term").select("lang", "term", "docs", F.posexplode("counts").alias("at", "c"))
    docs = F.when(F.col("at") == 0, F.col("docs")).otherwise(0)
    counted = counted.groupBy("lang", "term", F.col("c.source").alias("source")).agg(F.sum("c.count").alias("count"), F.sum(docs).alias("docs"))
    whole = Window.partitionBy("lang", "term")
    counted = counted.select("lang", "source", "term", "count", F.sum("count").over(whole).alias("total"), F.sum("docs").over(whole).alias("docs"))
    return counted.where(F.col("docs") >= min_docs).drop("docs")


def _share(count: str, size: str) -> Column:
    """A smoothed share as a whole number; products pass 64 bits, so they are decimals."""
    scaled = f"cast({count} + {SMOOTHING} as decimal(19, 0)) * cast({SHARE_UNIT} as decimal(10, 0))"
    return F.expr(f"case when terms > 0 then 1 + ({scaled}) div ({size} + {SMOOTHING} * terms) else 0 end")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with their documents and their count in each source, added up over as many texts as memory allows."""
    documents: dict[str, Counter] = defaultdict(Counter)
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0  # at least the number of counts held
    for batch in batches:
        for lang, text, copies in zip(*(column.to_pylist() for column in batch.columns)):
            terms = Counter(text.translate(_TERM_BYTES).split())
            _add(documents[lang], terms.keys(), sum(copy["n"] for copy in copies))
            for copy in copies:
                _add(counts[lang, copy["source"]], terms, copy["n"])
                held += len(terms)
            if held > _HELD_COUNTS:
                held = sum(map(len, counts.values()))
                if 2 * held > _HELD_COUNTS:
                    yield from _as_batches(documents, counts)
                    documents.clear()
                    counts.clear()
                    held = 0
    yield from _as_batches(documents, counts)


def _add(total: Counter, terms: Iterable[bytes], times: int) -> None:
    if times == 1:
        total.update(terms)
    else:
        for term, n in Counter(terms).items():
            total[term] += n * times


def _as_batches(documents: dict[str, Counter], counts: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    """One row for each term of a language, with the counts of all sources that hold it."""
    for lang, docs in documents.items():
        of = {source: terms for (its, source), terms in counts.items() if its == lang}
        number = {term: k for k, term in enumerate(docs)}
        term = np.array([number[t] for terms in of.values() for t in terms], "i8")
        order = np.argsort(term, kind="stable")
        source = pa.DictionaryArray.from_arrays(pa.array(np.repeat(np.arange(len(of)), [len(t) for t in of.values()])), pa.array(list(of), pa.string()))
        count = pa.array([n for terms in of.values() for n in terms.values()], pa.int64())
        pairs = pa.StructArray.from_arrays([source.cast(pa.string()).take(pa.array(order)), count.take(pa.array(order))], ["source", "count"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(docs)))]).astype("i4")
        columns = [pa.repeat(pa.scalar(lang), len(docs)), pa.array(docs.keys(), pa.binary()).cast(pa.string()), pa.array(docs.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pairs)], names=["lang", "term", "docs", "counts"])


def _pair_differences(shares: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """(lang, source, item, value): summed difference between each two sources of a language.

    The terms of a language are compared in blocks, each against all its sources.
    """
    shares = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    absent = groups.select(
        "lang", "source", "terms", _share("0", "size").alias("absent"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    )
    parts = absent.groupBy("lang", "block").cogroup(shares.groupBy("lang", "block")).applyInArrow(_compare_sources, _PAIRS)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _compare_sources(groups: pa.Table, shares: pa.Table) -> pa.Table:
    """Differences between all sources over one block of terms; the first block adds those of terms that both lack.

    A source's shares are written over a row filled with its share of an absent
    term. Other sources differ from that row by their absent share, corrected
    where they hold a term.
    """
    groups = groups.sort_by("source")
    names, absent = groups["source"].combine_chunks(), groups["absent"].to_numpy()
    terms = groups["terms"][0].as_py() if groups["block"][0].as_py() == 0 else 0
    held = shares["source"].combine_chunks().dictionary_encode() if len(shares) else None
    value = terms * np.abs(absent[:, None] - absent[None, :])
    if held is not None:
        of = {name: k for k, name in enumerate(names.to_pylist())}
        owner = np.array([of[s] for s in held.dictionary.to_pylist()])[held.indices.to_numpy()]
        order = np.argsort(owner, kind="stable")
        owner, share = owner[order], shares["share"].to_numpy()[order]
        term = shares["term"].combine_chunks().dictionary_encode().indices.to_numpy()[order]
        starts = np.searchsorted(owner, np.arange(len(names) + 1))
        present = np.flatnonzero(np.diff(starts))
        for g in range(len(names)):
            own = slice(starts[g], starts[g + 1])
            row = np.full(term.max() + 1, absent[g])
            row[term[own]] = share[own]
            changed = np.abs(share - row[term]) - np.abs(absent[owner] - row[term])
            value[g, present] += np.add.reduceat(changed, starts[present])
            ordered = np.sort(share[own])
            value[g] += _distance_sums(ordered, absent) - len(ordered) * np.abs(absent - absent[g])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([groups["lang"][0].as_py()] * len(a), pa.string())
    return pa.Table.from_arrays([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b], pa.int64())], schema=_PAIRS_ARROW)


def _distance_sums(ordered: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, its summed distance to all of the ordered numbers."""
    sums = np.concatenate([[0], np.cumsum(ordered)])
    below = np.searchsorted(ordered, points)
    return points * below - sums[below] + (sums[-1] - sums[below]) - points * (len(ordered) - below)
