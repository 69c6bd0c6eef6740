"""Prepare the `documents` table for training, from raw texts to packed sequences.

Every stage takes the session, the documents that the stage before it kept, and
the input folder. What it returns is written to the shared folder and read
again, so a lost executor costs one stage's work at most. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language, mixing, packing, simhash, suffix_dedup
from starforge.storage import cut_lineage, new_work_dir

#: A text whose winning language contains less than this share of its n-grams is in no learned language.
MIN_COVERAGE = 0.3


#: Texts are long rows: Spark hands this many to a Python worker at a time.
TEXTS_PER_BATCH = 250
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Keep the batches of a stage small, also when its result is computed after it returns."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_ROWS, TEXTS_PER_BATCH)
        return stage(spark, docs, sf_dir)

    return run_stage


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write to the shared folder and read again; Spark then knows the size."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@_in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in no language that the labels teach; name the language where it is missing.

    Without any labels no language is known, and all texts with letters stay.
    """
    filters = language.fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, filters)
    rejected = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("coverage") < MIN_COVERAGE)
    found = _stored(found.select("doc_id", "lang_pred", rejected.alias("rejected")), "languages")
    unnamed = found.join(docs.where("lang is null").select("doc_id"), "doc_id", "left_semi").where("not rejected")
    named = docs.join(_stored(unnamed.select("doc_id", "lang_pred"), "named"), "doc_id", "left")
    named = named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)
    return named.join(_stored(found.where("rejected").select("doc_id"), "rejected"), "doc_id", "left_anti")


@_in_small_batches
def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    groups = simhash.simhash_groups(docs, shingle_words=4, max_distance=4)
    copies = _stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti")


@_in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop texts of which nothing but white space is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, min_bytes=50, carry=others, whole_characters=True)
    cut = cut.withColumn("text", F.col("kept").cast("string")).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents so that sources come near their target weights.

    A document appears once for each pass over its source that takes at least
    half of its words.
    """
    sized = cut_lineage(mixing.with_sizes(docs))
    sizes = mixing.source_sizes(sized)
    mix = mixing.mix_sources(sized, mixing.share_targets(sizes, [k % 3 + 1 for k in range(len(sizes))]))
    taken = mix.groupBy("doc_id", "pass").agg(F.sum("words").alias("taken")).join(sized, "doc_id")
    copies = taken.where("2 * taken >= size").groupBy("doc_id").agg(F.count("*").cast("int").alias("copies"))
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


@_in_small_batches
def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096.

    Returns (doc_id, piece, start, length, ids, sequence_id, offset), ids being
    the tokens as 32-bit little-endian numbers. Only lengths travel while packing;
    the tokens join their places once, by a number of their own, as a document
    can appear several times.
    """
    pieces = packing.token_pieces(docs, packing.word_tokenizer_path(), capacity=4096, end_id=1)
    pieces = _stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    places = _stored(packing.pack_pieces(pieces.drop("ids"), capacity=4096), "places")
    filled = places.join(pieces.select("number", "ids"), "number")
    return filled.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    batch_rows = spark.conf.get(_BATCH_ROWS)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    try:
        for name, stage in STAGES:
            docs = _stored(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(_BATCH_ROWS, batch_rows)
    return docs
