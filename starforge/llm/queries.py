"""The operators applied to whole tables, with their production settings.

Each function takes the session and the folder that holds the input tables and
returns a DataFrame with one row per document, vector, query or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import embedding_dedup, language, licenses, lm_scoring, mixing, neighbours, packing, phrases, sharding, simhash, source_audit, suffix_dedup, token_counts
from starforge.storage import cut_lineage


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; fold 0 is held out of training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = _documents(spark, folder)
    filters = language.fit_language_filters(docs.where(_fold("doc_id", 5) != 0))
    found = language.identify_language(docs, filters)
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "coverage")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_documents(spark, folder), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one holds."""
    cut = suffix_dedup.remove_repeats(_documents(spark, folder), min_bytes=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes from every document, its sources weighing 1, 2 and 3 in turn.

    `places` says where they stand in the mix: the slot takes `words` words of
    the document, from `first_word` on. All slots in their order are the mix.
    """
    sized = cut_lineage(mixing.with_sizes(_documents(spark, folder)))
    sizes = mixing.source_sizes(sized)
    targets = mixing.share_targets(sizes, [k % 3 + 1 for k in range(len(sizes))])
    mix = mixing.mix_sources(sized, targets)
    place = F.struct("slot", "pass", "first_word", "words")
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(place)).alias("places"))
    nowhere = F.array().cast(taken.schema["places"].dataType)
    listed = spark.createDataFrame([(t.source, t.size, t.target) for t in targets], "source string, source_size long, target double")
    return (
        sized.alias("d")
        .join(F.broadcast(listed).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")), "left")
        .select("doc_id", "size", "source_size", "target")
        .join(taken, "doc_id", "left")
        .na.fill(0, ["taken"])
        .withColumn("places", F.coalesce("places", nowhere))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    pieces = packing.token_pieces(_documents(spark, folder), packing.word_tokenizer_path(), capacity=4096, end_id=1)
    pieces = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack_pieces(pieces, capacity=4096)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed a context of 1024."""
    counted = token_counts.count_tokens(_documents(spark, folder), token_counts.byte_tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal embeddings of one label."""
    return embedding_dedup.embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.98)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with their coverage and place."""
    return licenses.scan_licenses(_documents(spark, folder))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    graph = neighbours.build_graph(vectors)
    return neighbours.search(graph, vectors, vectors.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id")), nearest=5)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    docs = _documents(spark, folder)
    scores = lm_scoring.score_texts(docs, _fold("doc_id", 10) != 0, packing.word_tokenizer_path())
    return scores.select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document dealt to one of 16 shards, which differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffle_to_shards(rows, 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the wording of each source departs from that of others in its language, and by which terms."""
    return source_audit.audit_sources(_documents(spark, folder), min_docs=30, top_terms=50)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_collocations(_documents(spark, folder), min_count=30, top=2000)
