"""The whole pipeline on small made-up documents."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from starforge.llm import packing
from tests.llm.samples import SCHEMA, documents


def test_stages_keep_clean_documents_and_pack_them(spark, scratch):
    rows = documents(80)
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.createDataFrame(rows, SCHEMA).select(columns)
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = {r[0]: r[1] for r in rows}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in kept.collect()}
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns
        after = {r.doc_id: r.text for r in kept.collect()}
        assert set(after) <= before
        if name == "language":
            assert {i for i in texts if i < 80} <= set(after)
            assert not {i for i, t in texts.items() if not any(c.isalpha() for c in t or "")} & set(after)
        if name == "near_duplicates":
            assert len({after[i] for i in after}) == len(after)
        path = f"{scratch}/{name}"
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
    ends, packed = defaultdict(int), []
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        packed.append((r.doc_id, r.piece, r.length, bytes(r.ids)))
    pieces = packing.token_pieces(kept, packing.word_tokenizer_path()).collect()
    assert sorted(packed) == sorted((r.doc_id, r.piece, len(r.ids) // 4, bytes(r.ids)) for r in pieces)
    assert ends and max(ends.values()) <= 4096


def test_documents_without_any_labels_and_empty_tables(spark, scratch):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in documents(30)], SCHEMA).select(columns)
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in documents(30) if any(map(str.isalpha, r[1] or ""))}
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (packed.count() > 0) == (name == "unlabelled")
        assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting


def test_cuts_remove_half_characters_only(spark, scratch):
    # made up for the test: texts with replacement characters, and a repeat that ends inside a character
    shared = "a passage of more than fifty bytes that two of the texts hold, "
    texts = [f"{shared}é one", f"\ufffd two {shared}è \ufffd", "three \ufffd"]
    rows = [(k, t, "en", "a", len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert got == {0: texts[0], 1: "\ufffd two  \ufffd", 2: texts[2]}
