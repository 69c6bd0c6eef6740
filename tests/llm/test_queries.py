"""The operators applied to a whole table: columns that are derived from their results."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from starforge.llm import queries
from tests.llm.samples import SCHEMA, documents


@pytest.fixture(scope="module")
def texts():
    return {r[0]: (r[1] or "").encode() for r in documents(40)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents(40), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_shards_of_documents(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
    assert len(rows) == len(texts) and {r.shard for r in rows} == set(range(16))


def test_token_counts_of_documents(spark, folder, texts):
    rows = queries.document_token_counts(spark, folder).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows) and len({r.over_limit for r in rows}) == 2


def test_what_is_left_of_documents(spark, folder, texts):
    rows = queries.repeated_passages(spark, folder).collect()
    whole = {r.doc_id: r.kept_sha256 for r in rows if r.n_removed == 0}
    assert whole == {i: hashlib.sha256(texts[i]).hexdigest() for i in whole} and len(whole) < len(rows) == len(texts)


def test_fingerprints_and_languages_of_documents(spark, folder, texts):
    prints = queries.simhash_duplicates(spark, folder).collect()
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 for r in prints)
    assert {r.fingerprint for r in prints if not texts[r.doc_id].split()} == {"0" * 16}
    found = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}


def test_places_of_documents_in_the_mix(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t.split()) for i, t in texts.items()}
    assert all(r.taken == sum(p.words for p in r.places) <= 3 * r["size"] for r in rows)
    source = {r[0]: r[3] for r in documents(40)}
    total, slots = Counter(), defaultdict(list)
    for r in rows:
        total[source[r.doc_id]] += r.taken
        for p in r.places:
            assert 0 <= p.first_word < p.first_word + p.words <= r["size"]
            slots[p.slot].append((source[r.doc_id], p.words))
    targets = {source[r.doc_id]: r.target for r in rows}
    assert all(total[s] == int(t) for s, t in targets.items())
    assert all(len({s for s, _ in held}) == 1 and sum(n for _, n in held) <= 256 for held in slots.values())
    early = Counter(s for slot in sorted(slots)[: len(slots) // 2] for s, _ in slots[slot][:1])
    everywhere = Counter(held[0][0] for held in slots.values())
    assert all(abs(early[s] - n / 2) <= 3 for s, n in everywhere.items())
