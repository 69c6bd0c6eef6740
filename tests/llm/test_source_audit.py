"""The source audit against a brute-force version in plain integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from starforge.llm import source_audit
from tests.llm.samples import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {65 + k: 97 + k for k in range(26)}


def brute_force(rows, min_docs, top):
    texts = [((r[2] or ""), (r[3] or ""), TERM.findall((r[1] or "").translate(LOWER))) for r in rows]
    out = []
    for lang in {t[0] for t in texts}:
        docs, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (t for t in texts if t[0] == lang):
            docs.update(set(terms))
            counts[source].update(terms)
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        of = {source: shares(count) for source, count in counts.items()}
        for source, p in of.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in of.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)]
    return sorted(out)


def test_audit_matches_brute_force(spark, monkeypatch):
    rows = documents(200, seed=3)
    # made up for the test: one text many times over in two sources, and rows that repeat
    rows += [(900 + k, rows[5][1], "en", "ab"[k % 2], 1, "clash", None) for k in range(40)] + rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = brute_force(rows, 6, 10)
    for held, block in ((500_000, 200_000), (50, 100)):
        monkeypatch.setattr(source_audit, "_HELD_COUNTS", held)
        monkeypatch.setattr(source_audit, "_BLOCK_COUNTS", block)
        assert sorted(map(tuple, source_audit.audit_sources(docs, min_docs=6, top_terms=10).collect())) == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_languages_without_common_terms_and_empty_tables(spark):
    rows = [(1, "Word", "en", "a"), (2, None, "en", "b"), (3, "123", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = sorted(map(tuple, source_audit.audit_sources(docs).collect()))
    assert got == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_equal_texts_are_collapsed_per_language(spark):
    rows = [("x", "en", "a"), ("x", "en", "a"), ("x", "en", "b"), ("x", "de", "a"), ("y", "en", "b")]
    collapsed = source_audit.collapse_copies(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    got = {(r.lang, bytes(r.text).decode()): sorted(map(tuple, r.copies)) for r in collapsed}
    assert got == {("en", "x"): [("a", 2), ("b", 1)], ("de", "x"): [("a", 1)], ("en", "y"): [("b", 1)]}


def test_distance_sums():
    numbers, points = np.array([1, 4, 4, 9]), np.array([0, 4, 12])
    assert source_audit._distance_sums(numbers, points).tolist() == [18, 8, 30]
