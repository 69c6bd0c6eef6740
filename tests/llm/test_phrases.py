"""Collocations against a brute-force version with plain counters."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starforge.llm import phrases
from tests.llm.samples import SCHEMA, documents

LOWER = {65 + k: 97 + k for k in range(26)}


def brute_force(rows, min_count, top):
    out, per_lang = [], {}
    for _, text, lang, *_ in rows:
        f, n = per_lang.setdefault(lang or "und" if lang is None else lang, (Counter(), Counter()))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n["n"] += len(words)
            f.update(tuple(words[k : k + m]) for m in range(1, 5) for k in range(len(words) - m + 1))
    for lang, (f, n) in per_lang.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = set()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                inner = (p[k : k + m] for k in range(len(p) - m + 1))
                dropped |= {q for q in inner if 100 * a >= 80 * candidates[q]}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in dropped:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n["n"], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rows = documents(150, seed=5)
    # made up for the test: a phrase that many texts share, a longer one that holds it, and a very long piece
    rows += [(500 + k, f"one Two\tthree  four five! one two{', x' * (k % 3)} six", "en", None, 1, "clash", None) for k in range(12)]
    return rows + [(600, "to be or not " * 4000, "fr", None, 1, "clash", None)] + rows[:3]


@pytest.mark.parametrize("share, chunk", [(0.2, 8_000_000), (0.0, 2000), (0.5, 2000), (1.0, 2000)])
def test_collocations_match_brute_force_whatever_the_sample(spark, rows, monkeypatch, share, chunk):
    monkeypatch.setattr(phrases, "_CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "_HELD_HASHES", chunk)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrases.mine_collocations(docs, min_count=5, top=40, sample_share=share)
    want = brute_force(rows, 5, 40)
    assert sorted(map(tuple, got.collect())) == want
    assert any(" " in r[2][r[2].find(" ") + 1 :] for r in want)


def test_tables_without_frequent_phrases_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "a b", "en")], "doc_id long, text string, lang string")
    assert phrases.mine_collocations(docs).count() == 0
    assert phrases.mine_collocations(docs.limit(0)).count() == 0
