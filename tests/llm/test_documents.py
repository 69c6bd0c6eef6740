"""Document operators against brute force on small made-up texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import language, licenses, lm_scoring, mixing, packing, simhash, suffix_dedup, token_counts
from tests.llm.samples import SCHEMA, documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def groups(ids, linked):
    """Smallest id that each id reaches, by trying all pairs."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i in ids}


def test_simhash_groups_match_all_pairs(docs, rows, empty):
    def fingerprint(text):
        words = WORD.findall(lowered(text))
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert simhash.simhash_groups(empty).count() == 0


def test_join_keys_meet_for_up_to_four_bits():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 3000, dtype="u8")
    b = a.copy()
    for k in range(len(b)):
        for bit in rng.choice(64, k % 5, replace=False):
            b[k] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*map(np.ndarray.tolist, simhash.join_keys(x)))) for x in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_long_runs_of_one_key_are_connected():
    rng = np.random.default_rng(1)
    prints = np.unique(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 12, (300, 3), dtype="u8"), axis=1))
    a, b = simhash.links_in_runs(np.zeros(len(prints), "i4"), prints, 2)
    assert len(a) < len(prints)
    links = {frozenset(map(int, x)) for x in zip(a, b)}
    got = groups(prints.tolist(), lambda x, y: frozenset((x, y)) in links)
    assert got == groups(prints.tolist(), lambda x, y: (x ^ y).bit_count() <= 2)


def test_repeated_passages_match_all_strings(docs, rows, empty):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    first = {}
    for doc, text in sorted(texts.items()):
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], doc)
    want = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want[doc] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = suffix_dedup.remove_repeats(docs, carry=["source", "size"])
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == want
    assert any(w[1] for w in want.values())
    assert got.where("size = 'clash'").count() == len(rows)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_common_anchors_are_spread_and_compared_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    # made up for the test: one footer in differing surroundings, of which every fifth is repeated
    around = [bytes(rng.integers(97, 123, 60, "u1")) for _ in range(1200)]
    texts = [(k, (a := around[k - k % 5 // 4])[:30] + b" all rights reserved by the owners 2020 " + a[30:]) for k in range(1200)]
    found = suffix_dedup.sections(texts, 50)

    def repeated(part):
        section, window = suffix_dedup.repeated_windows(part, 50)
        return set(zip(part.rows["doc"][section].tolist(), (part.rows["start"][section] + window).tolist()))

    first, want = {}, set()
    for doc, text in texts:
        for k in range(len(text) - 49):
            if first.setdefault(text[k : k + 50], doc) < doc:
                want.add((doc, k))
    assert repeated(found) == want and len(want) > 10_000
    half, shared = suffix_dedup.halves(found, found.rows, 50)
    buckets = suffix_dedup.Buckets.from_sample(suffix_dedup.leading_bytes(found), shared[half["n"] > 0], 40)
    dealt, bucket = buckets.deal(found, np.arange(len(found.rows)), 50)
    assert dealt.rows["n"].sum() == found.rows["n"].sum()
    assert np.bincount(bucket, dealt.rows["n"]).max() < 0.15 * found.rows["n"].sum()
    assert set().union(*(repeated(dealt.pick(np.flatnonzero(bucket == b), 50)) for b in set(bucket.tolist()))) == want

    sizes, compare = [], suffix_dedup._compare
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_SORT", 2000)
    monkeypatch.setattr(suffix_dedup, "_compare", lambda w, rows, chosen, *more: sizes.append(rows["n"][chosen].sum()) or compare(w, rows, chosen, *more))
    assert repeated(found) == want
    assert max(sizes) <= 2000


def test_source_mix_reaches_targets(docs, rows, empty):
    sized = mixing.with_sizes(docs)
    sizes = {r[0]: len(WORD.findall((r[1] or "").encode())) for r in rows}
    assert {r.doc_id: r["size"] for r in sized.collect()} == sizes
    targets = mixing.share_targets(mixing.source_sizes(sized), [1, 2, 3])
    assert [t.source for t in targets] == ["a", "b", None]
    assert sum(t.target for t in targets) == pytest.approx(sum(sizes.values()))
    mix = mixing.mix_sources(sized, targets, block_words=16).collect()
    taken, by_source, slots = Counter(), Counter(), defaultdict(int)
    for r in mix:
        taken[r.doc_id] += r.words
        by_source[r.source] += r.words
        slots[r.slot] += r.words
        assert r.words > 0 and 0 <= r.first_word and r.first_word + r.words <= sizes[r.doc_id]
    assert all(taken[i] <= 3 * n for i, n in sizes.items())
    assert by_source == {t.source: int(t.target) for t in targets}
    assert max(slots.values()) == 16
    assert sorted(mix) == sorted(mixing.mix_sources(sized.repartition(5), targets, block_words=16).collect())
    half = len(slots) // 2  # any stretch of the mix is balanced
    early = Counter()
    for r in mix:
        early[r.source] += r.words * (r.slot < half)
    assert all(abs(early[t.source] - t.target / 2) < 6 * 16 for t in targets)
    assert mixing.mix_sources(mixing.with_sizes(empty), []).count() == 0


def test_excess_is_shared_again():
    found = mixing.share_targets([("a", 10), ("b", 10), ("c", 180)], [5, 4, 1])
    assert [t.target for t in found] == [30, 30, 140]
    assert [t.target for t in mixing.share_targets([("a", 0)], [1])] == [0]


def test_packing_keeps_every_token(docs, rows, empty):
    path = packing.word_tokenizer_path()
    plain = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, capacity=64).cache()
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) // 4
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    placed = packing.pack_pieces(pieces.withColumn("ids", F.crc32("ids")), capacity=64, group_items=40).collect()
    assert len(placed) == pieces.count()
    ends = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert packing.pack_pieces(packing.token_pieces(empty, path)).count() == 0


def test_best_fit_fills_bins():
    assert sorted(sum([5, 3, 5, 7, 4, 6][k] for k in b) for b in packing.best_fit([5, 3, 5, 7, 4, 6], 10)) == [10, 10, 10]


def test_token_counts_match_the_tokenizer(docs, rows, empty):
    path = token_counts.byte_tokenizer_path()
    plain = Tokenizer.from_file(path)
    want = {r[0]: (len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()} == want
    assert token_counts.count_tokens(empty, path).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "_PIECE", 40)
    counter = token_counts.token_counter(token_counts.byte_tokenizer_path())
    text = "It's  a\n\n  test, isn't   it?  " * 30 + "   "
    assert counter.count(text) == len(counter.tokenizer.encode(text).ids)


def test_long_strings_are_counted_but_not_remembered():
    counter = token_counts.TokenCounter(token_counts.byte_tokenizer_path())
    known = len(counter)
    texts = [f"{'qx' * n}zj" for n in (5, 31, 32, 5000)]
    assert [counter.count(t) for t in texts] == [len(counter.tokenizer.encode(t).ids) for t in texts]
    assert set(texts) & set(counter) == set(texts[:2]) and len(counter) == known + 2


def test_language_is_learned_and_odd_texts_are_undetermined(docs, rows, empty):
    filters = language.fit_language_filters(docs.where("doc_id % 2 = 0"), min_count=1)
    got = {r.doc_id: r for r in language.identify_language(docs, filters).collect()}
    held = [r for r in rows if r[0] % 2 and r[2] and len(r[1]) > 40]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in held]) > 0.9
    assert all(0 <= r.score <= 1 for r in got.values())
    for doc, text, *_ in rows:
        assert (got[doc].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    nothing = language.fit_language_filters(empty)
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}
    assert language.identify_language(empty, filters).count() == 0


def test_rare_languages_are_learned_in_large_tables(spark):
    rng = np.random.default_rng(2)
    # made up for the test: a common language and a rare one in a script of its own
    letters = {"en": list("abcdefghijklmnopqrst"), "el": list("αβγδεζηθικλμ")}
    stems = {lang: ["".join(rng.choice(few, 5)) for _ in range(30)] for lang, few in letters.items()}
    rows = [(k, " ".join(rng.choice(stems[lang], 40)), lang) for k in range(3000) for lang in ["el" if k % 100 == 0 else "en"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit_language_filters(table, fit_docs=40, max_ngrams=150)
    found = language.identify_language(table.where("lang = 'el'"), filters).collect()
    assert len(found) == 30 and all(r.lang_pred == "el" and r.coverage > 0.3 for r in found)


def test_license_notices_are_found_in_place(spark, empty):
    filler = "and the of this work is under version some words here " * 20
    gpl = licenses.NOTICES["GPL-3.0"]
    rows = [(1, filler + gpl + filler), (2, filler), (3, None), (4, ""), (5, "Released under\nthe  MIT license!"), (6, "Released under the Apache banner.")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "GPL-3.0"), (5, "MIT")}
    hit = next(r for r in got if r.doc_id == 1)
    assert licenses.words(rows[0][1])[hit.first_word : hit.end_word] == licenses.words(gpl)
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_are_told_apart_and_found_at_every_place():
    finder = licenses.NoticeFinder(None, 0.8)
    filler = " and the house of this river is under a green stone" * 12 + " "

    def names(text):
        return [hit[0] for hit in finder.find(filler + text + filler)]

    for name, text in [*licenses.short_wordings(), *licenses.whole_texts()]:
        assert name in names(text), name
    for name in licenses.TEXTS:
        assert names(licenses.TEXTS[name]) == [name]
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."""
    assert names(header) == ["GPL-3.0"]
    assert names("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert names("Licensed under CC BY-SA 4.0.") == ["CC-BY-SA-4.0"]
    mit = licenses.NOTICES["MIT"]
    assert names(f"{mit} {mit} {filler} {mit}") == ["MIT"] * 3
    assert names(licenses.TEXTS["MIT"] + licenses.TEXTS["ISC"] + licenses.TEXTS["MIT"]) == ["MIT", "ISC", "MIT"]


def test_alignment_is_an_increasing_match():
    a, b = "x a b c y d e z".split(), "a b q c d e e".split()
    matched = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in matched)
    assert matched == sorted(matched) and len({j for _, j in matched}) == len(matched) == 5


def test_scores_use_all_training_words(docs, rows, empty):
    train = docs.where("doc_id % 4 <> 0")
    path = packing.word_tokenizer_path()
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, train, path, frequent=20, topics=3, steps=60).collect()}
    split = {r[0]: [*WORD.findall(lowered(r[1])), None] for r in rows}
    counts = Counter(w for i, words in split.items() if i % 4 for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base)
    assert sum(r.score for i, r in got.items() if i % 4) > sum(r.base_score for i, r in got.items() if i % 4)
    assert lm_scoring.score_texts(empty, train, path, frequent=20, topics=3, steps=1).count() == 0
    assert lm_scoring.score_texts(docs, empty, path, steps=1).count() == len(rows)


def test_scores_take_a_condition_for_the_training_texts(docs, monkeypatch):
    read = []
    monkeypatch.setattr(lm_scoring, "read_texts", lambda texts, *more, of=lm_scoring.read_texts: read.append(texts) or of(texts, *more))
    path, learns = packing.word_tokenizer_path(), F.col("doc_id") % 4 != 0
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 6))
    got = lm_scoring.score_texts(docs, learns, path, frequent=20, topics=3, steps=1).select(*columns).collect()
    assert len(read) == 1
    want = lm_scoring.score_texts(docs, docs.where(learns), path, frequent=20, topics=3, steps=1).select(*columns).collect()
    assert sorted(got) == sorted(want)


def test_topics_count_the_words_of_all_texts(spark):
    # made up for the test: subjects with words of their own, far more texts than the sample holds
    rows = [(k, " ".join(f"{'abcd'[k % 4]}{(k * 7 + j * j) % 23}" for j in range(50))) for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    places = lm_scoring.Places((w, k) for k, w in enumerate(sorted({w.encode() for _, t in rows for w in t.split()})))
    ratios = np.ones((len(places) + 2, 4))
    for word, k in places.items():
        ratios[k, b"abcd".index(word[:1])] = 1.5
    got = lm_scoring.topic_counts(table, places, ratios)
    want = np.zeros_like(got)
    for k, text in rows:
        for c in [*(places[w.encode()] for w in text.split()), len(places)]:
            want[c, k % 4] += 1
    assert (got == want).all()


def test_all_training_texts_shape_the_topics(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lm_scoring, "ratios_of", lambda n, *more, of=lm_scoring.ratios_of: seen.append(n.sum()) or of(n, *more))
    table = spark.createDataFrame([(k, "some words here") for k in range(500)], "doc_id long, text string")
    lm_scoring.score_texts(table, table, packing.word_tokenizer_path(), fit_docs=50, topics=2, steps=1)
    assert seen[-1] == 500 * 4


def test_all_training_texts_train_the_attention(spark):
    # made up for the test: a word of its own in each text, far more texts than give the start
    path = packing.word_tokenizer_path()
    rows = [(k, f"some words here {'river mountain window garden'.split()[k % 4]}") for k in range(400)] + [(400, "elephant " * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = lm_scoring.word_counts(table)
    model = lm_scoring.fit_model(table.where("doc_id < 400"), counts, path, 2031, 9, 401, fit_docs=401, topics=2, steps=1)
    usual = np.full(len(model.places) + 2, 1 / (len(model.places) + 2))
    by_topic = np.tile([[300.0, 100.0]], (len(usual), 1))
    by_topic[model.places[b"elephant"]] = 10, 9000
    weights = lm_scoring.train_on_all(table, model, by_topic, np.log(lm_scoring.ratios_of(by_topic, usual)).astype("f4"), usual)
    changed = (weights["embed"] != model.attention.weights["embed"]).any(1)
    read = lm_scoring.Subwords.of([w.encode() for w in "some words here river mountain window garden elephant".split()], path)
    assert set(np.flatnonzero(changed)) - {1} == set(read.ids)


def test_all_subwords_of_a_word_are_read():
    path = packing.word_tokenizer_path()
    words = ["漢字かな交じりの長い文章には空白がありません", "12345678901234567890", "river", "https://example.org/a/long/path?with=parts"]
    read = lm_scoring.Subwords.of([w.encode() for w in words], path)
    model = lm_scoring.AttentionModel.new(np.ones((3, 2)), Tokenizer.from_file(path).get_vocab_size() + 2)
    for word, vector in zip(words, model.embed(read)):
        ids = np.array(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids) + 2
        assert vector == pytest.approx(model.weights["embed"][ids].sum(0), abs=1e-5)
    assert read.sizes().max() > 4
    assert (read.pick(np.array([2, 0])).ids == np.append(*(read.pick(np.array([k])).ids for k in (2, 0)))).all()


def test_attention_model_gives_probabilities_and_learns():
    rng = np.random.default_rng(0)
    texts = [rng.permutation(np.r_[np.full(40, t), np.full(20, 1 - t), np.full(10, 2)]) for t in (0, 1) * 20]
    usual = np.array([0.42, 0.42, 0.1, 0.06])
    classes = [np.append(t, 3) for t in texts]
    ratios = lm_scoring.topic_ratios(classes, usual, 2, prior=10)
    assert ratios.T @ usual == pytest.approx([1, 1])
    ids = [np.stack([t + 5, *[np.zeros_like(t)] * 3], 1) for t in texts]
    model = lm_scoring.AttentionModel.new(ratios, 10)
    batch = lm_scoring.blocks(ids, classes, lm_scoring.START_IDS)
    before = [model.train_step(*batch, 0.02) for _ in range(80)]
    assert before[-1] < before[0]


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    ratios = rng.uniform(0.2, 3, (6, 3))
    classes = [rng.integers(0, 6, n + 1) for n in (5, 40)]
    ids, first, after, used = lm_scoring.blocks([rng.integers(2, 9, (len(c) - 1, 4)) for c in classes], classes, lm_scoring.START_IDS)

    def loss(name=None, at=None, step=0.0):
        model = lm_scoring.AttentionModel.new(ratios, 9, size=4)
        model.weights = {n: w.astype("f8") for n, w in model.weights.items()}
        if name:
            model.weights[name][at] += step
        return model, -(np.log(model.gains(model.embed(ids), first, after)) * used).sum() / used.sum()

    model, _ = loss()
    model.train_step(ids, first, after, used, 0.0)
    for name, at in (("embed", (3, 1)), ("q", (0, 1)), ("k", (2, 2)), ("v", (1, 3)), ("out", (1, 2)), ("near", (2,)), ("bias", (0,))):
        slope = (loss(name, at, 1e-4)[1] - loss(name, at, -1e-4)[1]) / 2e-4
        assert model.moments[name][0][at] * 10 == pytest.approx(slope, rel=2e-3, abs=1e-6)


def test_crc_of_pieces_is_over_little_endian_ids(docs):
    row = packing.token_pieces(docs, packing.word_tokenizer_path()).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(row.ids)
    assert os.path.exists(packing.word_tokenizer_path())
