"""Score texts with a small causal self-attention model over subword ids.

A text is a sequence of words and one end. The probability of the next word is
its share in the training texts times a correction: the model weighs topics by
what it has read so far, and each topic knows how much more often than usual it
uses a word. All training texts are counted, in all and by topic, and all of them
train the attention; a sample only gives both a place to start from. The model has
a fixed size.

Texts are cut into words and subwords once and kept so for all passes over them.
The model reads all subword ids of a word, as the sum of their vectors. Texts are scored in blocks that
also attend to the block before them, so windows overlap, each token is scored
once, and all blocks of a batch go through one masked attention.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.packing import WordIds
from starforge.storage import new_work_dir

_BLOCK = 16
_SMOOTH = 0.1
_PART = 200
_PRIOR = 2000.0
#: Blocks in a training step over all texts.
_STEP = 1024
#: Attention scores beyond this count as this, so that their exponentials stay finite.
_STEEPEST = 50
#: Words of texts that are handed on together.
_TOGETHER = 200_000
#: Rows of the subword vectors that are averaged together.
_SLICE = 256
#: The start is found on this many leading characters of a sampled text.
_EXCERPT = 20_000
_PAD, _START = 0, 1
_IDS = 2  # subword ids follow the pad and the start
_NOTHING = np.array([2**32 - _IDS], "<u4").tobytes()  # becomes the pad


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


@dataclass(frozen=True)
class Subwords:
    """All subword ids of some words, end to end, and the place where each word starts, each having one at least."""

    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Iterable[bytes], path: str) -> Subwords:
        """Ids are shifted past the pad and the start; a word without any has the pad."""
        known = _word_ids(path)
        packed = [known[w] or _NOTHING for w in words]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = (np.frombuffer(b"".join(packed), "<u4") + np.uint32(_IDS)).astype(np.int32)
        return cls(ids, np.cumsum(sizes) - sizes)

    @classmethod
    def padded(cls, rows: np.ndarray) -> Subwords:
        """Words given as rows of equal width."""
        return cls(rows.reshape(-1), np.arange(0, rows.size, rows.shape[-1]))

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.ids)))

    def pick(self, chosen: np.ndarray) -> Subwords:
        sizes = self.sizes()[chosen]
        starts = np.cumsum(sizes) - sizes
        return Subwords(self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - starts, sizes)], starts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word binary, n) over all texts; every task counts its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(tokens(text.as_py()))
            yield pa.record_batch({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class AttentionModel:
    """One layer of causal self-attention that turns subword ids into topic weights."""

    weights: dict[str, np.ndarray]
    ratios: np.ndarray  # word class x topic: how much more often than usual
    moments: dict[str, list] = field(default_factory=dict)

    @classmethod
    def new(cls, ratios: np.ndarray, n_ids: int, size: int = 16, seed: int = 0) -> AttentionModel:
        rng, topics = np.random.default_rng(seed), ratios.shape[1]
        shapes = {"embed": (n_ids, size), "q": (size, size), "k": (size, size), "v": (size, size), "out": (size, topics)}
        weights = {n: rng.normal(0, 0.3 if n != "embed" else 0.1, s).astype("f4") for n, s in shapes.items()}
        weights |= {"near": np.zeros(2 * _BLOCK, "f4"), "bias": np.zeros(topics, "f4")}
        return cls(weights, ratios.astype("f4"))

    def embed(self, ids: np.ndarray | Subwords) -> np.ndarray:
        """Sum of the vectors of each word's subword ids; the pad has none. Rows of an array are padded words."""
        table = self.weights["embed"]
        table[_PAD] = 0
        if isinstance(ids, np.ndarray):
            return self.embed(Subwords.padded(ids)).reshape(*ids.shape[:-1], -1)
        return np.add.reduceat(table[ids.ids], ids.starts) if len(ids.starts) else table[:0]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Topic weights after every position. x: blocks x positions x size; first marks a text's first block."""
        w, size = self.weights, x.shape[-1]
        projected = _flat(x) @ np.concatenate((w["q"] / np.float32(np.sqrt(size)), w["k"], w["v"]), 1)
        q, k, v = (projected[:, at : at + size].reshape(x.shape) for at in (0, size, 2 * size))
        keys, values = (np.concatenate((np.roll(z, 1, axis=0), z), 1) for z in (k, v))
        distance = np.arange(_BLOCK)[:, None] + _BLOCK - np.arange(2 * _BLOCK)
        weight = q @ keys.transpose(0, 2, 1)
        np.exp(np.clip(weight, -_STEEPEST, _STEEPEST, out=weight), out=weight)
        weight *= np.where(distance < 0, np.float32(0), np.exp(w["near"])[np.clip(distance, 0, None)])
        weight[first, :, :_BLOCK] = 0
        total = _row_sums(weight)
        read = (weight @ values) / total
        topics = np.exp(_flat(read) @ w["out"] + w["bias"]).reshape(*x.shape[:-1], -1)
        topics /= _row_sums(topics)
        return {"q": q, "keys": keys, "values": values, "weight": weight, "total": total, "read": read, "topics": topics, "distance": distance}

    def gains(self, x: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """How much likelier than usual each next word is."""
        return _row_sums(self.forward(x, first)["topics"] * self.ratios[classes])[..., 0]

    def train_step(
        self,
        ids: np.ndarray | Subwords,
        first: np.ndarray,
        classes: np.ndarray,
        used: np.ndarray,
        rate: float,
        ratios: np.ndarray | None = None,
        at: np.ndarray | None = None,
    ) -> float:
        """One Adam step on the mean negative log gain; returns it in bits.

        ratios: those of each next word, if not the model's. at: which of the words
        is read at each place, if not one after the other.
        """
        words = Subwords.padded(ids) if isinstance(ids, np.ndarray) else ids
        at = np.arange(len(words.starts)) if at is None else at
        x = self.embed(words)[at].reshape(*used.shape, -1)
        w, f, size = self.weights, self.forward(x, first), x.shape[-1]
        attention = f["weight"] / f["total"]
        joint = f["topics"] * (self.ratios[classes] if ratios is None else ratios)
        gain = _row_sums(joint)
        d_topics = _flat((f["topics"] - joint / gain) * (used[..., None] / np.float32(used.sum())))
        grads = {"out": _flat(f["read"]).T @ d_topics, "bias": d_topics.sum(0)}
        d_read = (d_topics @ w["out"].T).reshape(x.shape)
        d_scores = d_read @ f["values"].transpose(0, 2, 1)
        d_scores -= _row_sums(d_read * f["read"])
        d_scores *= attention
        seen = f["distance"] >= 0
        grads["near"] = np.bincount(f["distance"][seen], d_scores.sum(0)[seen], 2 * _BLOCK).astype("f4")
        both = (d_scores.transpose(0, 2, 1) @ f["q"], attention.transpose(0, 2, 1) @ d_read)
        parts = [d_scores @ f["keys"] / np.float32(np.sqrt(size)), *(np.roll(d[:, :_BLOCK], -1, axis=0) + d[:, _BLOCK:] for d in both)]
        d_projected = np.concatenate([_flat(d) for d in parts], 1)
        grads |= zip("qkv", np.split(_flat(x).T @ d_projected, 3, 1))
        d_words = _sums_by(at, d_projected @ np.concatenate([w[n] for n in "qkv"], 1).T, len(words.starts))
        met, place = np.unique(words.ids, return_inverse=True)
        grads["embed"] = np.zeros_like(w["embed"])
        grads["embed"][met] = _sums_by(place, np.repeat(d_words, words.sizes(), axis=0), len(met))
        grads["embed"][_PAD] = 0
        for name, grad in grads.items():
            m = self.moments.setdefault(name, [np.zeros_like(w[name]), np.zeros_like(w[name]), 0])
            m[2] += 1
            m[0] += 0.1 * (grad - m[0])
            m[1] += 0.01 * (grad * grad - m[1])
            w[name] -= rate * (m[0] / (1 - 0.9 ** m[2])) / (np.sqrt(m[1] / (1 - 0.99 ** m[2])) + 1e-8)
        return float(-(np.log2(gain[..., 0]) * used).sum() / used.sum())


def _flat(z: np.ndarray) -> np.ndarray:
    return z.reshape(-1, z.shape[-1])


def _row_sums(z: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is kept; a product is much faster than `sum` on short rows."""
    return (_flat(z) @ np.ones((z.shape[-1], 1), z.dtype)).reshape(*z.shape[:-1], 1)


def _sums_by(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each of n groups."""
    width = rows.shape[1]
    cells = (group[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), n * width).reshape(n, width).astype(rows.dtype)


def blocks(rows: list[np.ndarray], classes: list[np.ndarray], start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts cut into blocks: what is read, first blocks, class of each next word, and which places are used.

    rows: numbers, subword ids or vectors of each text's words; classes: its
    words' classes and the end's. ``start`` is read before the first word.
    """
    sizes = np.array([len(c) for c in classes])
    n_blocks = -(-sizes // _BLOCK)
    starts = (np.cumsum(n_blocks) - n_blocks) * _BLOCK
    total = int(n_blocks.sum()) * _BLOCK
    place = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    read, after, used = np.zeros((total, len(start)), start.dtype), np.zeros(total, np.int64), np.zeros(total, bool)
    inner = np.ones(len(place), bool)
    inner[np.cumsum(sizes) - sizes] = False
    read[starts] = start
    read[place[inner]] = np.concatenate(rows)
    after[place], used[place] = np.concatenate(classes), True
    first = np.zeros(total // _BLOCK, bool)
    first[starts // _BLOCK] = True
    return read.reshape(-1, _BLOCK, len(start)), first, after.reshape(-1, _BLOCK), used.reshape(-1, _BLOCK)


def ratios_of(n: np.ndarray, usual: np.ndarray, prior: float = _PRIOR) -> np.ndarray:
    """How much more often than usual each topic uses a word; n: counts by word class and topic."""
    return (n / usual[:, None] + prior) / (n.sum(0) + prior)


def topic_ratios(classes: list[np.ndarray], usual: np.ndarray, topics: int, rounds: int = 15, prior: float = _PRIOR, seed: int = 0) -> np.ndarray:
    """Topics of a sample by expectation maximisation, as ratios to the usual word shares.

    Texts are cut into parts of some hundred words, each of one topic. `usual`
    holds the share of each word class in the corpus and adds up to one.
    """
    words = np.concatenate(classes)
    cuts = np.cumsum([0] + [-(-len(c) // _PART) for c in classes])
    part = np.concatenate([np.arange(len(c)) // _PART + at for c, at in zip(classes, cuts)])
    rng = np.random.default_rng(seed)
    weight = np.zeros((cuts[-1], topics))
    seeds = rng.choice(cuts[-1], min(4 * topics, cuts[-1]), replace=False)
    weight[seeds, np.arange(len(seeds)) % topics] = 1
    for k in range(rounds):
        n = np.stack([np.bincount(words, weight[part, t], len(usual)) for t in range(topics)], 1)
        ratios = ratios_of(n, usual, prior if k else 100)
        fit = np.stack([np.bincount(part, np.log(ratios[words, t]), cuts[-1]) for t in range(topics)], 1)
        share = np.log(weight.mean(0) + 1e-3) if k else 0
        weight = np.exp(fit + share - (fit + share).max(1, keepdims=True))
        weight /= weight.sum(1, keepdims=True)
    return ratios


def parts_of(classes: list[np.ndarray]) -> np.ndarray:
    """Number of the part that each word of some texts belongs to."""
    cuts = np.cumsum([0] + [-(-len(c) // _PART) for c in classes])
    return np.concatenate([np.arange(len(c)) // _PART + at for c, at in zip(classes, cuts.tolist())])


def part_topics(words: np.ndarray, part: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Likeliest topic of each part; logs: logarithms of the topics' ratios."""
    return np.add.reduceat(logs[words], np.flatnonzero(np.diff(part, prepend=-1))).argmax(1)


def topic_counts(docs: DataFrame, places: Places, ratios: np.ndarray) -> np.ndarray:
    """Words of all texts by word class and topic, each part of a text going to its likeliest topic.

    docs: texts, or what `read_texts` made of them. Tasks count on their own first;
    the result has a fixed size.
    """
    shape = ratios.shape
    shared = docs.sparkSession.sparkContext.broadcast(np.log(ratios).astype("f4"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, total = shared.value, np.zeros(shape, np.int64)
        for held in together(batches):
            classes = [r.classes for r in held]
            words, part = np.concatenate(classes), parts_of(classes)
            np.add.at(total.reshape(-1), words * np.int64(shape[1]) + part_topics(words, part, logs)[part], 1)
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": cell, "n": total.ravel()[cell]})

    texts = docs if "classes" in docs.columns else read_texts(docs, places)
    counted = texts.select("classes").mapInArrow(count, "cell long, n long")
    table = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.ravel()[table["cell"].to_numpy()] = table["n"].to_numpy()
    return total


def own_counts(classes: list[np.ndarray], logs: np.ndarray) -> np.ndarray:
    """For each word of some texts: the topic of its part, the part's words, and how many of them are this word."""
    words, part = np.concatenate(classes), parts_of(classes)
    _, at, n = np.unique(part * len(logs) + words, return_inverse=True, return_counts=True)
    return np.stack((part_topics(words, part, logs)[part], np.bincount(part)[part], n[at]), 1)


@dataclass(frozen=True)
class TopicWords:
    """Words counted by class and topic, with the ratios that follow from them."""

    n: np.ndarray
    usual: np.ndarray
    sizes: np.ndarray
    ratios: np.ndarray

    @classmethod
    def of(cls, n: np.ndarray, usual: np.ndarray) -> TopicWords:
        return cls(n, usual, n.sum(0), ratios_of(n, usual).astype("f4"))

    def ratios_without(self, own: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Ratios for single words, counted without the part of a text that holds them, which counts in one topic."""
        found, topic = self.ratios[classes], own[..., 0]
        others = np.maximum(self.n[classes, topic] - own[..., 2], 0) / self.usual[classes]
        mine = (others + _PRIOR) / (np.maximum(self.sizes[topic] - own[..., 1], 0) + _PRIOR)
        np.put_along_axis(found, topic[..., None], mine[..., None].astype("f4"), -1)
        return found


START_IDS = np.array([_START, _PAD, _PAD, _PAD], np.int32)


class Places(dict):
    """Class of each frequent word; the end has the next class, and all other words the last."""

    def classes(self, words: list[bytes]) -> np.ndarray:
        """Class of each word of a text and of its end."""
        found = np.fromiter(map(self.get, words, repeat(len(self) + 1)), np.int32, len(words))
        return np.append(found, np.int32(len(self)))


@dataclass(frozen=True)
class Reading:
    """A text as the model reads it: classes of its words and its end, and the words that are not frequent with their subwords."""

    doc_id: int | None
    classes: np.ndarray
    rare: list[bytes]
    ids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, text: str | None, places: Places, tokenizer: str | None, doc_id: int | None = None) -> Reading:
        """Without a tokenizer, the subwords are left out."""
        words = tokens(text)
        classes = places.classes(words)
        rare = [words[k] for k in np.flatnonzero(classes > len(places)).tolist()]
        subwords = Subwords.of(rare, tokenizer) if tokenizer else Subwords(np.zeros(0, np.int32), np.zeros(0, np.int64))
        return cls(doc_id, classes, rare, subwords.ids, subwords.sizes().astype(np.int32))


_READING = "doc_id long, classes binary, rare binary, ids binary, sizes binary"


def read_texts(docs: DataFrame, places: Places, tokenizer: str | None = None) -> DataFrame:
    """Every whole text as a `Reading`, its arrays as bytes; takes (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value

        def rows(held: list[Reading]) -> pa.RecordBatch:
            columns = zip(*((r.doc_id, r.classes.tobytes(), b" ".join(r.rare), r.ids.tobytes(), r.sizes.tobytes()) for r in held))
            kinds = (pa.int64(), *[pa.binary()] * 4)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "classes", "rare", "ids", "sizes"])

        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append(Reading.of(text.as_py(), places, tokenizer, doc_id))
                size += len(held[-1].classes)
                if size >= _TOGETHER:
                    yield rows(held)
                    held, size = [], 0
            if held:
                yield rows(held)
        if tokenizer:
            _word_ids(tokenizer).trim()  # the worker process outlives the task

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, _READING)


def together(batches: Iterator[pa.RecordBatch], size: int = _TOGETHER) -> Iterator[list[Reading]]:
    """Texts from `read_texts`, some at a time; columns that were not selected are empty."""
    held, n = [], 0
    for batch in batches:
        none = repeat(pa.scalar(b""))
        columns = [batch[c] if c in batch.schema.names else none for c in ("classes", "rare", "ids", "sizes")]
        doc_ids = batch["doc_id"].to_pylist() if "doc_id" in batch.schema.names else repeat(None)
        for doc_id, classes, rare, ids, sizes in zip(doc_ids, *columns):
            arrays = [np.frombuffer(a.as_py(), np.int32) for a in (classes, ids, sizes)]
            held.append(Reading(doc_id, arrays[0], rare.as_py().split(), *arrays[1:]))
            n += len(arrays[0])
            if n >= size:
                yield held
                held, n = [], 0
    if held:
        yield held


@dataclass
class ScoringModel:
    """The attention model with what it needs to read texts; `subwords` holds the frequent words."""

    places: Places
    subwords: Subwords
    log_counts: np.ndarray
    attention: AttentionModel
    tokenizer: str

    @property
    def end(self) -> int:
        return len(self.places)

    def vectors(self, texts: list[Reading], frequent: np.ndarray) -> np.ndarray:
        """Vectors of all words of some texts; frequent: those of the frequent words and a spare row."""
        words = np.concatenate([r.classes[:-1] for r in texts])
        vectors = frequent[np.minimum(words, self.end)]
        vectors[words > self.end] = self.attention.embed(rare_subwords(texts))
        return vectors


def rare_subwords(texts: list[Reading]) -> Subwords:
    """Subwords of all words of some texts that are not frequent."""
    sizes = np.concatenate([r.sizes for r in texts])
    return Subwords(np.concatenate([r.ids for r in texts]), np.cumsum(sizes) - sizes)


@dataclass
class Lessons:
    """Texts cut into blocks to train on, with the counts that their own words have in the topics."""

    subwords: Subwords
    read: np.ndarray
    first: np.ndarray
    after: np.ndarray
    used: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, texts: list[Reading], model: ScoringModel, logs: np.ndarray) -> Lessons:
        classes, others = [r.classes for r in texts], rare_subwords(texts)
        # words are numbered after the pad and the start, those that are not frequent after all others
        numbers = np.concatenate([c[:-1] for c in classes]).astype(np.int64) + 2
        rare = numbers > model.end + 2
        numbers[rare] = np.arange(len(others.starts)) + model.end + 2
        ids = np.concatenate((np.array([_PAD, _START], np.int32), model.subwords.ids, others.ids))
        starts = np.concatenate(([0, 1], model.subwords.starts + 2, others.starts + 2 + len(model.subwords.ids)))
        read, first, after, used = blocks([numbers[:, None]], classes, np.array([1]))
        own = np.zeros((*after.shape, 3), np.int64)
        own[used] = own_counts(classes, logs)
        return cls(Subwords(ids, starts), read, first, after, used, own)

    def train(self, attention: AttentionModel, part: slice, topics: TopicWords, rate: float) -> np.ndarray:
        """One step on some blocks; returns how often each subword was read."""
        first = self.first[part].copy()
        first[0] = True
        # the model learns to trust topics on words that these have not counted
        ratios = topics.ratios_without(self.own[part], self.after[part])
        read = self.read[part].ravel()
        times = np.bincount(read, minlength=len(self.subwords.starts))
        chosen = np.flatnonzero(times)
        words = self.subwords.pick(chosen)
        at = np.zeros(len(times), np.int64)
        at[chosen] = np.arange(len(chosen))
        attention.train_step(words, first, self.after[part], self.used[part], rate, ratios, at[read])
        return np.bincount(words.ids, np.repeat(times[chosen], words.sizes()), len(attention.weights["embed"]))


def train_on_all(docs: DataFrame, model: ScoringModel, by_topic: np.ndarray, logs: np.ndarray, usual: np.ndarray, rate: float = 0.003) -> dict[str, np.ndarray]:
    """Weights of the attention after training on every whole text.

    Each task goes on from the model's weights with its own texts. The tasks'
    weights are averaged by the words they have read, and the vector of a subword
    by how often each task has met it; one that none has met stays as it is.
    docs: texts, or what `read_texts` made of them.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, by_topic, logs, usual))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, by_topic, logs, usual = shared.value
        attention = AttentionModel({n: w.copy() for n, w in model.attention.weights.items()}, model.attention.ratios)
        met, topics = np.zeros(len(attention.weights["embed"])), TopicWords.of(by_topic, usual)
        for held in together(batches, _STEP * _BLOCK):
            lessons = Lessons.of(held, model, logs)
            cuts = np.linspace(0, len(lessons.read), max(1, round(len(lessons.read) / _STEP)) + 1).astype(int).tolist()
            for low, high in zip(cuts, cuts[1:]):
                met += lessons.train(attention, slice(low, high), topics, rate)
        if met.any():
            rows = []
            for name, w in attention.weights.items():
                table, n = (w, met) if name == "embed" else (w.reshape(1, -1), met.sum(keepdims=True))
                rows += [(name, at, n[at : at + _SLICE].tobytes(), table[at : at + _SLICE].tobytes()) for at in range(0, len(table), _SLICE)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["name", "at", "n", "weights"])

    def average(parts: pa.Table) -> pa.Table:
        total = mean = 0
        for n, w in zip(parts["n"], parts["weights"]):
            n = np.frombuffer(n.as_py())[:, None]
            total, mean = total + n, mean + n * np.frombuffer(w.as_py(), "f4").reshape(len(n), -1)
        mean = (mean / np.maximum(total, 1)).astype("f4")
        return pa.table({"name": parts["name"][:1], "at": parts["at"][:1], "n": [total.tobytes()], "weights": [mean.tobytes()]})

    columns = "name string, at long, n binary, weights binary"
    texts = docs if "classes" in docs.columns else read_texts(docs, model.places, model.tokenizer)
    trained = texts.select("classes", "ids", "sizes").mapInArrow(train, columns).groupBy("name", "at").applyInArrow(average, columns).collect()
    weights = {n: w.copy() for n, w in model.attention.weights.items()}
    for r in trained:
        table = weights[r.name] if r.name == "embed" else weights[r.name].reshape(1, -1)
        part, there = table[r.at : r.at + _SLICE], np.frombuffer(r.n) > 0
        part[there] = np.frombuffer(r.weights, "f4").reshape(part.shape)[there]
    return weights


def new_model(counts: DataFrame, tokenizer: str, n_tokens: int, n_distinct: int, n_docs: int, frequent: int = 131_072) -> tuple[ScoringModel, np.ndarray]:
    """A model that knows words but no topics yet, and the usual share of each word class.

    counts: (word, n) of all training texts. The `frequent` most frequent words
    are known to the model one by one, the others together; both bounds keep the
    model's size fixed.
    """
    # the least count that no more than `frequent` words reach
    as_frequent = F.sum("words").over(Window.orderBy(F.desc("n")))
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", as_frequent)
    least = by_count.where(F.col("words") <= frequent).agg(F.min("n")).first()[0]
    top = [] if least is None else sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, bytes(r.word)))
    places = Places((bytes(r.word), k) for k, r in enumerate(top))
    n = np.array([*(r.n for r in top), n_docs], "f8")
    total = n_tokens + _SMOOTH * (n_distinct + 1)
    usual = (n + _SMOOTH) / total
    usual = np.append(usual, max(1 - usual.sum(), 1e-9))
    subwords = Subwords.of(places, tokenizer)
    n_ids = _word_ids(tokenizer).tokenizer.get_vocab_size() + _IDS
    model = ScoringModel(places, subwords, np.log10(n + _SMOOTH), AttentionModel.new(np.ones((len(usual), 1)), n_ids), tokenizer)
    return model, usual


def fit_model(
    docs: DataFrame, counts: DataFrame, tokenizer: str, n_tokens: int, n_distinct: int, n_docs: int, frequent: int = 131_072, **settings: int
) -> ScoringModel:
    """A model of some texts, from their word counts; see `new_model` and `learn_topics`."""
    model, usual = new_model(counts, tokenizer, n_tokens, n_distinct, n_docs, frequent)
    learn_topics(model, usual, docs, docs, n_docs, **settings)
    return model


def learn_topics(
    model: ScoringModel, usual: np.ndarray, docs: DataFrame, texts: DataFrame, n_docs: int, fit_docs: int = 2000, topics: int = 12, steps: int = 300
) -> None:
    """Count the words of topics in all texts, and train the attention on all of them.

    About `fit_docs` texts, chosen by a hash of their id, give the topics and the
    attention a start, the latter in `steps` steps. texts: what `read_texts` made of
    docs, or docs themselves.
    """
    share = round(1_000_000 * min(1.0, fit_docs / max(n_docs, 1)))
    sampled = F.pmod(F.xxhash64("doc_id", F.lit("model")), F.lit(1_000_000)) < share
    sample = docs.where(sampled).select("doc_id", F.substring("text", 1, _EXCERPT).alias("text")).collect()
    excerpts = [Reading.of(r.text, model.places, model.tokenizer) for r in sorted(sample, key=lambda r: (r.doc_id, r.text or ""))]
    if not excerpts:
        return
    classes = [r.classes for r in excerpts]
    start = topic_ratios(classes, usual, topics)
    by_topic, logs = topic_counts(texts, model.places, start), np.log(start).astype("f4")
    counted = TopicWords.of(by_topic, usual)
    model.attention = AttentionModel.new(counted.ratios, len(model.attention.weights["embed"]))
    lessons = Lessons.of(excerpts, model, logs)
    size = min(len(lessons.read), 256)
    rng = np.random.default_rng(0)
    for step in range(steps):
        at = int(rng.integers(0, len(lessons.read) - size + 1))
        lessons.train(model.attention, slice(at, at + size), counted, 0.02 * (1 - step / steps) + 0.001)
    model.attention.moments.clear()
    model.attention.weights = train_on_all(texts, model, by_topic, logs, usual)


def score_texts(docs: DataFrame, train: DataFrame | Column, tokenizer: str, frequent: int = 131_072, **settings: int) -> DataFrame:
    """Log10 probability of every whole text, by the model and by word shares alone.

    docs: (doc_id, text). train: the texts to learn from, in the same columns, or a
    condition on the doc_id that picks them from docs; then no text is read twice.
    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score). Null and
    empty texts hold one token, their end. Words that never occur in training share
    the weight of one unseen word. Words too rare for the model's own table get
    their counts by a join.
    """
    spark = docs.sparkSession
    chosen = train if isinstance(train, Column) else None
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    train = train.select(F.col("doc_id").cast("long"), "text") if chosen is None else docs.where(chosen)
    path = new_work_dir(spark, "word-counts")
    word_counts(train).write.parquet(path)
    counts = spark.read.parquet(path)
    n_docs = train.count()
    words, n_words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_tokens, n_distinct = n_words + n_docs, words + (n_docs > 0)
    model, usual = new_model(counts, tokenizer, n_tokens, n_distinct, n_docs, frequent)

    def kept(texts: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "read-texts")
        read_texts(texts, model.places, tokenizer).write.parquet(path)
        return spark.read.parquet(path)

    read = kept(docs)
    learn_topics(model, usual, train, kept(train) if chosen is None else read.where(chosen), n_docs, **settings)
    shared = spark.sparkContext.broadcast(model)
    weight = float(np.log10(n_tokens + _SMOOTH * (n_distinct + 1)))
    kinds = {"doc_id": pa.int64(), "word": pa.binary(), "n": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "gain": pa.float64()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = np.append(np.ones(len(model.places)), [float(n_docs > 0), 0.0])
        logs, start = np.append(model.log_counts, 0.0), model.attention.embed(START_IDS)
        frequent = np.concatenate((model.attention.embed(model.subwords), np.zeros((1, len(start)), start.dtype)))

        for held in together(batches):
            classes = [r.classes for r in held]
            x, first, after, used = blocks([model.vectors(held, frequent)], classes, start)
            gains = np.empty(after.shape)
            for at in range(0, len(x), 512):  # with the block before, which the first one reads
                low = max(0, at - 1)
                gains[at : at + 512] = model.attention.gains(x[low : at + 512], first[low : at + 512], after[low : at + 512])[at - low :]
            sizes = np.array([len(c) for c in classes])
            text, words = np.repeat(np.arange(len(held)), sizes), np.concatenate(classes)
            sums = [np.bincount(text, v, len(held)) for v in (known[words], logs[words], np.log10(gains[used]))]
            # one row for the text, under a key that is no word, and one for each rare word
            rare = [Counter(r.rare) for r in held]
            doc_ids = np.array([r.doc_id for r in held], np.int64)
            others = np.zeros(sum(map(len, rare)))
            columns = (
                np.append(doc_ids, np.repeat(doc_ids, [len(c) for c in rare])),
                [*(b" %d" % r.doc_id for r in held), *chain.from_iterable(rare)],
                np.append(sizes - [len(r.rare) for r in held], np.fromiter(chain.from_iterable(c.values() for c in rare), np.int64, len(others))),
                np.append(sums[0], others).astype(np.int64),
                *(np.append(s, others) for s in sums[1:]),
            )
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    scored = read.mapInArrow(score, "doc_id long, word binary, n long, n_known long, base double, gain double")
    counted = counts.withColumnRenamed("n", "c")
    is_text = F.substring("word", 1, 1) == F.lit(b" ")
    c = F.coalesce("c", F.lit(0))
    return (
        scored.join(counted, "word", "left")
        .select(
            "doc_id",
            "n",
            F.when(is_text, F.col("n_known")).otherwise(F.when(c > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.when(is_text, F.col("base")).otherwise(F.col("n") * F.log10(c + _SMOOTH)).alias("base"),
            "gain",
        )
        .groupBy("doc_id")
        .agg(*(F.sum(x).alias(x) for x in ("n", "n_known", "base", "gain")))
        .select(
            "doc_id",
            F.col("n").alias("n_tokens"),
            "n_known",
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n") * weight).alias("base_score"),
            (F.col("base") - F.col("n") * weight + F.col("gain")).alias("score"),
        )
    )
