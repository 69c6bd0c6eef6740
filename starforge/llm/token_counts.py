"""Count byte-level BPE tokens of texts, with a shortcut for whole tokens.

A text is first split into words, numbers, marks and white space. Many of these
are vocabulary strings that the merge rules turn back into themselves, which is
proved once for the whole vocabulary; they count as one token without any
merging. Only the rest is merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.bytelevel import from_byte_letters, to_byte_letters

#: How byte-level BPE splits a text before merging: contractions, words, numbers, marks, white space.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Between a word and the white space after it, a text can be cut without changing its split.
_CUT = regex.compile(r"(?<=\S)(?=\s)")
_PIECE = 1 << 20
_MEMO = 400_000
#: Longer strings hardly ever come again; remembering them would fill the memory.
_MEMO_LETTERS = 64


class TokenCounter(dict):
    """Tokens of each split string; whole tokens are known, others are merged and remembered up to a bound."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        super().__init__(self.whole_tokens())
        self.bound = len(self) + _MEMO

    def whole_tokens(self) -> dict[str, int]:
        """Vocabulary strings that are one split string and that merging gives back as one token."""
        found = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            try:
                text = from_byte_letters(token).decode("utf-8")
            except (KeyError, UnicodeDecodeError):
                continue
            if _SPLIT.fullmatch(text) and [t.id for t in self.tokenizer.model.tokenize(token)] == [number]:
                found[text] = 1
        return found

    def __missing__(self, part: str) -> int:
        n = len(self.tokenizer.model.tokenize(to_byte_letters(part)))
        if len(part) <= _MEMO_LETTERS:
            if len(self) >= self.bound:
                self.clear()
                self.update(self.whole_tokens())
            self[part] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count as one each."""
        total, parts = 0, [text]
        for special in self.special:
            split = [part.split(special) for part in parts]
            total += sum(len(s) - 1 for s in split)
            parts = [x for s in split for x in s]
        for part in parts:
            at = 0
            while at < len(part):
                cut = _CUT.search(part, at + _PIECE) if len(part) - at > _PIECE else None
                end = cut.start() if cut else len(part)
                total += sum(map(self.__getitem__, _SPLIT.findall(part, at, end) if not cut else _SPLIT.findall(part[at:end])))
                at = end
        return total


@cache
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def byte_tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in `folder`, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            n_bytes, n_tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for k, text in enumerate(batch["text"]):
                if value := text.as_py():
                    n_bytes[k], n_tokens[k] = len(value.encode("utf-8")), counter.count(value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
