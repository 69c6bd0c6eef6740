"""Small made-up documents and vectors for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, root string"
_STEMS = {
    "en": "the of and tion er ing house river stone light walk green under over".split(),
    "de": "der die und ung schaft haus fluss stein licht gehen grün über unter ß".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(_STEMS[lang]) + rng.choice(_STEMS[lang]) for _ in range(n))


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Rows of SCHEMA: prose, copies, a shared passage, and odd texts. The last two columns only clash in name."""
    rng = random.Random(seed)
    shared = sentence(rng, "en", 30)
    texts: list[tuple[str | None, str | None]] = []
    for k in range(n):
        lang = "de" if k % 3 == 0 else "en"
        text = sentence(rng, lang, rng.randint(1, 120))
        if k % 7 == 0:
            text = f"{text}\n{shared} {sentence(rng, lang, 5)}"
        if k % 11 == 0 and k:
            text = texts[k // 2][0]
        texts.append((text, None if k % 13 == 0 else lang))
    # made up for the tests: null, empty and white-space texts, repeats, marks only, long runs, mixed white space
    odd = [None, "", " \t\n", "!!! ??? 123", "a" * 400, "a" * 300, "Word", "wörd ÉTÉ ñ   x", "a  b\t\tc\r\nd 's I'll", "<|endoftext|> end", "漢字 かな 🙂🙂", "x " * 3000]
    texts += [(t, None) for t in odd]
    sources = ["b", "a", None, "b", "b"]
    return [(k, t, lang, sources[k % 5], None if t is None else len(t), "clash", None) for k, (t, lang) in enumerate(texts)]
