"""The letters that byte-level BPE vocabularies write for the 256 byte values.

Printable Latin-1 characters stand for themselves; the other bytes get the
letters from U+0100 on, in order.
"""

from __future__ import annotations

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_LETTERS = {b: 256 + k for k, b in enumerate(_OTHERS)}
_BYTES = {chr(_LETTERS.get(b, b)): b for b in range(256)}


def to_byte_letters(text: str) -> str:
    """Write the UTF-8 bytes of a text in vocabulary letters."""
    return text.encode("utf-8").decode("latin-1").translate(_LETTERS)


def from_byte_letters(token: str) -> bytes:
    """The bytes of a vocabulary string."""
    return bytes(_BYTES[c] for c in token)
