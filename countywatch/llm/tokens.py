"""Token ids of whole texts, encoded piece by piece with a bounded cache.

A byte-pair tokenizer never merges across the places where it splits a text
into words, so a text can be cut there, each distinct piece encoded once and
the ids put together again. A piece that is one plain word goes straight to
the tokenizer's merge model; the steps before it would not change or split it.
Texts whose white space is irregular (where a cut could change the split) are
encoded in long stretches instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# Pieces in each of the cache's two generations, about 50 MB each. When the
# young one is full it becomes the old one, so frequent pieces stay.
CACHED_PIECES = 250_000
STRETCH = 100_000  # characters of an irregular text that are encoded at once, about

# No word goes on over white space, so every text may be cut before it.
_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def _plain_letters() -> dict[str, str]:
    """Letters up to U+00FF as byte-level vocabularies write them: a letter for each byte of UTF-8.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    written = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join([written[b] for b in c.encode()]) for c in map(chr, range(256)) if c.isalpha()}


_LETTERS = _plain_letters()
_SPACE = "\u0120"  # how a byte-level vocabulary writes a space


def _regular(text: str) -> bool:
    """Single spaces and newlines only, none at either end, nothing unprintable."""
    return not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or text[0] in " \n" or text[-1] in " \n") and text.replace("\n", "").isprintable()


def _stretches(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > STRETCH:
        cut = _CUT.search(text, at + STRETCH)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class PieceEncoder:
    """Encode texts to little-endian unsigned 32-bit ids, as bytes.

    ``keeps_space`` tells whether the tokenizer's ids keep the white space
    (byte-level vocabularies) or drop it along with the case of letters.
    Strings of special tokens within a text get their special ids, as the
    tokenizers library does by default.
    """

    def __init__(self, tokenizer_file: str, keeps_space: bool, cached_pieces: int = CACHED_PIECES):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._keeps_space = keeps_space
        self._limit = cached_pieces
        self._known = _Pieces(self._learn)

    def _learn(self, piece: str) -> bytes:
        """A letter and a closing stop or comma never merge, so ``word,`` is put together from ``word`` and ``,``."""
        if piece[-1:] in (",", ".") and piece[-2:-1].isalpha():
            return self._known[piece[:-1]] + self._known[piece[-1]]
        if self._keeps_space:
            before, word = (_SPACE, piece[1:]) if piece[:1] == " " else ("", piece)
        else:
            before, word = "", piece.lower()
        if word.isalpha():
            try:
                letters = word if word.isascii() else "".join([_LETTERS[c] for c in word])
                return b"".join([t.id.to_bytes(4, "little") for t in self._merge(before + letters)])
            except KeyError:  # a letter beyond U+00FF
                pass
        return self._encode(piece)

    def _encode(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; null counts as empty."""
        if not text:
            return b""
        if not _regular(text):
            return b"".join(map(self._encode, _stretches(text)))
        if self._keeps_space:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        else:
            pieces = text.replace("\n", " ").split(" ")
        if len(self._known) > self._limit:
            self._known = self._known.next_generation()
        return b"".join(map(self._known.__getitem__, pieces))


class _Pieces(dict):
    """Ids by piece. A new generation takes over what it needs from the one before."""

    def __init__(self, learn, before: dict | None = None):
        super().__init__()
        self._learn, self._before = learn, before or {}

    def __missing__(self, piece: str) -> bytes:
        found = self._before.get(piece)
        if found is None:
            found = self._learn(piece)
        self[piece] = found
        return found

    def next_generation(self) -> _Pieces:
        self._before = {}
        return _Pieces(self._learn, self)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, keeps_space: bool) -> PieceEncoder:
    """The encoder of this worker process; its tasks share the vocabulary and the cache."""
    return PieceEncoder(tokenizer_file, keeps_space)
