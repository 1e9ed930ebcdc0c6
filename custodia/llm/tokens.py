"""Exact byte-level BPE token ids with a cache of pieces.

The split pattern of byte-level BPE never joins text across a single space that follows a
visible character: the space opens the next piece. So a text is cut before those spaces and
before line ends, and each distinct piece is encoded once per worker. Ids are kept as little-endian unsigned 32-bit
bytes, which is also the form their checksums are taken over.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces kept per worker before the cache starts anew (about 250 bytes each); it only saves time.
CACHE_PIECES = 1_000_000
# Latin letters and at most one comma or full stop: the split pattern gives exactly the word,
# with the space before it, and the mark, so the model can encode each without the splitter.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([,.]?)")
OPENING_SPACE = re.compile(r" (?=\S)")


class Unsplittable(Exception):
    """White space meets white space, so the text can't be cut at every space and line end."""


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible letter: printable Latin-1 characters stand
    for themselves, the other bytes take the letters from U+0100 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class Pieces(dict):
    """Piece of text -> its ids as bytes, filled on demand. A piece is what follows a space, up to
    the next space or line end, and stands for both; or a line end and what follows it."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.marks = {m: self.whole(m) for m in ",."} | {"": b""}

    def whole(self, text: str) -> bytes:
        return little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if plain := PLAIN.fullmatch(piece):
            word, mark = plain.groups()
            ids = self.get(word)
            if ids is None:
                shown = f" {word}".encode().decode("latin-1").translate(self.letters)
                ids = little_endian([t.id for t in self.model.tokenize(shown)])
            ids += self.marks[mark]
        elif piece[:1] == "\n" and not piece[1:2].isspace() and len(piece) > 1:
            ids = self.whole(piece)
        elif not piece or piece[0].isspace():
            raise Unsplittable
        else:
            ids = self.whole(f" {piece}")
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        try:
            if " \n" in text:
                raise Unsplittable
            first, *rest = text.replace("\n", " \n").split(" ")
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except Unsplittable:
            first, *rest = OPENING_SPACE.split(text)
            return self.whole(first) + b"".join([self.whole(f" {x}") if "\n" in x else self[x] for x in rest])


def little_endian(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


@cache
def pieces(path: str) -> Pieces:
    """The worker's cache for one vocabulary file."""
    return Pieces(path)
