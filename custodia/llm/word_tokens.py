"""Token ids of a vocabulary that drops white space, with a cache of words.

Such a tokenizer never joins text across a space or line end, so a text's ids are those of the
runs between them, one after the other. Each distinct run is encoded once per worker. Ids are
kept as little-endian unsigned 32-bit bytes.
"""

from __future__ import annotations

import os
import re
from functools import cache

from tokenizers import Tokenizer

from custodia.llm.tokens import byte_letters, little_endian

TOKENIZER_FILE = "word_bpe_49k.json"
# Words kept per worker before the cache starts anew, and the longest one kept; this only saves time.
CACHE_WORDS = 1_000_000
CACHED_LENGTH = 64
# Latin-1 letters and at most one comma or full stop: the tokenizer lower-cases the letters and
# splits off the mark, so its model can encode each without the splitter.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


def default_word_tokenizer_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Words(dict):
    """Word -> its ids as bytes, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.marks = {m: self.whole(m) for m in ("", ",", ".")}

    def whole(self, word: str) -> bytes:
        return little_endian(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if not (plain := PLAIN.fullmatch(word)):
            ids = self.whole(word)
        elif plain[1].islower() and not plain[2]:
            ids = little_endian([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))])
        else:
            ids = self[plain[1].lower()] + self.marks[plain[2]]
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def words(path: str) -> Words:
    """The worker's cache for one vocabulary file."""
    return Words(path)
