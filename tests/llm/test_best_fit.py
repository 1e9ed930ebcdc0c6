"""Tight packing against placing pieces one by one, on texts invented for the test."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from custodia.llm.best_fit import RoomTree, pack_tightly, plan
from custodia.llm.word_tokens import default_word_tokenizer_path, words

ODD = ["", " ", "one", "a  b", " a", "x\n y", "it's 'll DON'T", "tab\t b", "ß É, ü. 1a 2,3", "<|endoftext|> x", "e ́é",
       "wide　space  b", "\x1c a \x1cb \x85 c   d", "名前 は 何\n名前", "#$% | a", "\x00 \x00", "ΟΔΟΣ ΟΔΟΣ.", "İ İ"]


@cache
def tokenizer():
    found = Tokenizer.from_file(default_word_tokenizer_path())
    found.encode_special_tokens = True
    return found


def encode(text):
    return tokenizer().encode(text, add_special_tokens=False).ids


def one_by_one(lengths, size):
    """Rooms left once each piece, longest first, went into the fullest sequence that takes it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        room = min(fits, default=size)
        if fits:
            rooms.remove(room)
        rooms.append(room - length)
    return Counter(rooms)


def test_words_give_the_tokenizers_ids():
    r = random.Random(4)
    for text in [*ODD, *("".join(r.choice("aB .,\n\t'É1 ́Σ") for _ in range(200)) for _ in range(200))]:
        assert np.frombuffer(words(default_word_tokenizer_path()).encode(text), "<u4").tolist() == encode(text), repr(text)


@pytest.mark.parametrize("size", [1, 2, 7, 8, 13])
def test_tightest_room(size):
    tree = RoomTree(size)
    r, rooms = random.Random(size), []
    for _ in range(50):
        rooms.append(r.randint(1, size))
        tree.add(rooms[-1], 1)
        if len(rooms) > 2:
            tree.add(rooms.pop(r.randrange(len(rooms))), -1)
        for need in range(1, size + 1):
            assert tree.tightest(need) == min((x for x in rooms if x >= need), default=None)


@pytest.mark.parametrize("seed", range(40))
def test_planned_runs_equal_placing_pieces_one_by_one(seed):
    r = random.Random(seed)
    size = r.choice([5, 16, 33, 100])
    lengths = [min(size, int(r.paretovariate(0.7))) if seed % 2 else r.randint(1, size) for _ in range(r.randrange(1, 400))]
    counts, filled = Counter(lengths), defaultdict(list)
    rows = plan(counts, size).tolist()
    ends = [b[1] if b[0] == a[0] else counts[a[0]] for a, b in zip(rows, [*rows[1:], [0, 0]], strict=True)]
    for (length, rank, first, each, offset), end in zip(rows, ends, strict=True):
        for i in range(end - rank):
            filled[first + i // each].append((offset + i % each * length, length))
    assert Counter(length for held in filled.values() for _, length in held) == counts
    for held in filled.values():
        starts = np.cumsum([0, *(length for _, length in sorted(held))])
        assert [at for at, _ in sorted(held)] == starts[:-1].tolist() and starts[-1] <= size
    assert sorted(filled) == list(range(len(filled)))
    assert Counter(size - sum(n for _, n in held) for held in filled.values()) == one_by_one(lengths, size)


def test_documents_are_packed_whole_and_tightly(spark, make_docs):
    r = random.Random(5)
    docs = dict(enumerate([*ODD, *("word " * r.randrange(90) for _ in range(300)), "long " * 1000]))
    rows = pack_tightly(make_docs(docs, [(1000, None), (1001, "again"), (1001, "again")]), default_word_tokenizer_path(), 64).collect()
    ids = {k: [*encode(v), 0] for k, v in docs.items()} | {1000: [0], 1001: [*encode("again"), 0]}
    pieces = [(k, i, at, part) for k, v in [*ids.items(), (1001, ids[1001])]
              for i, at in enumerate(range(0, len(v), 64)) if (part := v[at:at + 64])]
    assert sorted((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in rows) == sorted(
        (k, i, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for k, i, at, part in pieces)
    held = defaultdict(list)
    for p in rows:
        held[p.sequence_id].append((p.offset, p.length))
    for parts in held.values():
        starts = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == starts[:-1].tolist() and starts[-1] <= 64
    assert len(held) == one_by_one([len(p) for *_, p in pieces], 64).total()


def test_an_empty_table_is_packed_into_nothing(make_docs):
    assert pack_tightly(make_docs({}), default_word_tokenizer_path()).collect() == []
