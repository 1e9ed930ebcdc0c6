"""Text operators against plain versions of the same rules, on texts invented for the test."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from custodia.llm import near_text, packing, quality, sharding, suffixes, token_files
from custodia.llm.tokens import default_tokenizer_path, pieces
from custodia.llm.work import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", " ", "one", "a  b", " a", "a ", "x\n y", "x \ny", "it's 'll don't", "tab\t b", "a\n\n\nb c", "\na\n", "ß é, ü. 1a 2,3",
       "<|endoftext|> x", "wide\u3000space \u00a0b", "\x1c a \x1cb \x85 c   d", "名前 は 何\n名前 は 何", "#$% | a", "\x00 \x00"]


def prose(r, n, alphabet="abcdefg éß\n"):
    return "".join(r.choice(alphabet) for _ in range(n))


def encode(text):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_tokenizers_ids():
    r = random.Random(1)
    for text in [*ODD, *(prose(r, 300, "ab .,\n\t'é1\u00a0") for _ in range(200))]:
        assert np.frombuffer(pieces(default_tokenizer_path()).encode(text), "<u4").tolist() == encode(text), repr(text)


def test_token_files_round_trip(spark, make_docs):
    docs = {3 * i - 9: t for i, t in enumerate([*ODD, "word " * 3000])}
    path = new_folder(spark, "tokens")
    token_files.write_token_files(make_docs(docs, [(1000, None)]), path, default_tokenizer_path())
    rows = sorted(token_files.read_token_files(spark, path).collect())
    assert [r.doc_id for r in rows] == sorted([*docs, 1000])
    start = 0
    for row in rows:
        assert row.tokens == [*encode(docs.get(row.doc_id, "")), 0]
        assert (row.start, row.n_tokens) == (start, len(row.tokens))
        start += row.n_tokens
    sums = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
    assert {r.doc_id: r.ids_crc32 for r in sums} == {r.doc_id: checksum(r.tokens) for r in rows}


def test_packing_places_every_token_once_and_fills_windows(spark, make_docs):
    r = random.Random(2)
    docs = dict(enumerate([*ODD, *(prose(r, r.randrange(400)) for _ in range(300))]))
    rows = packing.pack(make_docs(docs, [(1000, None), (1001, "again"), (1001, "again")]), default_tokenizer_path(), size=64)
    by_doc, by_window = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows.collect():
        by_doc[row.doc_id].append(row)
        by_window[row.sequence_id].append(row)
    for doc_id, text in docs.items():
        ids, at = [*encode(text), 1], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), checksum(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    assert len(by_doc[1000]) == 1 and len(by_doc[1001]) == 2
    for parts in by_window.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    used = sum(p.length for parts in by_window.values() for p in parts)
    assert used > 0.97 * 64 * len(by_window)


def test_best_fit_takes_the_tightest_window():
    windows, offsets = packing.best_fit(np.array([7, 6, 3, 3, 1]), 10)
    assert windows.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 6, 9]


def plain_measures(text):
    words = WORD.findall(text)
    runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measurements_match_a_plain_count(make_docs):
    r = random.Random(3)
    texts = [*ODD, "one two three four five six seven\n" * 3, "a b\na b\na b ", *(prose(r, 200, "ab \n") for _ in range(80))]
    rows = quality.ledger(make_docs(dict(enumerate(texts)), [(1000, None)])).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] if row.doc_id < 1000 else ""
        want = plain_measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, repr(text)
        assert bool(row.failed & 1) == (want[0] < 10) and bool(row.failed & 2) == (100 * want[4] > 20 * want[0])


def test_ablations_count_from_the_ledger(spark):
    masks = [0, 0, 1, 2, 3, 4]
    ledger = spark.createDataFrame([(m,) for m in masks], "failed long")
    got = {r.rule: (r.failed, r.only, r.kept) for r in quality.ablations(ledger, "base").collect()}
    assert got == {"few_words": (2, 1, 3), "repeated_words": (2, 1, 3)}


def test_shards_are_even_gapless_and_keep_equal_texts_together(make_docs):
    r = random.Random(4)
    docs = {i: prose(r, r.randrange(2000)) for i in range(3000)} | {i: "the same long text " * 20 for i in range(3000, 4500)}
    docs |= {5000: "x" * 9000, 5001: "twin" * 40, 5002: "twin" * 40, 5003: ""}
    large = range(7000, 7100)  # a quarter of a shard
    docs |= dict.fromkeys(large, "a group that fits into a shard " * 40)
    rows = sharding.shard(make_docs(docs, [(6000, None)]), shards=8).collect()
    assert {x.doc_id: (x.size, x.text_crc32) for x in rows} == {
        k: (len(v.encode()) + 16, zlib.crc32(v.encode())) for k, v in (docs | {6000: ""}).items()}
    size, slots = collections.Counter(), collections.defaultdict(list)
    for x in rows:
        size[x.shard] += x.size
        slots[x.shard].append(x.slot)
    assert len(size) == 8 and max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    at = {x.doc_id: x.shard for x in rows}
    assert at[5001] == at[5002] and len({at[i] for i in large}) == 1


def plain_removal(docs):
    width, seen = suffixes.LENGTH, collections.Counter()
    data = {k: t.encode() for k, t in docs.items()}
    for d in data.values():
        seen.update(d[i:i + width] for i in range(len(d) - width + 1))
    kept = {}
    for k, d in data.items():
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = True
        kept[k] = bytes(np.frombuffer(d, np.uint8)[~gone])
    return kept


@pytest.mark.parametrize("group_rows", [suffixes.GROUP_ROWS, 3])
def test_repeated_passages_match_brute_force(make_docs, monkeypatch, group_rows):
    monkeypatch.setattr(suffixes.repeated_spans, "__defaults__", (group_rows,))
    r = random.Random(5)
    passages, docs = [prose(r, n) for n in (390, 399, 400, 401, 450, 700, 1500)], {}
    for i in range(50):
        docs[i] = prose(r, r.randrange(900)) + "".join(
            r.choice(passages)[r.choice([0, 0, r.randrange(50)]):] + prose(r, r.randrange(300)) for _ in range(r.randrange(4)))
    for i in range(50, 75):
        edited = list(passages[6])
        for _ in range(3):
            edited[r.randrange(len(edited))] = r.choice("XYZ")
        docs[i] = "".join(edited)
    docs |= dict(enumerate(["x" * 1000, "ab" * 700, "", docs[5], "q" * 400, "q" * 399, "z" * 401], 100))
    rows = suffixes.remove_repeats(make_docs(docs, [(1000, None)]), "name").collect()
    assert {x.doc_id: bytes(x.kept) for x in rows} == plain_removal(docs) | {1000: b""}


def test_repeated_runs_of_words_match_brute_force(make_docs):
    r, width = random.Random(7), 51
    def words(n):
        return ["".join(r.choice("abcé") for _ in range(r.randrange(1, 6))) for _ in range(n)]
    passages, docs = [words(n) for n in (50, 51, 52, 60, 90)], {}
    for i in range(60):
        parts = [words(r.randrange(60))]
        for _ in range(r.randrange(3)):
            parts += [r.choice(passages)[r.choice([0, 0, r.randrange(9)]):], words(r.randrange(1, 40))]
        docs[i] = "".join(w + r.choice([" ", " ", "\n", "  "]) for p in parts for w in p)
    docs |= {100: "a " * 51, 101: "b " * 52, 102: "", 103: " ".join(passages[1])}
    found, seen = {k: [m.span() for m in WORD.finditer(t)] for k, t in docs.items()}, collections.Counter()
    runs = {k: [tuple(docs[k][a:b] for a, b in at[i:i + width]) for i in range(len(at) - width + 1)] for k, at in found.items()}
    for own in runs.values():
        seen.update(own)
    wanted = {}
    for k, text in docs.items():
        gone = {j for i, run in enumerate(runs[k]) if seen[run] > 1 for j in range(found[k][i][0], found[k][i + width - 1][1])}
        wanted[k] = "".join(c for j, c in enumerate(text) if j not in gone)
    rows = suffixes.remove_repeats(make_docs(docs, [(1000, None)]), decode=True, words=width).collect()
    assert {x.doc_id: x.kept for x in rows} == wanted | {1000: ""}
    lost = {k: len(docs[k].encode()) - len(left.encode()) for k, left in wanted.items()}
    assert {x.doc_id: x.n_repeated for x in suffixes.repeated_bytes(make_docs(docs), width).collect()} == {
        k: n for k, n in lost.items() if n}


def plain_groups(docs):
    sets = {}
    for k, text in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in docs}
    for a in docs:  # ascending, so the smallest number of each group wins
        for b in docs:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return sets, group


def test_near_duplicates_match_all_pairs(make_docs):
    r = random.Random(6)
    words = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    docs = {}
    for i in range(40):
        base = [r.choice(words) for _ in range(r.randrange(30, 300))]
        for j in range(r.randrange(1, 9)):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 40)):
                copy[r.randrange(len(copy))] = r.choice(words)
            docs[50 * i + j] = r.choice([" ", "\n", "\t "]).join(copy)
    docs |= dict(enumerate([*ODD, "Two Words", "two  words", "two words more"], 5000))
    sets, group = plain_groups(docs)
    rows = near_text.near_duplicates(make_docs(docs, [(9000, None)])).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in docs} | {9000: (0, 9000, True)}


def test_empty_tables_give_no_rows(spark, make_docs):
    docs = make_docs({1: "a"}).filter("doc_id < 0")
    tokenizer, path = default_tokenizer_path(), new_folder(spark, "none")
    token_files.write_token_files(docs, path, tokenizer)
    for result in (token_files.read_token_files(spark, path), packing.pack(docs, tokenizer), sharding.shard(docs),
                   quality.ledger(docs), suffixes.remove_repeats(docs), near_text.near_duplicates(docs)):
        assert result.count() == 0
