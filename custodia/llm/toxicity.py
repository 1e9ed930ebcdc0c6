"""Toxic spans tagged by a linear-chain conditional random field.

Labels mark whole documents, so the labelled tokens come first: the fewest word features that
explain the toxic documents and are absent from clean ones mark their tokens. The field is then
fitted to these tokens. It sees a word and its first letters, so it also finds inflected and
compound forms that no labelled document holds. Marginals from the forward-backward pass give
the offending spans and the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.words import RollingHash, slices, windows
from custodia.llm.work import stored, text_ids, texts, with_texts

# Labelled documents of each class that the field is fitted on, drawn by hash, and their largest
# size. Fitting happens on Spark's driver and these bound its memory.
TRAIN_DOCUMENTS = 2500
TRAIN_BYTES = 20_000
PREFIXES = (4, 5, 6)  # bytes
EVIDENCE = 3  # toxic documents that a feature must explain
PURITY = 0.95  # of a feature's documents, at equal class sizes
CHANCE = 0.01  # features of one frequency that may seem toxic by chance
STEPS, STEP, DECAY = 300, 0.2, 1e-3

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


@dataclass
class Tokens:
    """Words of several texts: byte ranges, features (0: none) and words before each text."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    first: np.ndarray


def tokenize(part) -> Tokens:
    start, end, first = part.words(NOT_LETTERS)
    rolling = RollingHash(part.data, fold_case=True)
    features = [rolling.of(start, end)]
    for k in PREFIXES:
        long_enough = end - start >= k
        features.append(np.where(long_enough, rolling.of(start, np.minimum(start + k, end)) ^ np.uint64(k), 0))
    return Tokens(start, end, np.stack(features, axis=1), first)


@dataclass
class Field:
    """Sorted features with the weights they give to the toxic tag, its bias, and the bonus for
    two toxic words in a row."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    chain: float

    def emissions(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each word, and whether it has a known feature."""
        total, known = np.full(len(tokens.start), self.bias), np.zeros(len(tokens.start), bool)
        if len(self.features):
            for column in tokens.features.T:
                at = np.minimum(np.searchsorted(self.features, column), len(self.features) - 1)
                same = self.features[at] == column
                total += np.where(same, self.weights[at], 0)
                known |= same
        return total, known


def marginals(emission: np.ndarray, chain: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and that it and the next one both are.

    The forward and backward messages of all texts are refined together until they stand still;
    what a word far away adds fades out within a few refinements.
    """
    n = len(emission)
    if not n:
        return np.zeros(0), np.zeros(0)
    own, bonus = np.exp(np.clip(emission, -30, 30)), np.exp(chain)
    starts = first[:-1][first[:-1] < first[1:]]
    ends = first[1:][first[:-1] < first[1:]] - 1

    def refined(update):
        message = np.ones(n)
        while True:
            following = update(message)
            if np.abs(following / message - 1).max() < 1e-9:
                return following
            message = following

    def forward(message):  # odds from the words before
        odds = np.concatenate(([0], own[:-1] * message[:-1]))
        odds[starts] = 0
        return (1 + bonus * odds) / (1 + odds)

    def backward(message):  # odds from the words after
        odds = np.concatenate((own[1:] * message[1:], [0]))
        odds[ends] = 0
        return (1 + bonus * odds) / (1 + odds)

    before, after = refined(forward), refined(backward)
    odds = own * before * after
    here, there = own * before, np.concatenate((own[1:] * after[1:], [0]))
    there[ends] = 0
    return odds / (1 + odds), here * there * bonus / (1 + here + there + here * there * bonus)


def toxic_features(column: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Features that mark the toxic words of the toxic texts: those that are toxic beyond chance, and
    the smallest set, chosen greedily, that explains the other toxic texts."""
    own = [np.unique(tokens.features[a:b]) for part in slices(column) for tokens in [tokenize(part)]
           for a, b in zip(tokens.first[:-1], tokens.first[1:], strict=True)]
    pair_text = np.repeat(np.arange(len(own), dtype=np.int32), [len(x) for x in own])
    names, pair_feature = np.unique(np.concatenate(own or [np.zeros(0, np.uint64)]), return_inverse=True)
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    count = [np.bincount(pair_feature[toxic[pair_text] == t], minlength=len(names)) for t in (False, True)]
    share = count[1] / n_toxic / np.maximum(1e-12, count[1] / n_toxic + count[0] / n_clean)
    usable = (count[1] >= EVIDENCE) & (share >= PURITY) & (names != 0)
    open_pairs = toxic[pair_text] & usable[pair_feature]
    pair_text, pair_feature = pair_text[open_pairs], pair_feature[open_pairs]
    # Features that so many toxic texts can't share by chance are toxic even where others explain
    # their texts. Chance: every text with the feature falls among the toxic ones.
    total = count[0] + count[1]
    as_common = len(names) - np.searchsorted(np.sort(total), total)
    chosen = usable & (count[0] == 0) & (
        count[1] * np.log(n_toxic / (n_toxic + n_clean)) + np.log(np.maximum(1, as_common)) < np.log(CHANCE))
    left = ~np.isin(pair_text, pair_text[chosen[pair_feature]])
    pair_text, pair_feature = pair_text[left], pair_feature[left]
    while len(pair_text):
        explains = np.bincount(pair_feature, minlength=len(names))
        best = int(np.argmax(explains))
        if explains[best] < EVIDENCE:
            break
        chosen[best] = True
        left = ~np.isin(pair_text, pair_text[pair_feature == best])
        pair_text, pair_feature = pair_text[left], pair_feature[left]
    return names[chosen]


def tagged(column: pa.Array, toxic: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice of the texts: the features of its words, their texts, and whether they are toxic."""
    for part in slices(column):
        tokens = tokenize(part)
        text = np.repeat(np.arange(part.first, part.first + len(part)), np.diff(tokens.first))
        yield tokens.features, text, np.isin(tokens.features, marks).any(axis=1) & toxic[text]


def without_copies(column: pa.Array) -> np.ndarray:
    """Texts that share none of a few sampled runs of words with an earlier one. A group of copies
    would make each of its words look common."""
    seen, kept, number = set(), [], 0
    for part in slices(column):
        start, end, first = part.words(NOT_LETTERS)
        runs, first = windows(RollingHash(part.data, fold_case=True).of(start, end), first, 5)
        for a, b in zip(first[:-1], first[1:], strict=True):
            own = {int((runs[a:b] * np.uint64(k)).min()) for k in (1, 3, 5, 7)} if b > a else set()
            if not own & seen:
                kept.append(number)
            seen |= own
            number += 1
    return np.array(kept, np.int64)


def fit_field(column: pa.Array, toxic: np.ndarray) -> Field:
    """Fit the field to labelled texts by gradient ascent on the likelihood of their tags.

    Texts are read slice by slice, so memory holds the words of one slice and not those of all texts.
    """
    kept = without_copies(column)
    column, toxic = column.take(pa.array(kept)), toxic[kept]
    marks = toxic_features(column, toxic)
    n_words, found = 0, [np.zeros(1, np.uint64)]
    for own, _, tags in tagged(column, toxic, marks):
        n_words += len(tags)
        found.append(np.unique(own[tags]))
    features = np.unique(np.concatenate(found))[1:]  # without 0, which stands for no feature
    # No word without a known feature is tagged, so the likeliest bias follows from their number.
    field = Field(features, np.zeros(len(features)), -float(np.log(2 * n_words + 2)), 0.0)
    if not len(features):
        return field
    # Only words with a known feature and their neighbours move the weights.
    moving, before = [], 0
    for own, text, tags in tagged(column, toxic, marks):
        at = np.minimum(np.searchsorted(features, own), len(features) - 1)
        known = features[at] == own
        near = known.any(axis=1)
        near = (near | np.append(near[1:], False) | np.append(False, near[:-1])[:len(near)])
        moving.append((before + np.flatnonzero(near), text[near], at[near], known[near], tags[near]))
        before += len(near)
    place, text, at, known, tags = (np.concatenate(x) for x in zip(*moving, strict=True))
    breaks = np.flatnonzero((np.diff(place) > 1) | (np.diff(text) > 0)) + 1
    first = np.concatenate(([0], breaks, [len(place)]))
    both = tags[:-1] & tags[1:]
    both[breaks - 1] = False
    slopes = np.full(len(features) + 1, 1e-8)
    for _ in range(STEPS):
        p, pair = marginals(field.bias + np.where(known, field.weights[at], 0).sum(axis=1), field.chain, first)
        miss = np.broadcast_to((tags - p)[:, None], at.shape)
        slope = np.append(np.bincount(at[known], miss[known], len(features)) - DECAY * field.weights,
                          both.sum() - pair.sum() - field.chain)
        slopes += slope**2  # steps shrink where the slope has been steep
        field.weights += 10 * STEP * slope[:-1] / np.sqrt(slopes[:-1])
        field.chain += STEP * slope[-1] / np.sqrt(slopes[-1])
    return field


def learn(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit on labelled documents. ``labels`` has doc_id and toxic (1: toxic, 0: clean, null: unknown)."""
    known = stored(text_ids(docs).filter(F.col("n_bytes").between(1, TRAIN_BYTES)).join(
        labels.select("doc_id", F.col("toxic").alias("label")).filter("label IN (0, 1)"), "doc_id")
        .select("doc_id", "version", "label", F.xxhash64("doc_id").alias("draw")).distinct(), "labelled")
    clean, toxic = (known.filter(F.col("label") == k).orderBy("draw", "doc_id", "version").limit(TRAIN_DOCUMENTS)
                    for k in (0, 1))
    rows = with_texts(docs, clean.unionByName(toxic)).toArrow().sort_by(
        [(c, "ascending") for c in ("label", "draw", "doc_id", "version")]).combine_chunks()
    text = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit_field(text, rows.column("label").to_numpy() == 1)


def score(docs: DataFrame, field: Field, *keep: str) -> DataFrame:
    """Tag every whole text. Returns doc_id, the columns in ``keep`` (``text`` may be one), score (the
    probability that a word with a known feature is toxic; others would only add up with the length of the text) and spans (byte ranges of words that are likelier toxic than
    not, neighbours joined). Null and empty texts score 0; repeated rows are scored again."""

    def tag(batches):
        for batch in batches:
            scores, spans = [], []
            for part in slices(batch.column("text")):
                tokens = tokenize(part)
                emission, known = field.emissions(tokens)
                p, _ = marginals(emission, field.chain, tokens.first)
                clean = np.concatenate(([0], np.cumsum(np.where(known, np.log1p(-np.minimum(p, 1 - 1e-12)), 0))))
                scores.append(-np.expm1(clean[tokens.first[1:]] - clean[tokens.first[:-1]]))
                own = [[] for _ in range(len(part))]
                hits = np.flatnonzero(p >= 0.5)
                text = np.searchsorted(tokens.first, hits, "right") - 1
                for i, t in zip(hits.tolist(), text.tolist(), strict=True):
                    start, stop = (int(x[i] - part.offsets[t]) for x in (tokens.start, tokens.end))
                    if own[t] and own[t][-1]["word"] == i - 1:
                        own[t][-1] |= {"stop": stop, "word": i}
                    else:
                        own[t].append({"start": start, "stop": stop, "word": i})
                spans += [[{"start": s["start"], "stop": s["stop"]} for s in x] for x in own]
            found = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(c) for c in keep), pa.array(found),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
                ["doc_id", *keep, "score", "spans"])

    rows = texts(docs, *(c for c in keep if c != "text"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(tag, ", ".join(["doc_id long", *(f"`{c}` {kinds[c]}" for c in keep), "score double",
                                           "spans array<struct<start: int, stop: int>>"]))
