"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores the measurements and one bit
for each failed rule; policies are sets of rules, so a new policy, or the question what a rule
alone removes, needs only the ledger and not the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.words import RollingHash, slices, windows
from custodia.llm.work import texts

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
RUN = 5  # words in a window that may repeat

# Each rule is a condition on the measurements that holds for a document that fails.
# Its place in this list is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "10 * n_capitals > 5 * word_chars",
    "stutters": "100 * n_stutters > 30 * n_words",
}
# Versions of the policy: the rules a document must pass. Published versions don't change.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals", "stutters"),
}


def bits(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def passes(policy: str) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def measure(column: pa.Array) -> list[np.ndarray]:
    """The measurements of each text, in the order of MEASURES."""
    found = []
    for part in slices(column):
        starts, ends, first_word = part.words()
        n_words, rolling = np.diff(first_word), RollingHash(part.data)
        inside = np.zeros(len(part.data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        words = rolling.of(starts, ends)
        doc_of_word, repeated = repeated_runs(words, first_word)
        stutter = (words[1:] == words[:-1]) & (doc_of_word[1:] == doc_of_word[:-1])
        lines, copies = line_counts(part, rolling, starts)
        found.append([n_words, part.count(in_word & ((part.data & 0xC0) != 0x80)), part.count(SYMBOLS[part.data]),
                      copies, np.bincount(doc_of_word[repeated], minlength=len(part)), lines,
                      part.count(CAPITALS[part.data]), np.bincount(doc_of_word[1:][stutter], minlength=len(part))])
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(MEASURES)


def twice(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have their value again in the same document, and which are not its first."""
    order = np.lexsort((value, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (value[order][1:] == value[order][:-1])
    again, later = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    again[order[1:][same]] = again[order[:-1][same]] = later[order[1:][same]] = True
    return again, later


def repeated_runs(hashes: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document of each word, and whether it lies in a run of words that its document has twice."""
    doc_of_word = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
    runs, first_run = windows(hashes, first_word, RUN)
    doc_of_run = np.repeat(np.arange(len(first_run) - 1), np.diff(first_run))
    again, _ = twice(doc_of_run, runs)
    at = (np.arange(len(runs)) - first_run[doc_of_run] + first_word[doc_of_run])[again]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + RUN, -1)
    return doc_of_word, np.cumsum(covered[:-1]) > 0


def line_counts(part, rolling: RollingHash, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier line."""
    breaks = np.flatnonzero(part.data == ord("\n"))
    begin = np.sort(np.concatenate((part.offsets[:-1], breaks + 1)), kind="stable")
    doc = np.searchsorted(part.offsets[1:], begin, "right")
    # A line end that closes a text opens no line in the next one, but an empty one in its own.
    end = np.sort(np.concatenate((part.offsets[1:], breaks)), kind="stable")
    has_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, doc = begin[has_word], end[has_word], doc[has_word]
    _, later = twice(doc, rolling.of(begin, end))
    return np.bincount(doc, minlength=len(part)), np.bincount(doc[later], minlength=len(part))


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of each whole text, and ``failed``: the bits of the rules it fails.

    A null or empty text has no words. A repeated row gets a row each, an empty table gives no
    rows, and other columns are ignored.
    """

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x.astype(np.int64)) for x in measure(batch.column(1)))],
                ["doc_id", *MEASURES])

    rows = texts(docs).mapInArrow(measured, ", ".join(f"{c} long" for c in ["doc_id", *MEASURES]))
    failed = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failed", reduce(Column.bitwiseOR, failed).cast("long"))


def ablations(rules_ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail nothing else (``only``: they
    would stay if the rule went) and that the whole policy keeps."""
    failed = F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])))
    masks = rules_ledger.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).alias("bit"))
                               for r in POLICIES[policy]]))

    def n(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return masks.select("*", rule.alias("r")).groupBy("r.rule").agg(
        n(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
        n(F.col("failed") == F.col("r.bit")).alias("only"), n(F.col("failed") == 0).alias("kept"))
