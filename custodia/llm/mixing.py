"""Mixing a corpus to target weights with soft domain membership.

A classifier learned from a labelled table gives every document a probability for each domain,
so a document of mixed content counts towards several. Distributed least squares by projected
gradient then finds how often each document must be used for the expected tokens of the domains
to meet their targets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.quality import repeated_runs
from custodia.llm.words import RollingHash, slices
from custodia.llm.work import stored, text_ids, texts, with_texts

# Labelled documents that the classifier is fitted on, drawn by hash. Only their features, 258
# numbers each, are collected.
TRAIN_DOCUMENTS = 10_000
STEPS, DECAY = 400, 1e-5
CLOSE = 1e-4  # of the total tokens: how near the totals must come to their targets
ROUNDS = 50  # between tests whether the totals still move
UNTOUCHED = 0.05  # thinning keeps documents whose rate is this near 1


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its features: the shares of the 256 bytes, as roots, and
    of repeated words and stutters."""
    counts, rows = [], []
    for part in slices(column):
        start, end, first = part.words()
        words = RollingHash(part.data).of(start, end)
        doc, repeated = repeated_runs(words, first)
        stutter = np.concatenate(([False], (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])))[:len(words)]
        n = np.maximum(1, np.diff(first))
        shares = np.stack([np.bincount(part.data[a:b], minlength=256) / max(1, b - a)
                           for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)])
        rows.append(np.column_stack((np.sqrt(shares), np.bincount(doc[repeated], minlength=len(part)) / n,
                                     np.bincount(doc[stutter], minlength=len(part)) / n)))
        counts.append(np.diff(first))
    return (np.concatenate(counts), np.concatenate(rows)) if rows else (np.zeros(0, np.int64), np.zeros((0, 258)))


@dataclass
class Domains:
    """A softmax classifier over standardised features."""

    names: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        logits = np.column_stack(((x - self.mean) / self.scale, np.ones(len(x)))) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(x: np.ndarray, labels: list[str]) -> Domains:
    names, number = np.unique(labels, return_inverse=True)
    found = Domains(names.tolist(), x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros((x.shape[1] + 1, len(names))))
    scaled = np.column_stack(((x - found.mean) / found.scale, np.ones(len(x))))
    truth, slopes = np.eye(len(names))[number], 1e-8
    for _ in range(STEPS):
        slope = scaled.T @ (truth - found.posteriors(x)) / len(x) - DECAY * found.weights
        slopes = slopes + slope**2  # steps shrink where the slope has been steep
        found.weights += 0.1 * slope / np.sqrt(slopes)
    return found


def learn_domains(docs: DataFrame, labels: DataFrame) -> Domains:
    """Fit the classifier. ``labels`` has doc_id and domain; rows with a null domain are left out."""

    def describe(batches):
        for batch in batches:
            _, x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(x.tolist(), pa.list_(pa.float64()))],
                                             ["domain", "x"])

    drawn = text_ids(docs).join(labels.select("doc_id", "domain").dropna(), "doc_id").select(
        "doc_id", "version", "domain").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "version", "domain").limit(
        TRAIN_DOCUMENTS)
    rows = with_texts(docs, drawn).select("text", "domain").mapInArrow(
        describe, "domain string, x array<double>").toArrow()
    if not len(rows):
        raise ValueError("no labelled document to learn the domains from")
    return fit_domains(np.array(rows.column("x").to_pylist()), rows.column("domain").to_pylist())


def memberships(docs: DataFrame, domains: Domains) -> DataFrame:
    """doc_id, n_tokens (words) and posteriors, in the order of the classifier's names."""

    def predict(batches):
        for batch in batches:
            n, x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n.astype(np.int64)),
                 pa.array(domains.posteriors(x).tolist(), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "posteriors"])

    return texts(docs).mapInArrow(predict, "doc_id long, n_tokens long, posteriors array<double>")


def totals(members: DataFrame, weight: Column, k: int) -> np.ndarray:
    """Expected tokens of each domain when each document counts ``weight`` times."""
    row = members.agg(*[F.coalesce(F.sum(weight * F.col("n_tokens") * F.col("posteriors")[i]), F.lit(0.0))
                        for i in range(k)]).first()
    return np.array(row, float)


def rate_after(steps: list[np.ndarray]) -> Column:
    """Each document's rate after some gradient steps from 1, kept from going below zero."""
    if not steps:
        return F.lit(1.0)
    given = F.array(*[F.array(*[F.lit(float(v)) for v in s]) for s in steps])
    return F.aggregate(given, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(members: DataFrame, targets: np.ndarray) -> Column:
    """Nonnegative rates at which the expected tokens of the domains come closest to ``targets``.

    Each step needs only the domain totals, so documents never leave their tasks. The totals are
    weighted by the inverse of their second moments, which makes a full step safe, and a
    document's step depends on its posteriors and not on its length.
    """
    k = len(targets)
    moments = members.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("posteriors")[i] * F.col("posteriors")[j]), F.lit(0.0))
                            for i in range(k) for j in range(k)]).first()
    inverse = np.linalg.pinv(np.array(moments, float).reshape(k, k), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    last = np.inf
    while True:
        miss = totals(members, rate_after(steps), k) - targets
        size = float(np.abs(miss).sum())
        if size <= CLOSE * max(1.0, targets.sum()):
            return rate_after(steps)
        if len(steps) % ROUNDS == ROUNDS - 1:  # targets that no rates reach
            if size > 0.99 * last:
                return rate_after(steps)
            last = size
        steps.append(inverse @ miss)


def mixture(docs: DataFrame, domains: Domains, weights: dict[str, float], budget: float | None = None) -> DataFrame:
    """How often to use each document so that the domains' tokens are in proportion to ``weights``.

    ``budget`` is the total of expected tokens, by default that of the corpus. Returns doc_id,
    n_tokens, posteriors, rate and copies: the rate rounded up or down by the hash of doc_id, so that
    it holds on average. Wordless texts count no tokens. Domains without a weight get none; weights
    that name no known domain raise an error.
    """
    members = stored(memberships(docs, domains), "memberships")
    wanted = np.array([weights.get(name, 0.0) for name in domains.names])
    if not wanted.sum() > 0:
        raise ValueError(f"no weight is given for any of the domains {list(domains.names)}")
    total = totals(members, F.lit(1.0), len(wanted)).sum() if budget is None else budget
    return with_copies(members.withColumn("rate", fit_rates(members, wanted / wanted.sum() * total)))


def with_copies(rated: DataFrame) -> DataFrame:
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def thinned(docs: DataFrame, domains: Domains, shares: dict[str, float]) -> DataFrame:
    """Keep about the given share of each domain's expected tokens, and all of the other domains'.

    Returns the rows of ``docs``, each as often as its rate says. Rates near 1 count as 1, so that
    documents of the other domains aren't dropped for a trace of a thinned one.
    """
    members = stored(memberships(docs, domains), "memberships")
    share = np.array([shares.get(name, 1.0) for name in domains.names])
    present = totals(members, F.lit(1.0), len(share))
    copies = "copies"
    while copies in docs.columns:
        copies += "_"
    rated = members.withColumn("rate", fit_rates(members, present * share)).withColumn(
        "rate", F.when(F.abs(F.col("rate") - 1) <= UNTOUCHED, 1.0).otherwise(F.col("rate")))
    used = with_copies(rated).groupBy("doc_id").agg(F.max("copies").alias(copies))
    return docs.join(used.filter(F.col(copies) > 0), "doc_id").withColumn(
        copies, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)
