"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest pivots, nearest first. Near vectors have nearly the same
description, so each vector is posted in the lists of its pivots, pairs are found in the lists
that they share, counted by shared pivots, and verified by their cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.work import stored
from custodia.operators.graph import connected_components

# Pivots: this many times the square root of the number of vectors, so that neither describing
# the vectors nor comparing them within lists grows with the square of the table.
PIVOT_FACTOR = 3
# Pivots in a description, and how many of them a candidate must share. Of 6000 random pairs at a cosine
# of 0.95 in 64 dimensions, at least 99.9 % did in tables of 5 thousand to 100 million vectors.
NEAREST = 12
SHARED = 2
SPREAD = 0.8  # pivots at this cosine or above tell no more than one of them
BLOCK = 1500  # vectors that a task compares with as many others
HOT = 1000  # a group with more than a thousandth of all copies is joined by broadcast; there are fewer than so many


def usable(column: pd.Series) -> np.ndarray:
    """Which vectors can be compared: none that is null, empty or zero or has a null or non-finite component."""
    found = np.zeros(len(column), bool)
    for i, vector in enumerate(column):
        if vector is not None and len(vector):
            x = np.asarray(vector, np.float64)
            found[i] = np.isfinite(x).all() and x.any()
    return found


def unit_vectors(column: pd.Series) -> np.ndarray:
    """Usable vectors of one length, scaled to length 1 in double precision."""
    x = np.array(column.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small components would overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def choose_pivots(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Pivots drawn from the vectors by hash, without those close to an earlier one: copies would
    take each other's place at random. Only as many as the square root asks for are collected."""
    n = max(NEAREST, math.ceil(PIVOT_FACTOR * math.sqrt(vectors.count())))
    rows = vectors.filter(F.size("vector") == dimensions).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toPandas()
    drawn = unit_vectors(rows["vector"])
    apart = [not (drawn[:i] @ drawn[i] >= SPREAD).any() for i in range(len(drawn))]
    return drawn[np.array(apart, bool)]


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``: the numbers of the nearest pivots, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # a few times sqrt(rows) vectors

    def nearest(frames):
        for frame in frames:
            if not len(frame):
                continue
            found = []
            for i in range(0, len(frame), 2000):
                closeness = unit_vectors(frame["vector"].iloc[i:i + 2000]) @ shared.value.T
                k = min(NEAREST, closeness.shape[1])
                best = np.argpartition(-closeness, k - 1, axis=1)[:, :k]
                order = np.argsort(-np.take_along_axis(closeness, best, axis=1), axis=1, kind="stable")
                found += np.take_along_axis(best, order, axis=1).tolist()
            yield frame.assign(pivots=found)

    return vectors.select("vec_id", "copies", "vector").mapInPandas(
        nearest, f"vec_id long, copies long, vector {dict(vectors.dtypes)['vector']}, pivots array<int>")


def forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node of its component."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = first
    return root


def compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks of one pivot's list, or within one. A pair that shares several
    lists counts in the list of its lowest shared pivot, and as often as the other vector has copies."""
    pivot, x, y = (int(group[c].iloc[0]) for c in ("pivot", "x", "y"))
    group = group.sort_values(["block", "vec_id"])
    units, described = unit_vectors(group["vector"]), np.array(group["pivots"].tolist(), np.int32)
    block, ids = group["block"].to_numpy(), group["vec_id"].to_numpy()
    split = int(np.searchsorted(block, x, "right")) if x != y else 0
    rows, columns = (slice(0, split), slice(split, None)) if x != y else (slice(None), slice(None))
    near = units[rows] @ units[columns].T >= threshold
    if x == y:
        np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    own = np.zeros(len(a), bool)
    for i in range(0, len(a), 200_000):
        left, right = described[rows][a[i:i + 200_000]], described[columns][b[i:i + 200_000]]
        common = (left[:, :, None] == right[:, None, :]).any(axis=2)
        lowest = np.where(common, left, np.iinfo(np.int32).max).min(axis=1)
        own[i:i + 200_000] = (common.sum(axis=1) >= min(SHARED, described.shape[1])) & (lowest == pivot)
    a, b = a[own], b[own] + split
    copies = group["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(ids)) + (np.bincount(b, copies[a], len(ids)) if x != y else 0)
    touched = np.flatnonzero(links)
    number = np.zeros(len(ids), np.int64)
    number[touched] = np.arange(len(touched))
    matrix = np.zeros((len(touched), len(touched)), bool)
    matrix[number[a], number[b]] = matrix[number[b], number[a]] = True
    return pd.DataFrame({"vec_id": ids[touched], "n_links": links[touched].astype(np.int64), "root": ids[touched][forest(matrix)]})


def copies_of(units: DataFrame) -> DataFrame:
    """The vectors that occur more than once: vec_id, first (smallest vec_id of the equal ones) and copies."""
    keys = units.select("vec_id", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("k"))
    groups = stored(keys.groupBy("h", "k").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter(
        "copies > 1"), "equal-vectors")
    return with_groups(keys, groups, ["h", "k"]).select("vec_id", "first", "copies")


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows with their group, whose size is in ``copies``. However large a group is, its rows stay spread."""
    size = groups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = F.broadcast(groups.filter(F.col("copies") * HOT > size))
    return rows.join(hot, keys).unionByName(
        rows.join(hot.select(keys), keys, "left_anti").join(groups.filter(F.col("copies") * HOT <= size), keys))


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``.

    ``vectors`` has vec_id and embedding. Returns vec_id, n_links (vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether it is that one). Of a repeated
    vec_id the smallest usable vector counts. Equal vectors are compared once, and links inside a
    list are counted where they are found, so a large group is never written out as pairs.
    Vectors that are null, zero or not finite link with nothing, others with none of another
    length. An empty table gives no rows; other columns are ignored.
    """

    def sift(frames):
        for frame in frames:
            yield frame[usable(frame["vector"])]

    given = vectors.select("vec_id", F.col("embedding").alias("vector"))
    # Vectors travel in the type they came in and are scaled where they are compared.
    units = stored(given.mapInPandas(sift, f"vec_id long, vector {dict(given.dtypes)['vector']}").groupBy("vec_id").agg(
        F.min("vector").alias("vector")), "vectors")
    equal = stored(copies_of(units), "copies")
    single = stored(units.join(equal, "vec_id", "left").filter("first IS NULL OR first = vec_id").select(
        "vec_id", F.coalesce("copies", F.lit(1)).cast("long").alias("copies"), "vector"), "distinct-vectors")
    found = None
    for row in single.select(F.size("vector").alias("n")).distinct().collect():  # one length, unless models are mixed
        links = _links_of(single.filter(F.size("vector") == row.n), row.n, threshold)
        found = links if found is None else found.unionByName(links)
    everyone = vectors.select("vec_id").distinct()
    if found is None:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.lit(True).alias("kept"))
    found = stored(found, "links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = stored(single.select("vec_id", "copies").join(
        found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left").join(
        groups.toDF("vec_id", "label"), "vec_id", "left").select(
        "vec_id", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("label", "vec_id").alias("component_id")), "linked")
    others = with_groups(equal.filter("vec_id <> first").select("vec_id", "first"), linked.filter("copies > 1").select(
        F.col("vec_id").alias("first"), "copies", "n_links", "component_id"), ["first"])
    columns = ["vec_id", "n_links", "component_id"]
    label = F.coalesce("component_id", "vec_id")
    return everyone.join(linked.select(columns).unionByName(others.select(columns)), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), label.alias("component_id"),
        (label == F.col("vec_id")).alias("kept"))


def _links_of(units: DataFrame, dimensions: int, threshold: float) -> DataFrame:
    described = stored(describe(units, choose_pivots(units, dimensions)), "described")
    # Two vectors that share SHARED pivots share one of the lowest NEAREST - SHARED + 1 of either.
    posted = described.withColumn("pivot", F.explode(F.slice(F.sort_array("pivots"), 1, NEAREST - SHARED + 1)))
    blocks = described.select(F.explode(F.slice(F.sort_array("pivots"), 1, NEAREST - SHARED + 1)).alias("pivot")).groupBy(
        "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Block k of a list meets the blocks from 0 to the last, each pair of blocks in a group of its own.
    dealt = posted.join(F.broadcast(blocks), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "pivot", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "vec_id", "copies",
        "vector", "pivots")
    return dealt.groupBy("pivot", "x", "y").applyInPandas(
        lambda group: compare(group, threshold), "vec_id long, n_links long, root long")
