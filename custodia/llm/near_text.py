"""Near-duplicate documents: MinHash signatures joined through an inverted index of coordinates.

Documents are posted under each (coordinate, value) of their signature. A pair is a candidate if
enough coordinates collide, so each document needs to be looked up only under the rarest of its
shared coordinates (its prefix) and skips the common ones. Candidates are confirmed on the full
sets of word shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.words import RollingHash, mixed, slices, windows
from custodia.llm.work import stored, texts
from custodia.operators.graph import connected_components

WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 48
# Colliding coordinates that make a candidate. A pair at the similarity above has 36 on average
# with a deviation of 3, so about one such pair in 50,000 falls short.
MATCHES = 24
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 1 << 63, (COORDINATES, 1), dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words is one shingle."""
    for part in slices(column):
        starts, ends, first_word = part.words()
        words = RollingHash(part.data, fold_case=True).of(starts, ends)
        shingles, first = windows(words, first_word, WORDS)
        for i in range(len(part)):
            own = shingles[first[i]:first[i + 1]]
            few = words[first_word[i]:first_word[i + 1]]
            if not len(own) and len(few):
                own = mixed(np.array([hash(tuple(few.tolist())) & (1 << 63) - 1], np.uint64))
            yield np.unique(own)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the fixed permutations, as 31-bit numbers."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 8192):
        np.minimum(least, ((shingles[i:i + 8192] ^ FLIPS) * FACTORS).min(axis=1), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets, null for an empty one) and signature."""

    def sign(batches):
        for batch in batches:
            sizes, ids, signed = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signed.append(signature(shingles))
            values = pa.array(np.concatenate(signed) if signed else np.zeros(0, np.int32))
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(offsets, values)], ["doc_id", "n_shingles", "set_id", "signature"])

    return texts(docs).mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def postings(sets: DataFrame) -> DataFrame:
    """(coordinate, doc, collisions): where each document must be looked up to meet all its
    candidates, and how many coordinates collide with its own in all documents together.

    Coordinates are taken from the rarest to the most common. Two documents that share MATCHES
    of them share one that has fewer than MATCHES shared coordinates after it in either's order.
    """
    posted = sets.select("doc", F.posexplode("signature").alias("k", "value")).select(
        "doc", (F.col("value").cast("long") * COORDINATES + F.col("k")).alias("coordinate"))
    shared = posted.groupBy("coordinate").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = posted.join(shared, "coordinate").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("n", "coordinate"))).alias("ranked"), F.sum("n").alias("collisions"))
    prefix = F.slice("ranked", F.lit(1), F.size("ranked") - MATCHES + 1)
    return ranked.filter(F.size("ranked") >= MATCHES).select(
        F.explode(prefix["coordinate"]).alias("coordinate"), "doc", "collisions")


def collide(a: str, b: str) -> Column:
    """Whether enough coordinates of two signatures are equal."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) >= MATCHES


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc and shingles: the whole set of each document in ``wanted``."""

    def collect(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(1)))
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc", "shingles"])

    return texts(docs).join(wanted.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
        collect, "doc long, shingles array<long>")


def similar(both: Column, x: Column, y: Column) -> Column:
    """Whether sets of sizes ``x`` and ``y`` with ``both`` shared elements are similar enough."""
    return 100 * both >= SIMILAR_PERCENT * (x + y - both)


def confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures collide and whose full shingle sets are similar enough."""
    signed = sets.select("doc", "signature")
    likely = stored(pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
                    .filter(collide("sa", "sb")).select("a", "b"), "candidates")
    both = F.size(F.array_intersect("x", "y"))
    return likely.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b").filter(
        similar(both, F.size("x"), F.size("y"))).select("a", "b")


def undecided(lists: DataFrame, groups: DataFrame, full: DataFrame) -> DataFrame:
    """Members (coordinate, doc, label, size, common) of posting lists that span several groups, if
    they may be similar to others of their list.

    ``common`` counts the shingles that any other document of these lists has. It bounds the
    similarity of a document to any other of its list, which has at least the size of the
    smallest: most copies with many edits drop out here, without a comparison.
    """
    members = lists.select("coordinate", "doc").join(groups.toDF("doc", "label"), "doc", "left").select(
        "coordinate", "doc", F.coalesce("label", "doc").alias("label"))
    mixed = members.groupBy("coordinate").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y")
    members = stored(members.join(mixed.select("coordinate"), "coordinate"), "mixed-lists")
    open_sets = full.join(members.select("doc").distinct(), "doc")
    own = open_sets.select("doc", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).filter("n = 1").groupBy("doc").agg(F.count("n").alias("own"))
    sizes = open_sets.select("doc", F.size("shingles").alias("size")).join(own, "doc", "left").select(
        "doc", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    sized = stored(members.join(sizes, "doc"), "bounds")
    smallest = sized.groupBy("coordinate").agg(F.min("size").alias("smallest"))
    return stored(sized.join(smallest, "coordinate").filter(
        similar(F.col("common"), F.col("size"), F.greatest("common", "smallest"))).drop("smallest"), "undecided")


def spokes(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each list's members with its most central one, which most coordinates of
    other documents collide with: often the original of all copies."""
    hub = F.max(F.struct("collisions", F.xxhash64("coordinate", "doc").alias("order"), "doc"))["doc"]
    return lists.join(lists.groupBy("coordinate").agg(hub.alias("hub")), "coordinate").filter("doc <> hub").select(
        F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()


def across(able: DataFrame, full: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that share a list but no group.

    All tests are part of the join, so only similar pairs are ever made. Of the lists that a pair
    shares, the first one tests it.
    """
    posted = able.groupBy("doc").agg(F.collect_set("coordinate").alias("posted"))
    sets = able.select("coordinate", "doc", "label", "size", "common").join(posted.join(full, "doc"), "doc")
    x, y = sets.alias("x"), sets.alias("y")

    def both(column: str) -> Column:
        return F.array_intersect(f"x.{column}", f"y.{column}")

    sizes = F.col("x.size"), F.col("y.size")
    return x.join(y, (F.col("x.coordinate") == F.col("y.coordinate")) & (F.col("x.label") < F.col("y.label"))
                  & similar(F.least("x.common", "y.common"), *sizes)
                  & (F.array_min(both("posted")) == F.col("x.coordinate"))
                  & similar(F.size(both("shingles")), *sizes)).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked through pairs of similar texts.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (whether the
    document is that one). Equal sets are compared once. Each posting list is first linked to its
    most central member; only documents that this leaves in different groups and that may still be
    similar are then compared with each other. So a large group of copies costs one comparison for
    each document and list. Null, empty and wordless texts stand alone; rows that repeat a doc_id
    are repeated; an empty table gives no rows; other columns are ignored.
    """
    signed = stored(signatures(docs), "signatures")
    sets = stored(signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "set_id", F.col("first.doc_id").alias("doc"), "first.signature"), "sets")
    lists = stored(postings(sets), "postings")

    full = stored(full_sets(docs, lists), "shingles")

    links = stored(confirmed(spokes(lists), sets, full), "links")
    groups = connected_components(links)
    more = stored(across(undecided(lists, groups, full), full), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = sets.select("set_id", "doc").join(groups.toDF("doc", "label"), "doc", "left").select(
        "set_id", F.coalesce("label", "doc").alias("label"))
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"),
        (F.coalesce("label", "doc_id") == F.col("doc_id")).alias("kept"))
