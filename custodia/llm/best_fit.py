"""Packing documents into as few token sequences as best-fit decreasing needs, over the whole corpus.

Best-fit decreasing takes the longest pieces first and puts each into the fullest sequence that
still has room. Its course depends only on how many pieces there are of each length, and lengths
are at most that of a sequence. So the driver plans from these counts alone, in runs: equal pieces
that go into equally full sequences are placed at once, with the same result as one by one. Then
each piece looks up its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.word_tokens import words
from custodia.llm.work import stored, texts

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class RoomTree:
    """Counts of open sequences by the room left in them, as a segment tree."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += n
            node //= 2

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open sequence has."""
        node = need + self.leaves
        while not self.open[node]:
            while node % 2:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
            if not node & (node - 1):  # stepped over the right edge of the tree
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size`` tokens.

    Each row is a run of equal pieces: length, rank of its first piece, first sequence, pieces put
    into each sequence, and offset of the first one there. Rows ascend by length and rank. Their
    number depends on ``size`` and not on the number of pieces.
    """
    tree, runs = RoomTree(size), defaultdict(list)  # room -> runs of sequences (first, how many)
    made, placed = 0, []

    def leave_open(room: int, first: int, n: int) -> None:
        if room and n:
            runs[room].append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left, room = counts[length] - rank, tree.tightest(length)
            if room is None:
                room, first, n = size, made, -(-left // (size // length))
                made += n
            else:
                first, n = runs[room].pop()
                tree.add(room, -n)
            each = room // length
            whole, rest = divmod(min(left, n * each), each)
            placed.append((length, rank, first, each, size - room))
            rank += whole * each + rest
            leave_open(room - each * length, first, whole)
            leave_open(room - rest * length, first + whole, int(rest > 0))
            used = whole + int(rest > 0)
            leave_open(room, first + used, n - used)
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Pieces of every document, each with its rank among those of its length from the same task."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder, seen, part = words(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    ids_here = ids[at:at + 4 * size]
                    length = len(ids_here) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(ids_here), part, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return texts(docs).mapInArrow(cut, f"{PIECES}, part long, nth long")


def pack_tightly(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document in as few sequences of ``size`` tokens as best-fit decreasing needs.

    Returns a row per piece: doc_id, piece (from 0), start (ids before it in its document),
    length, ids_crc32, sequence_id (gapless from 0) and offset (ids before it in its sequence).
    ``end_id`` follows each document. Only longer documents are cut, into full sequences and a
    rest. Null and empty texts are one ``end_id``; a repeated row is packed again; an empty table
    gives no rows. Other columns are ignored.
    """
    pieces = stored(cut_pieces(docs, tokenizer, size, end_id), "pieces")
    totals = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, size)
    # One ascending key for length and rank; ranks are below 2**48.
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (np.asarray(batch.column(i)) for i in (3, 5))
            run = np.searchsorted(keys, length << 48 | rank, "right") - 1
            _, first_rank, first, each, offset = places[run].T
            nth = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first + nth // each), pa.array(offset + nth % each * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"{PIECES}, sequence_id long, offset long")
