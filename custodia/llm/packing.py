"""Packing documents into fixed windows of tokens by best fit, longest pieces first."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.tokens import pieces
from custodia.llm.work import stored, texts

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# Pieces that one task packs together: enough that its last, part-filled windows don't matter.
PIECES_PER_BIN = 25_000


class OpenWindows:
    """Open windows by the room left in them, with a segment tree over the amounts of room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)  # windows below each node of the tree
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += n
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.by_room[room].append(window)
            self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, with its room."""
        node = need + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:  # climb until a right sibling has windows
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; ``lengths`` must descend and not exceed ``size``."""
    windows, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_windows, made = OpenWindows(size), 0
    for i, length in enumerate(lengths.tolist()):
        found = open_windows.take_tightest(length)
        if found is None:
            found, made = (made, size), made + 1
        windows[i], offsets[i] = found[0], size - found[1]
        open_windows.put(found[0], found[1] - length)
    return windows, offsets


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Pieces of every document: full windows first, then what is left. The last id is ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = pieces(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.encode(text) + end
                rows += [(doc_id, at // 4, len(part := ids[at:at + 4 * size]) // 4, zlib.crc32(part), len(ids) // 4)
                         for at in range(0, len(ids), 4 * size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts(docs).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of every document into windows of ``size`` tokens.

    Returns a row per piece: doc_id, start (ids before it in its document), length, ids_crc32,
    doc_tokens, sequence_id and offset (ids before it in its window). Pieces are dealt at random
    to bins of bounded size; within a bin the longest go first, each into the window that it
    fills best. Null and empty texts are one ``end_id``; a repeated row is packed again; an
    empty table gives no rows. Other columns are ignored.
    """
    cut = stored(cut_documents(docs, tokenizer, size, end_id), "pieces")
    bins = max(1, round(cut.count() / PIECES_PER_BIN))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        window, offset = best_fit(group["length"].to_numpy(), size)
        return group.assign(sequence_id=(group["bin"].to_numpy() << 32) + window, offset=offset).drop(columns="bin")

    return (cut.withColumn("bin", F.pmod(F.xxhash64("doc_id", "start"), F.lit(bins)))
            .groupBy("bin").applyInPandas(place, f"{PIECES}, sequence_id long, offset long"))
