"""Removal of repeated passages by induced sorting of sampled suffixes.

A byte is removed if a string of LENGTH bytes around it starts anywhere else as well. To find
those strings, suffixes are sorted as in induced suffix sorting, outside memory:

1. Sample. Each string of LENGTH bytes picks one suffix that starts in its first half: the one
   whose first bytes, just over half of LENGTH, hash lowest. Equal strings pick the same one, at
   the same distance. A sampled suffix is named by those bytes. Names that occur once are dropped
   with all strings that picked them, which is most of a corpus.
2. Sort. Where a name has different surroundings, one suffix of each kind goes through Spark's
   sort, which spills to disk, and comes back with the length of the prefix that it shares with
   the one before it.
3. Induce. From the order of the sampled suffixes follows the order of the strings that start
   1, 2, 3 ... bytes before them: they are dealt by the byte in front, and keep their order. The
   shared prefix of two of them is the shortest one between them. A string repeats if it shares
   LENGTH bytes with a neighbour.

Runs of words are sampled in the same way, with words in place of bytes. They are few enough for
those around a name with different surroundings to be compared one by one, by their hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.words import RollingHash, slices
from custodia.llm.work import stored, texts

LENGTH = 400
REACH = LENGTH // 2  # starts that share a sample lie less than this before it
# Suffixes of one name that a task sorts together. Larger groups are split by their strings.
GROUP_ROWS = 50_000
BATCH_ROWS = 40_000
SAMPLES = "doc_id long, at int, near int, far int, name long, around long"
SPANS = "doc_id long, span struct<start: int, stop: int>"


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text, position, nearest and farthest start that picks it, name and hash of all its strings.

    ``data`` holds bytes or hashes of words; ``length`` and all positions count these.
    """
    reach = length // 2
    gram = length - reach + 1
    n_grams = len(data) - gram + 1
    if n_grams < reach:
        return (np.zeros(0, np.int64),) * 6
    rolling = RollingHash(data)
    position = np.arange(n_grams)
    names = rolling.of(position, position + gram)
    # The position in the low bits settles ties for the leftmost and comes out with the minimum.
    order = (names & np.uint64(0xFFFFFFFF << 32)) | position.astype(np.uint64)
    blocks = np.full(-(-n_grams // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n_grams] = order
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n_grams - reach + 1)
    picked = (np.minimum(behind[starts], ahead[starts + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets[1:], starts, "right")
    inside = starts + length <= offsets[text + 1]
    starts, picked, text = starts[inside], picked[inside], text[inside]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    new = np.concatenate(([True], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(starts)])) - 1
    at, text, begin, end = picked[first], text[first], starts[first], starts[last]
    return (text, at - offsets[text], at - end, at - begin, names[at].view(np.int64),
            rolling.of(begin, end + length).view(np.int64))


def samples(docs: DataFrame) -> DataFrame:
    def sample(batches):
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                text, at, near, far, name, around = sampled_suffixes(part.data, part.offsets)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + part.first)), *(pa.array(x.astype(np.int32)) for x in (at, near, far)),
                     pa.array(name), pa.array(around)], ["doc_id", "at", "near", "far", "name", "around"])

    return texts(docs).mapInArrow(sample, SAMPLES)


def induced_repeats(name: np.ndarray, left: np.ndarray, right: np.ndarray, near: np.ndarray,
                    far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances of the strings that occur in more than one row of a name.

    Rows come sorted by name and right context. ``left`` holds the bytes before each suffix,
    nearest first, ``right`` those from it on.
    """
    same = np.concatenate((right[1:] == right[:-1], np.zeros((max(0, len(right) - 1), 1), bool)), axis=1)
    shared = np.concatenate(([-1], np.where(name[1:] == name[:-1], np.argmin(same, axis=1), -1)))
    rows = np.arange(len(name))
    group = np.cumsum(np.concatenate(([True], name[1:] != name[:-1])))
    found = []
    for distance in range(REACH):
        if distance:  # deal the rows of each group by the next byte to the left
            key = group * 256 + left[rows, distance - 1]
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate(([True], key[order][1:] != key[order][:-1]))
            between = np.stack((order[:-1] + 1, order[1:] + 1), axis=1)
            between = np.where(fresh[1:, None], [0, 1], between)  # any valid range: not used
            least = np.minimum.reduceat(np.append(shared, 0), between.ravel())[::2] if len(order) > 1 else []
            shared = np.concatenate(([-1], np.where(fresh[1:], -1, least)))
            rows, group = rows[order], np.cumsum(fresh)
        follows = shared >= 0
        linked = follows | np.append(follows[1:], False)
        repeated = shared >= LENGTH - distance
        repeated |= np.append(repeated[1:], False)
        hit = rows[repeated]
        hit = hit[(near[hit] <= distance) & (distance <= far[hit])]
        found.append((hit, np.full(len(hit), distance)))
        rows, group, shared = rows[linked], group[linked], shared[linked]
        if not len(rows):
            break
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def spans_of_mixed_names(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Repeated strings around names whose surroundings differ. ``kinds``: one suffix of each kind,
    ``once`` if there is no other like it, ``split`` if its name has too many for one task."""
    wanted = kinds.groupBy("doc_id").agg(F.collect_list(F.struct("name", "at", "near", "far", "once", "split")).alias("own"))
    row = "name binary, right binary, left binary, doc_id long, at int, near int, far int, once boolean, split boolean"

    def context(batches):
        for batch in batches:
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, out = text.encode(), []
                for s in own:
                    at, name = s["at"], s["name"].to_bytes(8, "big", signed=True)
                    if s["split"]:  # each string by itself
                        for d in range(s["near"], s["far"] + 1):
                            string = hashlib.blake2b(data[at - d:at - d + LENGTH], digest_size=16).digest()
                            out.append((string, b"", b"", doc_id, at, d, d, s["once"], True))
                    else:
                        out.append((name, data[at:at - s["near"] + LENGTH], data[at - s["far"]:at][::-1],
                                    doc_id, at, s["near"], s["far"], s["once"], False))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.binary()] * 3 + [pa.int64()] + [pa.int32()] * 3
                                                    + [pa.bool_()] * 2, strict=True)],
                    ["name", "right", "left", "doc_id", "at", "near", "far", "once", "split"])

    found = stored(texts(docs).join(wanted, "doc_id").select("doc_id", "text", "own").mapInArrow(context, row), "contexts")

    def induce(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH_ROWS:  # whole names only; the last may go on
                table = pa.Table.from_batches(held).combine_chunks()
                names = table.column("name").to_pylist()
                cut = next((i for i in range(len(names) - 1, 0, -1) if names[i] != names[i - 1]), 0)
                if cut:
                    yield from repeats(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from repeats(pa.Table.from_batches(held))

    def padded(column, width):
        return np.array([x.ljust(width, b"\0") for x in column.to_pylist()], f"V{width}").view(np.uint8).reshape(-1, width)

    def repeats(table):
        if not len(table):
            return
        near, far, at = (table.column(c).to_numpy() for c in ("near", "far", "at"))
        name = padded(table.column("name"), 8).copy().view(">i8").ravel()
        row, distance = induced_repeats(name, padded(table.column("left"), REACH), padded(table.column("right"), LENGTH),
                                        near, far)
        once = table.column("once").to_numpy(zero_copy_only=False)[row]
        row, distance = row[once], distance[once]
        start = at[row] - distance
        order = np.lexsort((start, row))  # neighbouring starts of one suffix make one span
        row, start = row[order], start[order]
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))[:len(row)])
        stop = start[np.append(new[1:], len(row))[:len(new)] - 1] + LENGTH
        spans = pa.StructArray.from_arrays([pa.array(start[new].astype(np.int32)), pa.array(stop.astype(np.int32))],
                                           ["start", "stop"])
        ids = table.column("doc_id").combine_chunks().take(pa.array(row[new]))
        yield pa.RecordBatch.from_arrays([ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, spans],
                                         ["doc_id", "span"])

    sorted_suffixes = found.filter("not split").repartition("name").sortWithinPartitions("name", "right").mapInArrow(
        induce, SPANS)
    strings = found.filter("split")
    again = strings.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    start = F.col("at") - F.col("near")
    return sorted_suffixes.unionByName(strings.filter("once").join(again, "name").select(
        "doc_id", F.struct(start.alias("start"), (start + LENGTH).alias("stop")).alias("span")))


def compared(sampled: DataFrame, *place: str) -> tuple[DataFrame, DataFrame]:
    """Suffixes whose surroundings occur again, and one suffix of each kind (name, the columns in
    ``place``, ``once`` if there is no other like it) where a name has different surroundings."""
    # Tables of names are written before they are joined: Spark splits a frequent name over several
    # tasks only if the join's inputs aren't aggregated in the same stage.
    named = stored(sampled.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("mixed")).filter("n > 1"), "names")
    repeated = stored(sampled.join(named.select("name", "mixed"), "name"), "repeated-suffixes")
    kinds = stored(repeated.groupBy("name", "around").agg(
        F.count(F.lit(1)).alias("n"), F.max("mixed").alias("mixed"),
        F.min(F.struct("doc_id", *place)).alias("first")), "kinds")
    return (repeated.join(kinds.filter("n > 1").select("name", "around"), ["name", "around"]),
            kinds.filter("mixed").select("name", "first.*", (F.col("n") == 1).alias("once")))


def repeated_spans(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """doc_id and span (start, stop) of repeated strings; spans may overlap."""
    whole, mixed = compared(stored(samples(docs), "suffixes"), "at", "near", "far")
    whole = whole.select("doc_id", F.struct((F.col("at") - F.col("far")).alias("start"),
                                            (F.col("at") - F.col("near") + LENGTH).alias("stop")).alias("span"))
    crowded = stored(mixed.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > group_rows).select(
        "name", F.lit(True).alias("split")), "crowded-names")
    mixed = mixed.join(crowded, "name", "left").withColumn("split", F.coalesce("split", F.lit(False)))
    return whole.unionByName(spans_of_mixed_names(docs, mixed))


def repeated_word_spans(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and span (start, stop, in bytes) of runs of ``words`` words that occur twice, whatever
    space is between the words; spans may overlap."""

    def sample(batches):
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                begin, end, first = part.words()
                text, at, near, far, name, around = sampled_suffixes(RollingHash(part.data).of(begin, end), first, words)
                at = at + first[text]
                start, stop = begin[at - far] - part.offsets[text], end[at - near + words - 1] - part.offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + part.first)), pa.array(start.astype(np.int32)),
                     pa.array(stop.astype(np.int32)), pa.array(name), pa.array(around)],
                    ["doc_id", "start", "stop", "name", "around"])

    whole, mixed = compared(stored(texts(docs).mapInArrow(
        sample, "doc_id long, start int, stop int, name long, around long"), "word-suffixes"), "start", "stop")
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "stop", "once")).alias("own"))

    def single_runs(batches):
        for batch in batches:
            owns = batch.column("own").to_pylist()
            for part in slices(batch.column("text")):
                begin, end, _ = part.words()
                rolling = RollingHash(RollingHash(part.data).of(begin, end))
                own = owns[part.first:part.first + len(part)]
                text = np.repeat(np.arange(len(part)), [len(x) for x in own])
                name, start, stop, once = (np.array([s[c] for x in own for s in x]) for c in ("name", "start", "stop", "once"))
                low = np.searchsorted(begin, start + part.offsets[text])
                n = np.searchsorted(end, stop + part.offsets[text]) - words + 2 - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(name, n)), pa.array(rolling.of(at, at + words).view(np.int64)),
                     batch.column("doc_id").take(pa.array(text + part.first)),
                     pa.array((begin[at] - part.offsets[text]).astype(np.int32)),
                     pa.array((end[at + words - 1] - part.offsets[text]).astype(np.int32)), pa.array(np.repeat(once, n))],
                    ["name", "run", "doc_id", "start", "stop", "once"])

    runs = stored(texts(docs).join(wanted, "doc_id").select("doc_id", "text", "own").mapInArrow(
        single_runs, "name long, run long, doc_id long, start int, stop int, once boolean"), "word-runs")
    again = stored(runs.groupBy("name", "run").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name", "run"),
                   "repeated-runs")
    span = F.struct("start", "stop").alias("span")
    return whole.select("doc_id", span).unionByName(runs.filter("once").join(again, ["name", "run"]).select("doc_id", span))


def repeated_bytes(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and n_repeated: bytes that lie in runs of ``words`` words which occur twice in the corpus.

    Documents without such a run give no row.
    """
    merge = """aggregate(array_sort(collect_set(span)), named_struct('n', 0L, 'stop', 0), (a, s) -> named_struct(
        'n', a.n + greatest(0, s.stop - greatest(a.stop, s.start)), 'stop', greatest(a.stop, s.stop)), a -> a.n)"""
    return repeated_word_spans(docs, words).groupBy("doc_id").agg(F.expr(merge).alias("n_repeated"))


def remove_repeats(docs: DataFrame, *keep: str, decode: bool = False, words: int | None = None) -> DataFrame:
    """Cut every byte covered by a string of LENGTH bytes that occurs twice in the corpus, and with
    ``words`` also every run of that many words that does.

    Texts are judged as UTF-8 bytes on the input, never across documents. Returns doc_id, the
    columns in ``keep``, n_bytes, spans (maximal removed runs as start and stop) and kept (the
    remaining bytes, or with ``decode`` the text without cut-up characters). Null and empty texts have nothing to remove. ``doc_id`` must be unique;
    an empty table gives no rows.
    """
    spans = repeated_spans(docs)
    if words:
        spans = spans.unionByName(repeated_word_spans(docs, words))
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("found"))

    def cut(batches):
        for batch in batches:
            kept, merged, sizes = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
                data, runs = text.encode(), []
                for span in found or ():
                    if runs and span["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["start"], r["stop"])), len(data)]
                left = [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept.append("".join(x.decode(errors="ignore") for x in left) if decode else b"".join(left))
                merged.append(runs)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(c) for c in keep), pa.array(sizes, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(kept, pa.string() if decode else pa.binary())], ["doc_id", *keep, "n_bytes", "spans", "kept"])

    rows = texts(docs, *keep).join(spans, "doc_id", "left")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(cut, ", ".join(
        ["doc_id long", *(f"`{c}` {kinds[c]}" for c in keep), "n_bytes long",
         "spans array<struct<start: int, stop: int>>", f"kept {'string' if decode else 'binary'}"]))
