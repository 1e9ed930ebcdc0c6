"""Sharding a corpus by vector bin packing: bytes, tokens and rows are balanced together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.work import stored

ROW_OVERHEAD = 16
# Groups that one task places together.
UNITS_PER_BLOCK = 20_000
# Groups that take more than this part of a shard are placed first, over all shards. There are at
# most 2 * shards / LARGE_GROUP of them, as each holds that part of the bytes or of the rows.
LARGE_GROUP = 0.02
# How much an even number of bytes, tokens and rows counts.
WEIGHTS = (100.0, 1.0, 1.0)


def place(part: np.ndarray, room: np.ndarray, first: int = 0) -> np.ndarray:
    """Shard of each unit. Largest first, each goes where demand and residual capacity point the
    same way most, by their dot product, of those with room for its bytes. If none has, it goes
    where most room is left. Tokens and rows that have run out don't count, so shards full of short
    texts still get their part of the bytes. ``room`` is the capacity of each shard and is used up;
    ``first`` is the shard that wins ties."""
    order = np.roll(np.arange(len(room)), -first)
    out = np.empty(len(part), np.int64)
    for i in np.argsort(-part.max(axis=1, initial=0), kind="stable"):
        bytes_left = room[order, 0]
        fit = np.maximum(room[order], 0) @ part[i]
        out[i] = at = order[np.argmax(np.where(bytes_left >= part[i, 0], fit, -np.inf)
                                      if bytes_left.max() >= part[i, 0] else bytes_left)]
        room[at] -= part[i]
    return out


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all documents to ``shards`` shards of nearly equal bytes, tokens and rows.

    Equal texts stay together; only a group that is larger than a shard is dealt over all of them.
    Returns doc_id, size (UTF-8 bytes plus a fixed overhead), text_crc32, shard and slot (gapless
    from 0 in each shard). Null texts count as empty, a repeated row takes a slot of its own, an
    empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens")), "sizes")
    same = ["text_hash", "text_crc32", "size"]
    demand = ["bytes", "tokens", "rows"]
    groups = stored(rows.groupBy(same).agg(
        F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "groups")
    total = np.array([float(v or 0) for v in groups.agg(*map(F.sum, demand)).first()])
    scale = np.sqrt(WEIGHTS) / np.where(total > 0, total, 1)
    room = np.tile(np.sqrt(WEIGHTS) / shards, (shards, 1))

    filled = F.greatest(*[F.col(c) * F.lit(shards / max(n, 1.0)) for c, n in zip(demand, total, strict=True) if c != "tokens"])
    groups = groups.withColumn("filled", filled)
    parts = F.when(F.col("filled") > 1, F.least(F.lit(shards), "rows")).otherwise(1)
    split = groups.filter(F.col("filled") > LARGE_GROUP).select(*same, parts.alias("parts"))
    rows = rows.join(F.broadcast(split), same, "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    large = rows.filter("parts is not null").groupBy(*same, "part").agg(
        F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).toPandas()
    large = large.sort_values([*same, "part"], ignore_index=True)
    large["shard"] = place(large[demand].to_numpy(float) * scale, room)
    room = room.clip(0)

    small = groups.filter(F.col("filled") <= LARGE_GROUP)
    blocks = max(1, round(small.count() / UNITS_PER_BLOCK))

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(same)
        part = group[demand].to_numpy(float) * scale
        own_room = room / np.maximum(room.sum(axis=0), 1e-12) * part.sum(axis=0)
        return group[[*same, "block"]].assign(shard=place(part, own_room, int(group["block"].iloc[0]) * 7 % shards))

    placed = small.withColumn("block", F.pmod(F.xxhash64(*same), F.lit(blocks))).groupBy("block").applyInPandas(
        deal, "text_hash long, text_crc32 long, size long, block long, shard int")
    fixed = docs.sparkSession.createDataFrame(
        [tuple(map(int, x)) for x in large[[*same, "part", "shard"]].to_numpy()],
        "text_hash long, text_crc32 long, size long, part long, shard int")
    # Rows of large groups find their shard by broadcast, so no task has to take a whole group.
    theirs = rows.filter("parts is not null").join(F.broadcast(fixed), [*same, "part"]).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)))
    others = rows.filter("parts is null").join(placed, same)
    columns = ["doc_id", "size", "text_crc32", "shard", "block"]
    rows = stored(theirs.select(columns).unionByName(others.select(columns)), "placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return rows.withColumn("at", F.row_number().over(within) - 1).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"))
