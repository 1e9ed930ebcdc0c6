"""Token-id files: Parquet list columns laid out for selective reads.

Documents are encoded in ascending ``doc_id`` order and written with small pages, format-2
encodings (dictionary or delta) and the column and page indexes of Parquet, so that a reader
fetches the lengths of all documents, or the tokens of a few, without reading the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.tokens import pieces
from custodia.llm.work import texts

SCHEMA = "doc_id long, file_start long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      row_group_bytes: int = 32 << 20, page_rows: int = 200) -> None:
    """Encode every whole text, append ``end_id`` and write the ids below ``path``.

    Each file holds one range of ``doc_id`` in ascending order: ``file_start`` counts the ids
    before the document in its file. A null or empty text gives only ``end_id``; repeated
    ``doc_id`` values give a row each; an empty table gives files without rows. Other columns
    of ``docs`` are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder, start = pieces(tokenizer), 0
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32, copy=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(start + offsets[:-1]), pa.array(lengths),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)],
                ["doc_id", "file_start", "n_tokens", "tokens"])
            start += int(offsets[-1])

    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA)
     .write.option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", str(row_group_bytes)).option("parquet.page.row.count.limit", str(page_rows))
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and tokens. ``start`` counts the ids of all documents before it.

    Columns that the caller leaves out are not read. The totals of the files, one row each,
    are the only thing summed in a single task.
    """
    files = spark.read.schema(SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_name"))
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # files are named in order
    offsets = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def checksum(batches):
        for batch in batches:
            lists = batch.column("tokens")
            ids = np.asarray(lists.flatten()).astype("<u4", copy=False)
            ends = np.cumsum(np.asarray(lists.value_lengths()))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(np.concatenate(([0], ends[:-1])), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
