"""Intermediate tables of the corpus jobs and small column helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the cluster's shared checkpoint folder that no other run uses."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor later costs a re-read, not a recomputation, and
    several consumers share one evaluation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty), plus the columns named, and nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)


def text_ids(docs: DataFrame) -> DataFrame:
    """doc_id, version (hash of the text) and n_bytes of every document: enough to draw some of
    them without moving texts."""
    return texts(docs).select("doc_id", F.xxhash64("text").alias("version"), F.octet_length("text").alias("n_bytes"))


def with_texts(docs: DataFrame, drawn: DataFrame) -> DataFrame:
    """Add ``text`` to rows drawn from ``text_ids``. They are broadcast, so their number must have a
    bound. Repeated rows of ``docs`` count once."""
    return texts(docs).withColumn("version", F.xxhash64("text")).join(
        F.broadcast(drawn), ["doc_id", "version"]).dropDuplicates(drawn.columns)
