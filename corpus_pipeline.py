"""From raw documents to packed training windows.

Each stage takes (spark, docs, folder), works on what the stage before it kept, and returns the
columns of documents; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import mixing, near_text, packing, suffixes, toxicity
from custodia.llm.queries import documents, labelled_domains
from custodia.llm.tokens import default_tokenizer_path
from custodia.llm.work import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
JUNK_KEPT = 0.5  # of the tokens of low-quality text
PASSAGE_WORDS = 51  # a passage of so many words may not occur twice


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic. Null texts become empty."""
    field = toxicity.learn(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, field, *COLUMNS[1:]).filter("score < 0.5").select(COLUMNS)


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """The row with the longest text of each doc_id; the greatest text settles ties.

    Only the rows of repeated ids are shuffled.
    """
    repeated = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id"),
                      "repeated-ids")
    longest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct(F.char_length("text").alias("length"), *COLUMNS[1:])).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(COLUMNS).unionByName(
        stored(longest.select("doc_id", *(f"row.{c}" for c in COLUMNS[1:])), "longest-rows"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones, as a single row."""
    docs = one_row_per_document(docs)
    kept = near_text.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere too.

    Long repeated strings of fewer words go as well: some scripts put no space between words.
    """
    cut = suffixes.remove_repeats(docs, "lang", "source", decode=True, words=PASSAGE_WORDS)
    return cut.select("doc_id", F.col("kept").alias("text"), "lang", "source",
                      F.char_length("kept").cast("long").alias("n_chars"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Less low-quality text, and all of the rest."""
    domains = mixing.learn_domains(documents(spark, folder), labelled_domains(spark, folder))
    return mixing.thinned(docs, domains, {"junk": JUNK_KEPT}).select(COLUMNS)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece in windows of 2048 tokens."""
    return packing.pack(docs, default_tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeated_passages),
          ("mixing", mix_domains), ("packing", pack_windows)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
