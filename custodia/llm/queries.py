"""The corpus jobs over a folder of tables.

Each takes (spark, folder), applies one operator with production settings to a whole table, and
reduces its output to columns that identify the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import (
    best_fit,
    manifest,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality,
    sharding,
    suffixes,
    token_files,
    toxicity,
    urls,
    whitening,
)
from custodia.llm.tokens import default_tokenizer_path
from custodia.llm.word_tokens import default_word_tokenizer_path
from custodia.llm.work import new_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe each document as read back from them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, default_tokenizer_path())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    return quality.ledger(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal size."""
    return sharding.shard(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in windows of 2048 tokens."""
    return packing.pack(documents(spark, folder), default_tokenizer_path())


PASSAGE_WORDS = 51


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once long repeated strings are cut.

    ``passage_bytes`` counts the bytes in repeated passages of over 50 words, which can be shorter
    than the strings that are cut.
    """
    docs = documents(spark, folder)
    cut = suffixes.remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return cut.join(suffixes.repeated_bytes(docs, PASSAGE_WORDS), "doc_id", "left").withColumn(
        "passage_bytes", F.coalesce("n_repeated", F.lit(0).cast("long"))).drop("n_repeated")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar documents that each document belongs to."""
    return near_text.near_duplicates(documents(spark, folder))


# Domains of the page filter: the longest rule that fits decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL under URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a tagger fitted on four fifths of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domain of each labelled document: its language, or ``junk`` where its quality is 0."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").dropna()
    return labels.join(documents(spark, folder).select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, "junk").otherwise(F.col("lang")).alias("domain"))


# Wanted parts of the corpus by domain.
MIXTURE = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.13, "junk": 0.02}


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document under MIXTURE."""
    docs = documents(spark, folder)
    return mixing.mixture(docs, mixing.learn_domains(docs, labelled_domains(spark, folder)), MIXTURE)


def checked_manifest(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Hash tree of ``docs``, and whether each document in ``received`` still leads to its root."""
    found = manifest.manifest(docs, received)
    return found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest("path").alias("proof_sha256"),
                        "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def tight_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in as few sequences of 2048 tokens as possible."""
    return best_fit.pack_tightly(documents(spark, folder), default_word_tokenizer_path())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its eight leading principal components, scaled to unit variance."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
