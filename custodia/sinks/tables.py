"""Writing job results.

Published tables are versioned folders plus small numbered pointer files, of which readers take
the highest. A new version is written completely before its pointer appears, so readers see the
old table until the write succeeds and a failed write leaves nothing visible. Paths may be any
Hadoop file system URI.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from custodia.operators.relational import one_per_key
from custodia.session import ensure_checkpoint_dir

POINTER = "_CURRENT"
LOAD = "_load"  # folder level that tells the loads of a table's part apart
OUTPUT_DIR_KEY = "custodia.output.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def output_root(spark: SparkSession) -> str:
    """Where jobs write when the caller names no folder: ``custodia.output.dir`` if set,
    else an ``output`` folder under the shared checkpoint location."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/output"


def fresh_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:16]}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                  sort_within: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet; ``partition_by`` lays out folders, ``sort_within`` clusters files.

    Before a partitioned write the rows are clustered on the folder columns with a rebalance
    hint, so each task writes few folders instead of a file into every folder; adaptive
    execution splits a very large folder value across tasks and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_within)
    elif sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = (), root: str | None = None,
                sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder and return the table read back from it."""
    spark = df.sparkSession
    path = write_parquet(df, fresh_path(spark, name, root), partition_by, sort_within=sort_within)
    return spark.read.schema(df.schema).parquet(path)


def written_by_request(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write reports so that a reader of one request opens few files and skips most of their pages.

    Rows are clustered and sorted by request_id; a very large request is spread over many tasks.
    """
    return materialize(df.hint("rebalance", "request_id"), name, root=root, sort_within=["request_id"])


def _pointers(spark: SparkSession, table_root: str) -> list[str]:
    """The pointer files of a table, newest last. Their numbers have a fixed width."""
    fs, pattern = _fs(spark, f"{table_root.rstrip('/')}/{POINTER}-*")
    return sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])


def _published(spark: SparkSession, table_root: str) -> list[str | None] | None:
    """Folder and schema of the published version, and the loads of its parts if it has any."""
    pointers = _pointers(spark, table_root)
    if not pointers:
        return None
    fs, jpath = _fs(spark, pointers[-1])
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return [reader.readLine(), reader.readLine(), reader.readLine()]
    finally:
        stream.close()


def published_parts(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The load that wrote each part of a table, by the part's folder name."""
    found = _published(spark, table_root)
    return json.loads(found[2]) if found and found[2] else {}


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that hold the ones matching ``pattern``."""
    fs, jpath = _fs(spark, pattern)
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(jpath) or [])


def switch_readers(spark: SparkSession, table_root: str, version: str, schema: StructType,
                   parts: dict[str, str] | None = None) -> None:
    """Make a completely written version the published one; ``parts`` names the load of each part.

    The pointer is written under another name and then renamed to the next number. Earlier
    pointers stay, so at any moment readers find a whole one.
    """
    root = table_root.rstrip("/")
    pointers = _pointers(spark, root)
    number = int(pointers[-1].rsplit("-", 1)[1]) + 1 if pointers else 1
    fs, written = _fs(spark, f"{root}/_next-{uuid.uuid4().hex}")
    out = fs.create(written, False)
    try:
        listed = "" if parts is None else f"{json.dumps(parts)}\n"
        out.write(bytearray(f"{version}\n{schema.json()}\n{listed}".encode()))
    finally:
        out.close()
    _, pointer = _fs(spark, f"{root}/{POINTER}-{number:012d}")
    if fs.exists(pointer) or not fs.rename(written, pointer):
        raise OSError(f"another version of {root} was published meanwhile")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the published version of a table, or None before the first publish."""
    found = _published(spark, table_root)
    return found[0] if found else None


def read_published(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The published version of a table, or None before the first publish."""
    found = _published(spark, table_root)
    if found is None:
        return None
    folder, schema = found[0], StructType.fromJson(json.loads(found[1]))
    if found[2] is None:
        return spark.read.schema(schema).parquet(folder)
    paths = [f"{folder}/{name}/{LOAD}={load}" for name, load in json.loads(found[2]).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType(schema.fields).add(LOAD, StringType())).option("basePath", folder).parquet(
        *paths).select(*schema.names)


def write_version(df: DataFrame, table_root: str, partition_by: Sequence[str] = (),
                  sort_within: Sequence[str] = ()) -> str:
    """Write a new version of a table that readers don't see yet; returns its folder."""
    return write_parquet(df, f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}", partition_by,
                         sort_within=sort_within)


def publish(df: DataFrame, table_root: str, partition_by: Sequence[str] = (),
            sort_within: Sequence[str] = ()) -> DataFrame:
    """Write a new version of a table and switch readers to it only after the write succeeded.

    Any error while computing or writing raises before the pointer moves, so the previous
    version stays the readable one.
    """
    version = write_version(df, table_root, partition_by, sort_within)
    switch_readers(df.sparkSession, table_root, version, df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def upsert(current: DataFrame | None, changes: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``changes``, plus all ``changes`` rows.

    With ``order``, the greatest row of each key in that order wins, old or new, so replaying
    an older load never replaces a newer row. Re-running with the same changes gives the same
    table, so an interrupted upsert can simply be repeated.
    """
    if current is None:
        return changes
    if order:
        return one_per_key(current.unionByName(changes.select(*current.columns)), list(keys), list(order))
    kept = current.join(changes.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))
