"""Relational operators composed from DataFrame primitives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from custodia.functions.columns import valid_at


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, columns: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the row with the greatest ``order`` values (NULL lowest).

    With ``columns``, only those are returned besides the keys, and only they and ``order`` are read.

    Runs as an aggregation with map-side partial results, so re-sent copies collapse
    before the shuffle and a hot key never materialises all of its rows in one task.
    """
    others = [c for c in columns or df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    picked = F.max_by(F.struct(*others), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def valid_versions(history: DataFrame, at: Column, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions whose inclusive interval (open ends) contains ``at``; all overlapping ones are kept."""
    return history.filter(valid_at(start, end, at))


def join_point_in_time(df: DataFrame, history: DataFrame, keys: Sequence[str], at: Column,
                       how: str = "left") -> DataFrame:
    """Interval join to every version valid at a fixed date.

    The date filter runs on the history before the equi-join, so the join stays a
    plain hash/sort-merge equi-join that Spark can broadcast or skew-split.
    """
    return df.join(valid_versions(history, at), list(keys), how)


def update_from_join(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     sets: dict[str, Column]) -> DataFrame:
    """Joined update: matched rows take ``sets`` (evaluated over the source), others keep values.

    ``source`` must hold at most one row per key; row count is unchanged.
    """
    marker = "_matched"
    src = source.withColumn(marker, F.lit(True))
    joined = target.join(src.select(*keys, marker, *[v.alias(f"_new_{k}") for k, v in sets.items()]),
                         list(keys), "left")
    out = [F.when(F.col(marker).isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in sets else F.col(c) for c in target.columns]
    return joined.select(*out)


def conform(df: DataFrame, schema: StructType | str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Select the declared columns in order, casting each; missing ones become typed NULLs.

    A missing or NULL value takes the column's default if ``defaults`` has one. Text longer than a
    declared ``varchar(n)`` fails the job when it is read or written, as a table would refuse it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present, defaults = set(df.columns), defaults or {}
    return df.select(*[
        _fitted(F.col(f.name) if f.name in present else F.lit(None), f, defaults.get(f.name)).alias(f.name)
        for f in schema.fields
    ])


def _fitted(value: Column, field: StructField, default) -> Column:
    limited = isinstance(field.dataType, VarcharType)
    kind = StringType() if limited else field.dataType
    value = value.cast(kind)
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast(kind))
    if limited:
        error = F.raise_error(F.lit(f"text in {field.name} is longer than {field.dataType.length} characters"))
        value = F.when(F.char_length(value) > field.dataType.length, error.cast(kind)).otherwise(value)
    return value


def union_branches(branches: Sequence[DataFrame], schema: StructType | str) -> DataFrame:
    """Bag union of branches after fitting each to one output schema."""
    fitted = [conform(b, schema) for b in branches]
    out = fitted[0]
    for b in fitted[1:]:
        out = out.unionByName(b)
    return out


def assign_row_numbers(df: DataFrame, order: str, start_after: Column | int = 0,
                       name: str = "row_number") -> DataFrame:
    """Number rows 1..n (plus ``start_after``) in ``order`` without a global single-task window.

    Rows are range-partitioned on the order key, numbered inside each partition, and
    shifted by the row count of all earlier partitions (one small row per partition).
    The partitioned rows are checkpointed first so both passes see the same assignment.
    """
    spark = df.sparkSession
    parted = (df.repartitionByRange(F.col(order))
              .withColumn("_pid", F.spark_partition_id()))
    parted = parted.checkpoint(eager=True)
    from pyspark.sql.window import Window

    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order)))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    out = local.join(F.broadcast(offsets), "_pid", "left").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + base).cast("int"))
    del spark
    return out.drop("_pid", "_local", "_off")


def exists_flag(df: DataFrame, other: DataFrame, left_on: Sequence[Column], right_keys: Sequence[str],
                name: str) -> DataFrame:
    """0/1 flag: does any ``other`` row match; never repeats ``df`` rows."""
    keys = other.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(right_keys)]).distinct() \
        .withColumn("_hit", F.lit(1))
    cond = None
    for i, c in enumerate(left_on):
        part = c == F.col(f"_k{i}")
        cond = part if cond is None else cond & part
    joined = df.join(keys, cond, "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")) \
        .drop("_hit", *[f"_k{i}" for i in range(len(right_keys))])
