"""Lazy access to the feed tables of one folder, read with their declared schemas.

``Tables(spark, folder)`` maps a table name to a DataFrame over ``folder/name.parquet``.
Each access plans a fresh scan, so Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.sources.schemas import schema_of


class Tables:
    """Name-to-DataFrame mapping over a folder of Parquet feed tables."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._overrides = dict(overrides or {})
        self._plans: dict = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, with its declared schema."""
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw(name)

    def shared(self, key, build):
        """The DataFrame ``build()`` made for ``key`` on first use, the same object afterwards.

        Branches of one report that need the same intermediate get one plan for it, so Spark
        computes its shuffle once and reuses the exchange.
        """
        if key not in self._plans:
            self._plans[key] = build()
        return self._plans[key]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this mapping that serves ``df`` for ``name`` (streams and tests use it)."""
        merged = dict(self._overrides)
        merged[name] = df
        return Tables(self.spark, self.folder, merged)


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or a ready Tables mapping."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
