"""Graph reports: the representative management hierarchy and chains of linked transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import norm
from custodia.operators.graph import connected_components, transitive_closure
from custodia.sources.tables import Tables


def rep_hierarchy_closure_frame(t: Tables) -> DataFrame:
    """Every manager above each representative, with the smallest distance (1 = direct manager)."""
    reps = t["reps"].filter(F.col("manager_id").isNotNull() & (F.length(F.trim("manager_id")) > 0))
    closure = transitive_closure(reps, "rep_id", "manager_id")
    return closure.select(F.col("node").alias("rep_id"), F.col("ancestor").alias("ancestor_rep_id"),
                          F.col("depth").cast("int").alias("depth"))


def transfer_chains_frame(t: Tables) -> DataFrame:
    """Transactions connected through transfer links, labelled by the smallest key of their chain."""
    links = t["transfer_links"].filter((norm("kind") == "LINK") & F.col("src_txn_key").isNotNull()
                                       & F.col("dest_txn_key").isNotNull())
    labels = connected_components(links, "src_txn_key", "dest_txn_key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("txn_key"), F.col("label").alias("chain_id"),
                                              "chain_size")
