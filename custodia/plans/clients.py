"""Holdings of each client over all accounts that tax ids and parent accounts tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.graph import connected_components
from custodia.operators.relational import one_per_key
from custodia.sources.tables import Tables


def account_clients(t: Tables) -> DataFrame:
    """account_id and client_id, the smallest account id of the client.

    Accounts of one tax id are each tied to the smallest of them, not to one another, so a tax id
    with many accounts gives as many ties as accounts.
    """
    accounts = t["accounts"].select("account_id", "parent_account_id", F.trim("tax_id").alias("tax_id"))
    ids = accounts.select("account_id").distinct()
    taxed = accounts.filter(F.length("tax_id") > 0).select("account_id", "tax_id").distinct()
    smallest = taxed.groupBy("tax_id").agg(F.min("account_id").alias("b"))
    shared = taxed.join(smallest, "tax_id").select(F.col("account_id").alias("a"), "b")
    parents = accounts.filter("parent_account_id <> 0").select(F.col("account_id").alias("a"), F.col("parent_account_id").alias("b"))
    parents = parents.join(ids.select(F.col("account_id").alias("b")), "b", "left_semi").select("a", "b")
    labels = connected_components(shared.unionByName(parents), "a", "b").withColumnRenamed("node", "account_id")
    return ids.join(labels, "account_id", "left").select("account_id", F.coalesce("label", "account_id").alias("client_id"))


def client_holdings_frame(t: Tables) -> DataFrame:
    """Accounts, quantity, value and share of each security that a client holds.

    Holdings are summed per account first. Each counts for the client of its account, or of its
    sponsor account; holdings of unknown accounts are left out.
    """
    positions = one_per_key(t["holdings"].select(
        "position_id", F.coalesce("account_id", "sponsor_account_id").alias("account_id"), "security_id", "quantity",
        "market_value", "loaded_at"), ["position_id"], ["loaded_at", "quantity"])
    owned = positions.groupBy("account_id", "security_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("market_value").alias("market_value"))
    held = owned.join(account_clients(t), "account_id").groupBy("client_id", "security_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.sum("market_value").cast("decimal(38,4)").alias("market_value"))
    totals = held.groupBy("client_id").agg(F.sum("market_value").cast("double").alias("total"))
    share = F.when(F.col("total") != 0, F.col("market_value").cast("double") / F.col("total"))
    return held.join(totals, "client_id").select("client_id", "security_id", "accounts", "quantity", "market_value",
                                                 share.alias("client_share"))
