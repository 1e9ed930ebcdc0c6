"""Feed loading: read with declared schemas, quarantine unusable rows, collapse re-sent rows, upsert by key.

Each loader returns ``(clean, quarantine)`` lazily; ``load_*`` functions write them.
A load is merged by key into the parts of the clean table that it touches, so re-running it
after a stop gives the same table (no duplicates) and readers never see a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import HOUSE_LOCATIONS, KNOWN_LOCATIONS, NETWORKED_LOCATIONS
from custodia.operators.relational import one_per_key
from custodia.sinks.parts import PART, merge_rows, with_part
from custodia.sinks.tables import publish
from custodia.sources.tables import Tables

ACTIVITY_KINDS = ("note", "communication", "approval", "risk", "coa_reason")
KNOWN_TENANTS = (1, 3)


def _quarantine(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def accounts_clean(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Current account rows per (account_id, location_code) and rows without a known location."""
    raw = t["accounts"]
    loc = F.col("location_code")
    reason = F.when(loc.isNull(), F.lit("missing location")).when(~loc.isin(*KNOWN_LOCATIONS),
                                                                   F.lit("unknown location"))
    bad = _quarantine(raw, reason)
    good = raw.filter(loc.isNotNull() & loc.isin(*KNOWN_LOCATIONS))
    current = one_per_key(good.distinct(), ["account_id", "location_code"], ["updated_at", "as_of_date"])
    pid = F.when(F.col("parent_account_id") != 0, F.col("parent_account_id"))
    ids = good.select(F.col("account_id").alias("_pid")).distinct().withColumn("_exists", F.lit(True))
    current = current.withColumn("parent_id", pid)
    current = current.join(ids, F.col("parent_id") == F.col("_pid"), "left")
    location_class = (F.when(loc.isin(*HOUSE_LOCATIONS), F.lit("house"))
                      .when(loc.isin(*NETWORKED_LOCATIONS), F.lit("networked")).otherwise(F.lit("direct")))
    current = (current.withColumn("location_class", location_class)
               .withColumn("parent_missing", F.col("parent_id").isNotNull() & F.col("_exists").isNull())
               .drop("_pid", "_exists"))
    return current, bad


def holdings_clean(t: Tables) -> tuple[DataFrame, DataFrame]:
    raw = t["holdings"]
    own_pair = F.col("account_id").isNotNull() & F.col("location_code").isNotNull()
    spo_pair = F.col("sponsor_account_id").isNotNull() & F.col("sponsor_location_code").isNotNull()
    unknown = ((F.col("location_code").isNotNull() & ~F.col("location_code").isin(*KNOWN_LOCATIONS))
               | (F.col("sponsor_location_code").isNotNull() & ~F.col("sponsor_location_code").isin(*KNOWN_LOCATIONS)))
    reason = F.when(~own_pair & ~spo_pair, F.lit("no owner")).when(unknown, F.lit("unknown location"))
    bad = _quarantine(raw, reason)
    good = raw.filter((own_pair | spo_pair) & ~unknown)
    clean = one_per_key(good, ["position_id"], ["loaded_at", "quantity"])
    clean = clean.withColumn("owner_account_id", F.coalesce(F.col("account_id"), F.col("sponsor_account_id")))
    return clean, bad


def task_activity_clean(t: Tables) -> tuple[DataFrame, DataFrame]:
    raw = t["task_activity"]
    tasks = t["review_tasks"].select(F.col("task_id").alias("_tid")).distinct().withColumn("_known", F.lit(True))
    j = raw.join(tasks, raw["task_id"] == F.col("_tid"), "left")
    reason = (F.when(F.col("occurred_at").isNull(), F.lit("missing time"))
              .when(~F.col("kind").isin(*ACTIVITY_KINDS) | F.col("kind").isNull(), F.lit("unknown kind"))
              .when(F.col("_known").isNull(), F.lit("unknown task")))
    j = j.withColumn("reason", reason).drop("_tid", "_known")
    bad = j.filter(F.col("reason").isNotNull())
    good = j.filter(F.col("reason").isNull()).drop("reason")
    clean = one_per_key(good, ["activity_id"], ["occurred_at", "text"])
    return clean.withColumn("text_chars", F.length("text")), bad


def security_prices_clean(t: Tables) -> DataFrame:
    """One price per (security, date): the greatest, with the least source carrying it, and a conflict flag."""
    p = t["security_prices"].filter(F.col("price").isNotNull()).distinct()
    # Among the rows with the greatest price, the least non-NULL source (NULL only if all are NULL).
    pick = F.min_by(F.col("price_source"),
                    F.struct(-F.col("price"), F.col("price_source").isNull(), F.col("price_source")))
    return (p.groupBy("security_id", "price_date")
            .agg(F.max("price").alias("price"), pick.alias("price_source"),
                 F.count_distinct("price").alias("distinct_prices"))
            .withColumn("conflict", F.col("distinct_prices") >= 2))


def sponsor_txns_clean(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = t["sponsor_txns"]
    reason = F.when(F.col("as_of_date").isNull(), F.lit("missing as-of date")).when(
        F.col("txn_code").isNull(), F.lit("missing code"))
    bad = _quarantine(raw, reason)
    good = raw.filter(F.col("as_of_date").isNotNull() & F.col("txn_code").isNotNull())
    clean = one_per_key(good, ["txn_id"], ["loaded_at", "amount"]).withColumn(
        "activity_date", F.coalesce(F.col("trade_date"), F.col("as_of_date")))
    corrections = t["txn_corrections"].distinct()
    return clean, bad, corrections


def review_tasks_clean(t: Tables) -> tuple[DataFrame, DataFrame]:
    raw = t["review_tasks"]
    latest = one_per_key(raw, ["task_id"], ["updated_at", "status"])
    versions = raw.distinct().groupBy(F.col("task_id").alias("_tid")).agg(F.count(F.lit(1)).alias("versions"))
    latest = (latest.join(versions, latest["task_id"] == F.col("_tid")).drop("_tid")
              .withColumn("is_open", F.col("completion_date").isNull()))
    bad = latest.filter(~F.col("tenant_id").isin(*KNOWN_TENANTS)).withColumn("reason", F.lit("unknown tenant"))
    return latest.filter(F.col("tenant_id").isin(*KNOWN_TENANTS)), bad


def security_versions_checked(t: Tables) -> DataFrame:
    from custodia.plans.analytics import version_overlap_flags

    return version_overlap_flags(t)


# ---- writers --------------------------------------------------------------------------------

def _set_aside(root: str, table: str, bad: DataFrame) -> None:
    """Add unusable rows to the table's quarantine, each distinct row once however often it is loaded."""
    merge_rows(with_part(bad, bad.columns), f"{root}/quarantine/{table}", [*bad.columns, PART], [])


def load_accounts(t: Tables, root: str) -> DataFrame:
    clean, bad = accounts_clean(t)
    _set_aside(root, "accounts", bad)
    return merge_rows(with_part(clean, ["account_id"]), f"{root}/accounts", ["account_id", "location_code"],
                      ["updated_at", "as_of_date"], sort_within=["account_id"])


def load_holdings(t: Tables, root: str) -> DataFrame:
    """Clean holdings in parts by owner account, sorted by owner within each file."""
    clean, bad = holdings_clean(t)
    _set_aside(root, "holdings", bad)
    return merge_rows(with_part(clean, ["owner_account_id"]), f"{root}/holdings", ["position_id"],
                      ["loaded_at", "quantity"], sort_within=["owner_account_id", "position_id"], moves=True)


def load_task_activity(t: Tables, root: str) -> DataFrame:
    clean, bad = task_activity_clean(t)
    _set_aside(root, "task_activity", bad)
    return merge_rows(with_part(clean, ["task_id"]), f"{root}/task_activity", ["activity_id"], ["occurred_at", "text"],
                      sort_within=["task_id", "occurred_at"], moves=True)


def load_security_prices(t: Tables, root: str) -> DataFrame:
    prices = security_prices_clean(t).repartitionByRange("security_id")
    out = publish(prices, f"{root}/security_prices", sort_within=["security_id", "price_date"])
    publish(out.filter(F.col("conflict")), f"{root}/reports/price_conflicts")
    return out


def load_sponsor_txns(t: Tables, root: str) -> DataFrame:
    clean, bad, corrections = sponsor_txns_clean(t)
    _set_aside(root, "sponsor_txns", bad)
    month = F.date_format("activity_date", "yyyy-MM")
    merge_rows(with_part(corrections, ["txn_key"]), f"{root}/txn_corrections", [*corrections.columns, PART], [])
    return merge_rows(clean.withColumn("activity_month", month), f"{root}/sponsor_txns", ["txn_id"],
                      ["loaded_at", "amount"], "activity_month", ["txn_id"], moves=True)


def load_security_versions(t: Tables, root: str) -> DataFrame:
    checked = security_versions_checked(t)
    out = publish(checked.repartitionByRange("security_id"), f"{root}/security_versions",
                  sort_within=["security_id", "security_source_code", "start_date"])
    publish(out.filter(F.col("overlaps")), f"{root}/reports/version_overlaps")
    return out


def load_review_tasks(t: Tables, root: str) -> DataFrame:
    clean, bad = review_tasks_clean(t)
    _set_aside(root, "review_tasks", bad)
    return merge_rows(with_part(clean, ["task_id"]), f"{root}/review_tasks", ["task_id"], ["updated_at", "status"],
                      sort_within=["task_id"])
