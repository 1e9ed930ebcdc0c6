"""Cleaned views of the feeds that every job starts from.

The feeds re-send rows; these functions reduce each table to the rows the jobs count,
with the tie rules the jobs share. All are lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import NETWORKED_FUND_LOCATION, norm
from custodia.operators.relational import one_per_key
from custodia.sources.tables import Tables


def accounts_once(t: Tables) -> DataFrame:
    """One row per (account_id, location_code); rows sharing that pair are re-sent copies."""
    return one_per_key(t["accounts"], ["account_id", "location_code"], ["updated_at", "as_of_date"])


def holdings_once(t: Tables) -> DataFrame:
    """One row per position_id: the latest loaded_at, then the greatest quantity."""
    return one_per_key(t["holdings"], ["position_id"], ["loaded_at", "quantity"])


def sponsor_txns_once(t: Tables) -> DataFrame:
    """One row per txn_id: the latest loaded_at, then the greatest amount."""
    return one_per_key(t["sponsor_txns"], ["txn_id"], ["loaded_at", "amount"])


def activity_once(t: Tables) -> DataFrame:
    """One row per activity_id: the latest occurred_at, then the greatest text."""
    return one_per_key(t["task_activity"], ["activity_id"], ["occurred_at", "text"])


def tasks_latest(t: Tables) -> DataFrame:
    """Each review task at its latest version (latest updated_at, then greatest status)."""
    return one_per_key(t["review_tasks"], ["task_id"], ["updated_at", "status"])


def corrections_once(t: Tables) -> DataFrame:
    return t["txn_corrections"].distinct()


def feed_date(t: Tables, feed: str) -> DataFrame:
    """One-row frame with the latest non-null date of a feed (NULL when it has none)."""
    fd = t["feed_dates"]
    return fd.filter(norm("feed") == feed).agg(F.max("as_of_date").alias("feed_date"))


def sponsor_feed_dates(t: Tables) -> DataFrame:
    """Latest non-null SPONSOR date per normalised (sponsor_code, sponsor_type); a fixed small table."""
    fd = t["feed_dates"]
    return (fd.filter((norm("feed") == "SPONSOR") & F.col("as_of_date").isNotNull())
            .groupBy(norm("sponsor_code").alias("_fd_code"), norm("sponsor_type").alias("_fd_type"))
            .agg(F.max("as_of_date").alias("_fd_date")))


def networked_fund_date(t: Tables) -> Column:
    """Latest NETWORKED_FUND feed date as a scalar subquery (evaluated once inside the plan)."""
    return feed_date(t, "NETWORKED_FUND").scalar()


def security_feed_date(t: Tables) -> Column:
    """Latest SECURITY feed date, the 'current' date for security versions, as a scalar subquery."""
    return feed_date(t, "SECURITY").scalar()


def with_account_as_of(accounts: DataFrame, t: Tables, name: str = "account_as_of",
                       networked_fund_rule: bool = True) -> DataFrame:
    """Attach each account's feed freshness date.

    Sponsor feed date for its (sponsor_code, sponsor_type), else its own as_of_date;
    location 128 takes the latest NETWORKED_FUND date instead, even when that is NULL
    (the transaction ledger turns that rule off with ``networked_fund_rule=False``).
    feed_dates has a fixed size (one row per feed and sponsor), so the sponsor lookup is
    broadcast and the networked-fund date is a scalar subquery.
    """
    sponsor = sponsor_feed_dates(t)
    nf_col = networked_fund_date(t) if networked_fund_rule else None
    joined = accounts.join(
        F.broadcast(sponsor),
        (norm(accounts["sponsor_code"]) == F.col("_fd_code")) & (norm(accounts["sponsor_type"]) == F.col("_fd_type")),
        "left",
    )
    as_of: Column = F.coalesce(F.col("_fd_date"), F.col("as_of_date"))
    if networked_fund_rule:
        as_of = F.when(F.col("location_code") == NETWORKED_FUND_LOCATION, nf_col).otherwise(as_of)
    return joined.withColumn(name, as_of).drop("_fd_code", "_fd_type", "_fd_date")


def distinct_accounts(t: Tables) -> DataFrame:
    """Accounts with identical re-sent rows counted once (differing rows are all kept)."""
    return t.shared("accounts_distinct", lambda: t["accounts"].distinct())


def holdings_distinct(t: Tables) -> DataFrame:
    """Holdings with re-sent copies removed; rows equal in position_id are copies of each other."""
    return t.shared("holdings_distinct", lambda: t["holdings"].dropDuplicates(["position_id"]))


def account_as_of_dates(t: Tables) -> DataFrame:
    """One row per (account_id, location_code) with its feed freshness date.

    The account's own date is the latest non-null of its rows; the sponsor date wins when
    the sponsor feed has one, and location 128 takes the networked-fund feed date.
    """
    acc = (t["accounts"].groupBy("account_id", "location_code")
           .agg(F.max("as_of_date").alias("as_of_date"),
                F.max("sponsor_code").alias("sponsor_code"),
                F.max("sponsor_type").alias("sponsor_type")))
    return with_account_as_of(acc, t, "_as_of").select(
        "account_id", "location_code", F.col("_as_of").alias("as_of_date"))
