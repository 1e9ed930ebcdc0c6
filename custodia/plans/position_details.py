"""The positions report with the details of each security, for one date or for many requests at once.

Holdings are summed per account and security before they meet anything else. The accounts that a
report covers carry its date, office and weight, so one plan serves reports at different dates:
versions are matched by security and by whether they are valid at the row's own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import (CASH_LOCATIONS, DEFAULT_REPORT_DATE, DIRECT_LOCATIONS, HOUSE_LOCATIONS,
                                        NETWORKED_LOCATIONS, UNOFFICIAL_LOCATION, cap_date, norm, parse_date, ts,
                                        valid_at)
from custodia.operators.relational import conform
from custodia.plans.calendar import with_price_date
from custodia.plans.common import security_feed_date
from custodia.plans.positions import HOLDING_COLUMNS, account_pairs
from custodia.plans.visibility import with_exclusion
from custodia.sources.tables import Tables

DETAILS = ("branch string, account_id bigint, location_code int, account_no string, position_source_code int, "
           "holding_security_id bigint, security_id bigint, security_source_code int, quantity decimal(38,6), "
           "market_value decimal(38,4), asset_class_code string, security_type_id int, unit_quantity decimal(18,6), "
           "price decimal(18,6), factor decimal(18,6), cusip string, symbol string, description string, "
           "end_price_date timestamp_ntz")
REQUESTED = "request_id bigint, exclude_position int, account_type_code int, " + DETAILS
# What a report is asked for; the same for all of its accounts.
REQUEST = ("request_id", "price_date", "office", "by_account_type", "user_name", "firm_id")
CASH_SECURITY_TYPE = 24
DEFAULT_OFFICE = "0000"


def _owned(t: Tables, covered: DataFrame, locations, keep: Column, owner: str = "account_id",
           location: str = "location_code") -> DataFrame:
    """Sums and greatest values of the holdings of each covered account, by security and account type."""
    held = t["holdings"].select(*HOLDING_COLUMNS, "price", "description").filter(
        F.col(location).isin(*locations) & keep).dropDuplicates(["position_id"])
    sums = held.groupBy(
        F.col(owner).alias("account_id"), F.col(location).alias("location_code"), "position_source_code",
        F.col("security_id").alias("holding_security_id"), F.col("security_source_code").alias("holding_source_code"),
        F.coalesce("account_type_code", F.lit(1)).alias("held_type")).agg(
        F.sum("quantity").alias("held_quantity"), F.sum("market_value").alias("held_value"), F.max("price").alias("price"),
        F.max("position_id").alias("position_id"), F.max("description").alias("held_text"),
        F.max(F.col("description").isNull()).alias("some_untitled"))
    return sums.join(covered, ["account_id", "location_code"])


def _with_version(rows: DataFrame, t: Tables, name: str, at: Column, current: bool = False) -> DataFrame:
    """Add a struct ``name`` with each version of the security valid ``at``; NULL if there is none.

    A ``current`` date is the same for all rows and filters the versions before the join.
    """
    versions = t["security_versions"]
    valid = valid_at("start_date", "end_date", at)
    values = F.struct("security_id", "security_source_code", "security_id_as_of", "asset_class_code", "asset_class_global",
                      "security_type_id", "product_security_type_id", "unit_quantity", "factor", "cusip", "symbol",
                      "description", "office_overrides").alias(name)
    versions = (versions.filter(valid) if current else versions).select(
        F.col("security_id").alias("_id"), F.col("security_source_code").alias("_source"), "start_date", "end_date", values)
    same = (F.col("holding_security_id") == F.col("_id")) & (F.col("holding_source_code") == F.col("_source"))
    return rows.join(versions, same if current else same & valid, "left").drop("_id", "_source", "start_date", "end_date")


def _override(version: str, field: str) -> Column:
    """Greatest value that the row's office sets for a field of a version; NULL without an office."""
    own = F.filter(F.col(version)["office_overrides"], lambda e: norm(e["office_id"]) == F.col("office"))
    return F.array_max(F.transform(own, lambda e: e[field]))


def _grouped(rows: DataFrame, branch: str, *, source_code: Column, security_id: Column, account_no: str,
             end_price_date: Column, security_type: Column | None = None, current: str = "version") -> DataFrame:
    """One row per account, position source and security, each detail the greatest of the group's pairs.

    ``version`` is the version at the price date; factor and description override come from ``current``.
    """
    v = F.col("version")
    own_text = F.when(F.col("some_untitled"), F.greatest("held_text", v["description"])).otherwise(F.col("held_text"))
    one = F.lit(1).cast("decimal(18,6)")
    groups = rows.select("*", source_code.alias("security_source_code"), F.when(
        F.col("by_account_type") & (branch == "positions_house"), F.col("held_type")).otherwise(1).alias("account_type_code"))
    return groups.groupBy("request_id", "account_id", "position_source_code", "holding_security_id", "security_source_code",
                          "account_type_code").agg(
        F.lit(branch).alias("branch"), F.max("location_code").alias("location_code"), F.max(account_no).alias("account_no"),
        security_id.alias("security_id"), F.sum(F.col("held_quantity") * F.col("entries")).alias("quantity"),
        F.sum(F.col("held_value") * F.col("entries")).alias("market_value"),
        F.max(F.coalesce(_override("version", "asset_class_code"), F.when(
            v["asset_class_global"], v["asset_class_code"]))).alias("asset_class_code"),
        F.max(F.coalesce(v["product_security_type_id"], v["security_type_id"]) if security_type is None else security_type)
        .alias("security_type_id"),
        F.max(v["unit_quantity"]).alias("unit_quantity"), F.max("price").alias("price"),
        F.max(F.coalesce(F.col(current)["factor"], one)).alias("factor"), F.max(v["cusip"]).alias("cusip"),
        F.max(v["symbol"]).alias("symbol"),
        F.max(F.coalesce(_override(current, "description"), own_text)).alias("description"),
        F.max(end_price_date).alias("end_price_date"), F.max("position_id").alias("position_id"),
        F.max("user_name").alias("user_name"), F.max("firm_id").alias("firm_id"))


def _at_least_one(rows: DataFrame) -> DataFrame:
    """Missing or zero unit quantities become 1."""
    units = F.col("unit_quantity")
    return rows.withColumn("unit_quantity", F.when(units != 0, units).otherwise(1))


def direct_details(t: Tables, covered: DataFrame) -> DataFrame:
    """Positions of direct accounts, with ``position_id``, the largest of each group."""
    kept = (F.col("quantity") > 0) | ((F.col("quantity") < 0) & (F.col("location_code") == UNOFFICIAL_LOCATION))
    rows = _with_version(_owned(t, covered, DIRECT_LOCATIONS, kept), t, "version", F.col("price_date"))
    return _at_least_one(_grouped(
        rows, "positions_direct", source_code=F.col("version.security_source_code"),
        security_id=F.max("version.security_id"), account_no="sponsor_account_no",
        end_price_date=cap_date("as_of", "price_date")))


def networked_details(t: Tables, covered: DataFrame) -> DataFrame:
    """Positions of networked accounts, which holdings name in their sponsor columns."""
    rows = _owned(t, covered, NETWORKED_LOCATIONS, F.col("quantity") > 0, "sponsor_account_id", "sponsor_location_code")
    return _at_least_one(_grouped(
        _with_version(rows, t, "version", F.col("price_date")), "positions_networked",
        source_code=F.col("holding_source_code"),
        security_id=F.coalesce(F.max("version.security_id_as_of"), F.lit(0)), account_no="sponsor_account_no",
        end_price_date=cap_date("as_of", "price_date"), security_type=F.col("version.security_type_id")))


def house_details(t: Tables, covered: DataFrame) -> DataFrame:
    """Positions of house accounts; versions at the price date and current ones both multiply the sums."""
    rows = _owned(t, covered, HOUSE_LOCATIONS, F.col("position_source_code").isin(1, 2, 16))
    rows = _with_version(rows, t, "current_version", security_feed_date(t), current=True)
    return _grouped(
        _with_version(rows, t, "version", F.col("price_date")), "positions_house", source_code=F.col("holding_source_code"),
        security_id=F.coalesce(F.max("current_version.security_id_as_of"), F.lit(0)), account_no="house_account_no",
        end_price_date=F.col("price_date"), current="current_version")


def cash_details(covered: DataFrame) -> DataFrame:
    """Cash rows of external accounts at cash-bearing locations and of house accounts."""
    house = F.col("location_code").isin(*HOUSE_LOCATIONS)
    rows = covered.filter(F.col("location_code").isin(*HOUSE_LOCATIONS, *CASH_LOCATIONS))
    amount = F.when(house, F.col("house_cash")).otherwise(F.col("external_cash"))
    cash, one = F.lit("CASH"), F.lit(1)
    return rows.withColumn("_entry", F.explode(F.sequence(F.lit(1), F.col("entries").cast("int")))).select(
        "request_id", "account_id", "location_code", F.when(house, "cash_rows_house").otherwise("cash_rows_external").alias("branch"),
        F.when(house, F.col("house_account_no")).otherwise(F.col("sponsor_account_no")).alias("account_no"),
        F.when(house, 0).otherwise(F.col("location_code")).alias("position_source_code"),
        F.lit(0).alias("holding_security_id"), F.lit(0).alias("security_id"), one.alias("security_source_code"),
        amount.alias("quantity"), amount.alias("market_value"), cash.alias("asset_class_code"),
        F.lit(CASH_SECURITY_TYPE).alias("security_type_id"), one.alias("unit_quantity"), one.alias("price"),
        one.alias("factor"), F.lit("").alias("cusip"), cash.alias("symbol"), cash.alias("description"),
        F.when(house, F.col("price_date")).otherwise(cap_date("as_of", "price_date")).alias("end_price_date"),
        one.alias("account_type_code"))


def _stacked(parts: list[DataFrame], schema: str) -> DataFrame:
    first, *rest = [conform(p, schema) for p in parts]
    for part in rest:
        first = first.unionByName(part)
    return first


def position_details_frame(t: Tables, report_date=DEFAULT_REPORT_DATE, office: str | None = DEFAULT_OFFICE) -> DataFrame:
    """Every row of the positions report at a date, with the details of its security."""
    covered = account_pairs(t).select(
        "*", F.lit(1).alias("entries"), F.lit(0).alias("request_id"), ts(parse_date(report_date)).alias("price_date"),
        norm(F.lit(office).cast("string")).alias("office"), F.lit(False).alias("by_account_type"),
        F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("int").alias("firm_id"))
    return _stacked([direct_details(t, covered), networked_details(t, covered), house_details(t, covered),
                     cash_details(covered)], DETAILS)


# ---- queued requests ------------------------------------------------------------------------

def position_requests(t: Tables) -> DataFrame:
    """What each queued request asks for; ``price_date`` is NULL before the first trading day."""
    requests = t["report_requests"].withColumn("end_date", F.coalesce("end_date", ts(DEFAULT_REPORT_DATE)))
    return with_price_date(requests, t, "end_date").select(
        "request_id", "end_date", "price_date", norm("office_id").alias("office"),
        F.coalesce("separate_by_account_type", F.lit(False)).alias("by_account_type"), "user_name", "firm_id")


def listed_accounts(t: Tables) -> DataFrame:
    """request_id, account_id and entries: how often a request lists an account id."""
    return t["request_accounts"].filter(F.col("account_id").isNotNull()).groupBy("request_id", "account_id").agg(
        F.count(F.lit(1)).cast("int").alias("entries"))


def requested_positions_frame(t: Tables) -> DataFrame:
    """The positions report of every queued request, over the accounts that it lists.

    A repeated entry multiplies an account's sums and repeats its cash rows. Requests without a
    price date give no rows.
    """
    requests = position_requests(t).filter(F.col("price_date").isNotNull()).select(*REQUEST)
    covered = listed_accounts(t).join(requests, "request_id").join(account_pairs(t), "account_id")
    direct = with_exclusion(direct_details(t, covered), t)
    others = [part.withColumn("exclude_position", F.lit(0)) for part in (
        networked_details(t, covered), house_details(t, covered), cash_details(covered))]
    return _stacked([direct, *others], REQUESTED)


def unpriced_requests_frame(t: Tables) -> DataFrame:
    """Requests that give no report because no trading day precedes their end date."""
    return position_requests(t).filter(F.col("price_date").isNull()).select("request_id", "end_date")


def position_visibility_frame(t: Tables, user: str | None = None, firm: int = 1,
                              report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """Positions of direct accounts at a date, flagged where a rule hides them from a user of a firm.

    Without a user, only rules for every user of the firm apply.
    """
    covered = account_pairs(t).select(
        "*", F.lit(1).alias("entries"), F.lit(0).alias("request_id"), ts(parse_date(report_date)).alias("price_date"),
        F.lit(None).cast("string").alias("office"), F.lit(False).alias("by_account_type"),
        F.lit(user).cast("string").alias("user_name"), F.lit(firm).alias("firm_id"))
    return with_exclusion(direct_details(t, covered), t, "is_excluded").select(
        "account_id", "location_code", "position_source_code", F.col("holding_security_id").alias("security_id"),
        "security_source_code", F.col("position_id").alias("max_position_id"), "user_name", "firm_id", "is_excluded")
