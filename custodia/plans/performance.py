"""Values, returns and gains of alternative investments, from the transaction ledger.

The ledger is reduced to one row per account, security and year before anything is carried forward,
so the windows below run over some twenty rows each. Only the matching of sales to purchases orders
single transactions, within one account's holding of one security.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.columns import INCEPTION_DATE, OPEN_START, is_external, norm, ts
from custodia.operators.relational import one_per_key
from custodia.plans.ledger_details import flow_mapping, ledger_rows, with_security
from custodia.plans.transactions import (NATURAL_SUPERSEDER, SYNTHETIC_SUPERSEDER, transactions_corrected_frame,
                                         transactions_natural_frame, transactions_synthetic_frame, with_transfers)
from custodia.sinks.tables import materialize
from custodia.sources.tables import Tables

LAST_YEAR = 2025
ACCOUNT = ["account_id", "location_code"]
HOLDING = [*ACCOUNT, "security_id"]
UNITS = "decimal(38,6)"
MONEY = "decimal(38,4)"
DAYS_TO_REPORT = 15


def known_securities(t: Tables) -> DataFrame:
    """Ledger rows whose security is known."""
    return with_security(ledger_rows(t), t).filter("security_id <> -1")


def carried_forward(rows: DataFrame, keys: list[str], last: int) -> DataFrame:
    """Repeat each row for the years up to the next one of its keys, or to ``last``."""
    following = F.lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    return rows.withColumn("_until", F.coalesce(following - 1, F.lit(last))).withColumn(
        "year", F.explode(F.sequence("year", "_until"))).drop("_until")


def year_end_prices(t: Tables, last: int = LAST_YEAR) -> DataFrame:
    """Latest known price of each security at each year end; of several on one date the greatest."""
    prices = t["security_prices"].filter("price is not null and price_date is not null")
    latest = prices.groupBy("security_id", F.year("price_date").alias("year")).agg(
        F.max(F.struct("price_date", "price")).alias("_p")).filter(F.col("year") <= last)
    return carried_forward(latest, ["security_id"], last).select("security_id", "year", "_p.price", "_p.price_date")


def _valued(rows: DataFrame, t: Tables, last: int) -> DataFrame:
    moved = rows.withColumn("year", F.year("activity_as_of_date")).filter(F.col("year") <= last).groupBy(*HOLDING, "year").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("moved"))
    so_far = F.sum("moved").over(Window.partitionBy(*HOLDING).orderBy("year"))
    held = carried_forward(moved.select(*HOLDING, "year", so_far.cast(UNITS).alias("units")), HOLDING, last).filter("units <> 0")
    # 19 digits of units and 18 of price keep every decimal of their product.
    value = F.round(F.col("units").cast("decimal(19,6)") * F.col("price"), 4).cast(MONEY)
    return held.join(year_end_prices(t, last), ["security_id", "year"], "left").select(
        *HOLDING, "year", "units", "price", "price_date", value.alias("value"))


def year_end_values_frame(t: Tables, last: int = LAST_YEAR) -> DataFrame:
    """Units, latest price and value of every alternative investment at each year end.

    Years without activity keep their units, and old prices carry forward. Without a price the value
    is NULL; sold-out investments are left out.
    """
    return _valued(known_securities(t), t, last)


def annual_returns_frame(t: Tables, last: int = LAST_YEAR) -> DataFrame:
    """Opening value, flows, closing value and return of each account and year, quiet years included.

    A flow weighs as much as the part of the year that follows it. The return is NULL unless opening
    value and weighted flows add up to a positive amount.
    """
    flows = flow_mapping(t).groupBy("flow_code", "flow_source").agg((F.max("flow_flag") == 1).alias("is_flow"))
    # Used three times, so it is computed once.
    rows = materialize(with_security(ledger_rows(t), t).join(F.broadcast(flows), ["flow_code", "flow_source"], "left").select(
        *HOLDING, "activity_as_of_date", "quantity", "amount", "is_flow"), "ledger_flows")
    year = F.year("activity_as_of_date")
    first = rows.groupBy(*ACCOUNT).agg(F.min(year).alias("first")).filter(F.col("first") <= last)
    years = first.select(*ACCOUNT, F.explode(F.sequence("first", F.lit(last))).alias("year"))
    new_year = F.make_date(year + 1, F.lit(1), F.lit(1))
    days_left = F.datediff(new_year, "activity_as_of_date") - 1
    paid = rows.filter("is_flow").withColumns({"days_left": days_left, "year": year}).groupBy(*ACCOUNT, "year").agg(
        F.sum("amount").alias("net_flow"), F.sum(F.col("amount") * F.col("days_left")).alias("flow_days"))
    ends = _valued(rows.filter("security_id <> -1"), t, last).groupBy(*ACCOUNT, "year").agg(F.sum("value").alias("end_value"))
    table = years.join(ends, [*ACCOUNT, "year"], "left").join(paid, [*ACCOUNT, "year"], "left")
    end, net = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("end_value", "net_flow"))
    table = table.select(*ACCOUNT, "year", end.alias("end_value"), net.alias("net_flow"), (
        F.coalesce("flow_days", F.lit(0)).cast("double") / F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))).alias("weighted_flow"))
    before = F.lag("end_value", 1).over(Window.partitionBy(*ACCOUNT).orderBy("year"))
    table = table.withColumn("begin_value", F.coalesce(before, F.lit(0)).cast(MONEY))
    invested = F.col("begin_value").cast("double") + F.col("weighted_flow")
    gained = (F.col("end_value") - F.col("begin_value") - F.col("net_flow")).cast("double")
    return table.select(*ACCOUNT, "year", "begin_value", "net_flow", "end_value", "weighted_flow",
                        F.when(invested > 0, gained / invested).alias("annual_return"))


def holdings_breaks_frame(t: Tables) -> DataFrame:
    """External accounts whose units by the ledger differ from the units they hold, by security."""
    accounts = t["accounts"].filter(is_external("location_code")).select(*ACCOUNT).distinct()
    units = F.sum(F.coalesce("quantity", F.lit(0))).cast(UNITS)
    ledger = known_securities(t).groupBy(*HOLDING).agg(units.alias("ledger_units"))
    owner = F.struct("account_id", "location_code")
    sponsor = F.struct(F.col("sponsor_account_id").alias("account_id"), F.col("sponsor_location_code").alias("location_code"))
    positions = one_per_key(t["holdings"].select(
        "position_id", *ACCOUNT, "sponsor_account_id", "sponsor_location_code", "security_id", "quantity", "loaded_at"),
        ["position_id"], ["loaded_at", "quantity"])
    held = positions.select("security_id", "quantity", F.inline(F.array_distinct(F.array(owner, sponsor)))).groupBy(
        *HOLDING).agg(units.alias("held_units")).join(accounts, ACCOUNT, "left_semi")
    side = F.when(F.col("held_units").isNull(), "ledger").when(F.col("ledger_units").isNull(), "holdings").otherwise("both")
    both = ledger.join(held, HOLDING, "full").withColumn("side", side).fillna(0, ["ledger_units", "held_units"])
    return both.filter("held_units <> ledger_units").select(
        *HOLDING, "ledger_units", "held_units", (F.col("held_units") - F.col("ledger_units")).cast(UNITS).alias("difference"), "side")


def realized_gains_frame(t: Tables) -> DataFrame:
    """Match every sale to the oldest units still held, with proceeds, cost, gain and holding time.

    All units that an account buys of a security lie on one line, in order of purchase. Each sale
    takes the next stretch of that line, at most up to what was bought before it. Where purchases and
    sales start cuts the line into pieces that belong to one of each.
    """
    rows = with_transfers(known_securities(t), t).filter("quantity <> 0").withColumn("sale", F.col("quantity") < 0)
    order = Window.partitionBy(*HOLDING).orderBy(
        "activity_as_of_date", "sale", "txn_key", "trans_source", "quantity", "amount").rowsBetween(Window.unboundedPreceding, 0)
    size = F.abs("quantity")
    bought, sold = (F.sum(F.when(c, size).otherwise(0)).over(order) for c in (~F.col("sale"), F.col("sale")))
    rows = rows.withColumns({"size": size, "bought": bought, "sold": sold})
    # The most that sales so far have asked for beyond what was there.
    short = F.max(F.when(F.col("sale"), F.greatest(F.col("sold") - F.col("bought"), F.lit(0)))).over(order)
    rows = rows.withColumn("short", F.coalesce(short, F.lit(0)))
    before = Window.partitionBy(*HOLDING, "sale").orderBy("sold", "bought")
    rows = rows.withColumn("taken", F.col("sold") - F.col("short"))
    taken_before = F.coalesce(F.lag("taken").over(before), F.lit(0))
    rows = rows.withColumn("start", F.when(F.col("sale"), taken_before).otherwise(F.col("bought") - F.col("size"))).withColumn(
        "covered", F.when(F.col("sale"), F.col("taken") - F.col("start")).otherwise(F.col("size")))
    own = F.struct("txn_key", F.col("activity_as_of_date").alias("day"), "classification", "size", F.abs("amount").alias("amount"))
    rows = rows.select(*HOLDING, "sale", "start", "covered", "size", own.alias("own"), F.when(F.col("sale"), F.col("taken")).alias("end"))

    line = Window.partitionBy(*HOLDING).orderBy("start")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    pieces = rows.filter("covered > 0").select(
        *HOLDING, "start", F.lead("start").over(line).alias("next"),
        F.last(F.when(F.col("sale"), F.col("own")), ignorenulls=True).over(so_far).alias("of_sale"),
        F.last("end", ignorenulls=True).over(so_far).alias("sale_end"),
        F.last(F.when(~F.col("sale"), F.col("own")), ignorenulls=True).over(so_far).alias("lot"))
    matched = pieces.select(*HOLDING, "of_sale", "lot", (F.least("next", "sale_end") - F.col("start")).alias("units")).filter("units > 0 and of_sale is not null")
    uncovered = rows.filter("sale and covered < size").select(
        *HOLDING, F.col("own").alias("of_sale"), F.lit(None).cast(pieces.schema["lot"].dataType).alias("lot"),
        (F.col("size") - F.col("covered")).alias("units"))

    def share(of: str) -> Column:
        return F.col(f"{of}.amount").cast("double") * F.col("units").cast("double") / F.col(f"{of}.size").cast("double")

    return matched.unionByName(uncovered).select(
        *HOLDING, F.col("of_sale.txn_key").alias("sale_txn_key"), F.col("of_sale.day").alias("sale_date"),
        "of_sale.classification", F.col("lot.txn_key").alias("lot_txn_key"), F.col("lot.day").alias("lot_date"),
        F.col("units").cast(UNITS).alias("units"), share("of_sale").alias("proceeds"), share("lot").alias("cost"),
        (share("of_sale") - share("lot")).alias("gain"), F.datediff("of_sale.day", "lot.day").alias("held_days"))


def restated_months_frame(t: Tables, days: int = DAYS_TO_REPORT) -> DataFrame:
    """Account months whose ledger changed after it was reported, ``days`` days after the month's end.

    Every row carries the time from which it was known and, for sponsor rows, the time from which a
    correction hides it, so both ledgers are summed in one pass. Missing times count as early.
    """
    early = ts(OPEN_START)
    known = F.coalesce("loaded_at", early).alias("known")
    rows = [transactions_corrected_frame(t, INCEPTION_DATE, F.coalesce("corrected_at", early).alias("known")).withColumn(
        "hidden", F.lit(None).cast("timestamp_ntz"))]
    # Without corrections no sponsor row is left out; when it was hidden is looked up instead.
    unhidden = t.with_table("txn_corrections", t["txn_corrections"].limit(0))
    for frame, (source, flag) in ((transactions_natural_frame, NATURAL_SUPERSEDER), (transactions_synthetic_frame, SYNTHETIC_SUPERSEDER)):
        hiding = t["txn_corrections"].filter((norm("data_source") == source) & (norm("synthetic") == flag)).groupBy(
            norm("txn_key").alias("txn_key")).agg(F.min(F.coalesce("corrected_at", early)).alias("hidden"))
        rows.append(frame(unhidden, INCEPTION_DATE, known).join(hiding, "txn_key", "left"))
    columns = [*ACCOUNT, "activity_as_of_date", F.col("amount").cast("decimal(19,4)").alias("amount"), "known", "hidden"]
    ledger = rows[0].select(columns).unionByName(rows[1].select(columns)).unionByName(rows[2].select(columns))
    reported_at = F.date_add(F.last_day("activity_as_of_date"), days + 1).cast("timestamp_ntz")
    now = F.col("hidden").isNull()
    then = (F.col("known") < reported_at) & (now | (F.col("hidden") >= reported_at))
    totals = ledger.groupBy(*ACCOUNT, F.to_date(F.date_trunc("month", "activity_as_of_date")).alias("month")).agg(
        F.count_if(then).alias("reported_rows"), F.count_if(now).alias("current_rows"),
        *[F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0)).cast(MONEY).alias(n)
          for c, n in ((then, "reported_amount"), (now, "current_amount"))])
    return totals.filter("reported_rows <> current_rows or reported_amount <> current_amount").withColumn(
        "difference", (F.col("current_amount") - F.col("reported_amount")).cast(MONEY))
