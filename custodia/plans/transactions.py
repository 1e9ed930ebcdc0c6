"""Transaction ledger of alternative investments: corrected, natural and synthetic rows, classified for transfers.

Plan shape: the sponsor feed and the corrections are each joined once to the scope of
external accounts on the normalised (sponsor code, account number); supersession is a
left-anti join on the correction key; the code dictionary has a fixed size and is
broadcast. Transfer link groups are pre-aggregated per key before they meet the ledger,
so a transaction with many links never fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import INCEPTION_DATE, is_blank, is_external, norm, parse_date, ts
from custodia.plans.common import distinct_accounts, with_account_as_of
from custodia.sources.tables import Tables

# Correction sources that belong in the ledger, and the pair (source, synthetic flag) by which
# a correction hides the sponsor row it replaces.
LEDGER_SOURCES = ("AI", "AI SYNTHETIC", "AI FLOWFIXED")
NATURAL_SUPERSEDER = ("AI", "N")
SYNTHETIC_SUPERSEDER = ("AI SYNTHETIC", "Y")
# Open/close indicators of synthetic rows that mark an opening balance or a closing sale.
OPEN_CLOSE_MARKERS = ("OB", "CS")
# Partnership codes of real-estate partnerships.
REIT_PARTNERSHIP_CODES = ("I", "B")
DEFAULT_FLOW_SOURCE = "FFX"
SPONSOR_FLOW_SOURCE = "ALT"

LEDGER_COLUMNS = ["trans_source", "account_id", "location_code", "txn_key", "data_source", "activity_as_of_date",
                  "quantity", "amount", "classification", "src_txn_key", "dest_txn_key"]


def txn_key_of(c="txn_id") -> Column:
    return F.col(c).cast("string")


def sponsor_txns_distinct(t: Tables) -> DataFrame:
    """Sponsor transactions with re-sent copies removed (rows equal in txn_id are copies)."""
    return t["sponsor_txns"].dropDuplicates(["txn_id"])


def ledger_scope(t: Tables) -> DataFrame:
    """Distinct external account rows with their normalised sponsor keys and as-of date (no location-128 rule)."""
    # Rows equal in (account_id, location_code) are re-sent copies, so projecting before the
    # distinct gives the same rows while shuffling only the columns the ledger needs.
    acc = t["accounts"].filter(is_external("location_code")).select(
        "account_id", "location_code", "sponsor_code", "sponsor_type", "sponsor_account_no", "as_of_date").distinct()
    acc = with_account_as_of(acc, t, "scope_as_of", networked_fund_rule=False)
    return acc.select("account_id", "location_code", norm("sponsor_code").alias("_s_code"),
                      norm("sponsor_account_no").alias("_s_no"), "scope_as_of")


def _in_scope(df: DataFrame, scope: DataFrame, start, activity: Column) -> DataFrame:
    """Attach every scope row with equal sponsor keys and keep rows inside [start, as-of]."""
    j = df.join(scope, (norm(df["sponsor_code"]) == scope["_s_code"]) & (norm(df["sponsor_account_no"]) == scope["_s_no"]))
    return (j.withColumn("activity_as_of_date", activity)
            .filter((F.col("activity_as_of_date") >= ts(start)) & (F.col("activity_as_of_date") <= F.col("scope_as_of"))))


def txn_code_set(t: Tables) -> DataFrame:
    """Normalised transaction codes of the dictionary (fixed size)."""
    return t["txn_codes"].filter(norm("code_type") == "TXN").select(norm("code").alias("_code")).distinct()


def superseding_keys(t: Tables, synthetic: bool) -> DataFrame:
    """Normalised keys of corrections that hide natural (or synthetic) sponsor rows."""
    source, flag = SYNTHETIC_SUPERSEDER if synthetic else NATURAL_SUPERSEDER
    c = t["txn_corrections"]
    return c.filter((norm("data_source") == source) & (norm("synthetic") == flag)).select(
        norm("txn_key").alias("_sk")).distinct()


def _sponsor_rows(t: Tables, synthetic: bool) -> DataFrame:
    """Sponsor rows of one kind with a known code that no correction supersedes."""
    # Copies agree in every column, so the scan can filter before they are removed.
    s = t["sponsor_txns"].filter(F.col("synthetic") == F.lit(synthetic)).dropDuplicates(["txn_id"])
    s = s.join(F.broadcast(txn_code_set(t)), norm(s["txn_code"]) == F.col("_code"), "left_semi")
    return s.join(superseding_keys(t, synthetic), txn_key_of() == F.col("_sk"), "left_anti")


def transactions_corrected_frame(t: Tables, start=INCEPTION_DATE, *more: Column) -> DataFrame:
    """Corrections of external accounts from ``start`` on; ``more`` adds columns of the correction."""
    start = parse_date(start)
    c = t["txn_corrections"].distinct().filter(norm("data_source").isin(*LEDGER_SOURCES))
    rows = _in_scope(c, ledger_scope(t), start, F.col("activity_date"))
    neg = F.lit(-1).cast("decimal(1,0)")
    return rows.select(
        "account_id", "location_code", "txn_key", "data_source", "activity_as_of_date",
        F.coalesce(F.col("security_id"), F.lit(-1).cast("bigint")).alias("security_id"), "quantity",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(19,4)")).alias("amount"),
        (F.col("ext_flow_amt") * neg).cast("decimal(19,4)").alias("ext_flow_amt"),
        (F.col("int_flow_amt") * neg).cast("decimal(19,4)").alias("int_flow_amt"), *more)


def transactions_natural_frame(t: Tables, start=INCEPTION_DATE, *more: Column) -> DataFrame:
    """Natural sponsor rows from ``start`` on; ``more`` adds columns of the sponsor's row."""
    start = parse_date(start)
    s = _sponsor_rows(t, synthetic=False)
    rows = _in_scope(s, ledger_scope(t), start, F.coalesce(F.col("trade_date"), F.col("as_of_date")))
    return rows.select(
        "account_id", "location_code", txn_key_of().alias("txn_key"), F.lit("AI").alias("data_source"),
        "activity_as_of_date", "quantity",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(19,4)")).alias("amount"),
        F.lit(0).alias("synthetic_open_close_flag"), *more)


def synthetic_amounts(t: Tables, s: DataFrame) -> DataFrame:
    """Add ``amount_out`` to synthetic rows: the amount, else quantity x price on the as-of date, else 0.

    The security is the greatest version id with an equal CUSIP; the price the greatest one
    recorded for that security exactly on the as-of date.
    """
    sec = (t["security_versions"].filter(F.col("cusip").isNotNull())
           .groupBy(norm("cusip").alias("_cusip")).agg(F.max("security_id").alias("_sec_id")))
    prices = (t["security_prices"].groupBy(F.col("security_id").alias("_p_sid"), F.col("price_date").alias("_p_date"))
              .agg(F.max("price").alias("_price")))
    j = s.join(sec, norm(s["cusip"]) == F.col("_cusip"), "left")
    j = j.join(prices, (F.col("_sec_id") == F.col("_p_sid")) & (F.col("as_of_date") == F.col("_p_date")), "left")
    amount = (F.when(F.col("amount").isNotNull() & (F.col("amount") != 0), F.col("amount"))
              .when(F.col("quantity").isNotNull() & F.col("_price").isNotNull(), F.col("quantity") * F.col("_price"))
              .otherwise(F.lit(0)))
    return j.withColumn("amount_out", amount.cast("decimal(38,4)")).drop("_cusip", "_sec_id", "_p_sid", "_p_date",
                                                                        "_price")


def synthetic_amount_imputation_frame(t: Tables) -> DataFrame:
    s = sponsor_txns_distinct(t).filter(F.col("synthetic") == F.lit(True))
    return synthetic_amounts(t, s).select("txn_id", "amount_out")


def transactions_synthetic_frame(t: Tables, start=INCEPTION_DATE, *more: Column) -> DataFrame:
    """Synthetic sponsor rows from ``start`` on, with imputed amounts; ``more`` adds columns of the sponsor's row."""
    start = parse_date(start)
    s = _sponsor_rows(t, synthetic=True)
    rows = _in_scope(s, ledger_scope(t), start, F.coalesce(F.col("trade_date"), F.col("as_of_date")))
    rows = synthetic_amounts(t, rows)
    flag = F.when(norm("open_close_indicator").isin(*OPEN_CLOSE_MARKERS), F.lit(1)).otherwise(F.lit(0))
    return rows.select(
        "account_id", "location_code", txn_key_of().alias("txn_key"), F.lit("AI Synthetic").alias("data_source"),
        "activity_as_of_date", "quantity", F.col("amount_out").alias("amount"),
        flag.alias("synthetic_open_close_flag"), *more)


def superseded_transactions_frame(t: Tables) -> DataFrame:
    """Sponsor transactions hidden by a correction, with the number of distinct matching corrections."""
    s = t["sponsor_txns"].select("txn_id", "synthetic").distinct()
    c = t["txn_corrections"].distinct()
    natural = (norm("data_source") == NATURAL_SUPERSEDER[0]) & (norm("synthetic") == NATURAL_SUPERSEDER[1])
    synthetic = (norm("data_source") == SYNTHETIC_SUPERSEDER[0]) & (norm("synthetic") == SYNTHETIC_SUPERSEDER[1])
    kind = F.when(natural, F.lit(False)).when(synthetic, F.lit(True))
    counts = (c.select(norm("txn_key").alias("_ck"), kind.alias("_for_synthetic"))
              .filter(F.col("_for_synthetic").isNotNull())
              .groupBy("_ck", "_for_synthetic").agg(F.count(F.lit(1)).alias("corrections")))
    j = s.join(counts, (txn_key_of() == F.col("_ck")) & (F.col("synthetic") == F.col("_for_synthetic")))
    return j.select("txn_id", "synthetic", "corrections")


# ---- transfer links -------------------------------------------------------------------------

def scope_numbers(t: Tables) -> DataFrame:
    return (t["accounts"].filter(is_external("location_code") & F.col("sponsor_account_no").isNotNull())
            .select(norm("sponsor_account_no").alias("_no")).distinct())


def link_groups(t: Tables, numbers: DataFrame, within: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Outgoing and incoming link groups keyed by normalised transaction key and location.

    Outgoing: links from an account in ``numbers``, per (source key, source location), with the
    smallest destination key and, separately, the smallest destination location in text order.
    Incoming: the mirror image for links into such an account. With ``within``, further columns of
    ``numbers``, accounts count and groups form separately for each of their values.
    """
    links = t["transfer_links"].distinct().filter(norm("kind") == "LINK")
    out = (links.join(numbers, norm(links["src_account_no"]) == F.col("_no"))
           .groupBy(*within, norm("src_txn_key").alias("_gk"), F.col("src_location_code").alias("_gl"))
           .agg(F.min("dest_txn_key").alias("_o_dest_key"),
                F.min(F.col("dest_location_code").cast("string")).cast("int").alias("_o_dest_loc")))
    inc = (links.join(numbers, norm(links["dest_account_no"]) == F.col("_no"))
           .groupBy(*within, norm("dest_txn_key").alias("_gk"), F.col("dest_location_code").alias("_gl"))
           .agg(F.min("src_txn_key").alias("_i_src_key"),
                F.min(F.col("src_location_code").cast("string")).cast("int").alias("_i_src_loc")))
    return out, inc


def exclusion_keys(t: Tables) -> DataFrame:
    return (t["transfer_links"].filter(norm("kind") == "EXCLUSION")
            .select(norm("src_txn_key").alias("_gk"), F.col("src_location_code").alias("_gl")).distinct()
            .withColumn("_excluded", F.lit(True)))


def with_transfers(df: DataFrame, t: Tables, key: str = "txn_key", loc: str = "location_code",
                   numbers: DataFrame | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """Attach classification (2 source, 1 destination, 6 excluded, 0 none) and the pair's link columns.

    Links count if they touch an account in ``numbers`` (default: any external one); ``within``
    names columns of ``df`` and ``numbers`` whose values are judged separately.
    """
    out, inc = link_groups(t, scope_numbers(t) if numbers is None else numbers, within)
    out = out.withColumn("_o_hit", F.lit(True))
    inc = inc.withColumn("_i_hit", F.lit(True))
    excl = exclusion_keys(t)
    j = df.withColumn("_gk", norm(F.col(key))).withColumn("_gl", F.col(loc))
    j = j.join(out, [*within, "_gk", "_gl"], "left").join(inc, [*within, "_gk", "_gl"], "left").join(
        excl, ["_gk", "_gl"], "left")
    has_out = F.col("_o_hit").isNotNull()
    has_in = F.col("_i_hit").isNotNull()
    classification = (F.when(has_out, F.lit(2)).when(has_in, F.lit(1))
                      .when(F.col("_excluded").isNotNull(), F.lit(6)).otherwise(F.lit(0)))
    return (j.withColumn("classification", classification)
            .withColumn("src_txn_key", F.when(has_out, F.col(key)).when(has_in, F.col("_i_src_key")))
            .withColumn("src_location_code", F.when(has_out, F.col(loc)).when(has_in, F.col("_i_src_loc")))
            .withColumn("dest_txn_key", F.when(has_out, F.col("_o_dest_key")).when(has_in, F.col(key)))
            .withColumn("dest_location_code", F.when(has_out, F.col("_o_dest_loc")).when(has_in, F.col(loc)))
            .drop("_gk", "_gl", "_o_hit", "_o_dest_key", "_o_dest_loc", "_i_hit", "_i_src_key", "_i_src_loc",
                  "_excluded"))


def _txn_locations(t: Tables) -> DataFrame:
    """Each distinct sponsor transaction with the location of every external account it belongs to."""
    s = t["sponsor_txns"].select("txn_id", "sponsor_code", "sponsor_account_no").distinct()
    acc = (t["accounts"].filter(is_external("location_code"))
           .select(norm("sponsor_code").alias("_s_code"), norm("sponsor_account_no").alias("_s_no"), "location_code")
           .distinct())
    j = s.join(acc, (norm(s["sponsor_code"]) == F.col("_s_code")) & (norm(s["sponsor_account_no"]) == F.col("_s_no")))
    return j.select(txn_key_of().alias("txn_key"), "location_code").distinct()


def transfer_pairing_frame(t: Tables) -> DataFrame:
    return with_transfers(_txn_locations(t), t).select(
        "txn_key", "location_code", "src_txn_key", "src_location_code", "dest_txn_key", "dest_location_code")


def transfer_classification_frame(t: Tables) -> DataFrame:
    return with_transfers(_txn_locations(t), t).select("txn_key", "location_code", "classification")


# ---- ledger ---------------------------------------------------------------------------------

def account_transactions_frame(t: Tables, start=INCEPTION_DATE) -> DataFrame:
    """Bag union of the corrected ('AIFF'), natural ('AI') and synthetic ('AIS') rows, with transfer columns.

    Besides the ledger's columns: ``kind`` (correction or sponsor), and the normalised
    ``flow_code`` and ``flow_source`` of each correction, as corrections can share a key.
    """
    start = parse_date(start)
    cols = ["account_id", "location_code", "txn_key", "data_source", "activity_as_of_date", "quantity", "amount"]
    corrected = transactions_corrected_frame(
        t, start, norm("txn_code").alias("flow_code"), norm("txn_source").alias("flow_source")).select(
        F.lit("AIFF").alias("trans_source"), *cols, F.lit("correction").alias("kind"), "flow_code", "flow_source")
    natural = transactions_natural_frame(t, start).select(F.lit("AI").alias("trans_source"), *cols,
                                                          F.lit("sponsor").alias("kind"))
    synthetic = transactions_synthetic_frame(t, start).select(
        F.lit("AIS").alias("trans_source"), *cols[:-1], F.col("amount").cast("decimal(19,4)").alias("amount"),
        F.lit("sponsor").alias("kind"))
    ledger = corrected.unionByName(natural.unionByName(synthetic), allowMissingColumns=True)
    return with_transfers(ledger, t).select(*LEDGER_COLUMNS, "kind", "flow_code", "flow_source")


def dropped_unknown_codes(t: Tables) -> DataFrame:
    """Sponsor rows the ledger drops because their code is not a dictionary transaction code."""
    s = sponsor_txns_distinct(t)
    return s.join(F.broadcast(txn_code_set(t)), norm(s["txn_code"]) == F.col("_code"), "left_anti")


# ---- per-transaction attributes -------------------------------------------------------------

def flow_flags(t: Tables, flow_source: str = DEFAULT_FLOW_SOURCE) -> DataFrame:
    """Flow-mapping values of every sponsor transaction and correction (several matches repeat the row)."""
    fs = flow_source.rstrip().upper()
    m = t["txn_codes"].distinct().filter(norm("code_type") == "FLOW")
    flags = ["fee_flag", "dividend_flag", "flow_flag", "trade_flag"]
    mapping = m.select(norm("code").alias("_m_code"), norm("source").alias("_m_source"),
                       F.col("code").alias("_m_code_raw"), F.col("description").alias("_m_desc"),
                       F.col("reversal_code").alias("_m_rev"), *[F.col(f).alias(f"_m_{f}") for f in flags])
    s = t["sponsor_txns"].select("txn_id", "detail_code", "txn_code").distinct()
    s_key = F.when(~is_blank("detail_code") & ~F.regexp_like(F.col("detail_code"), F.lit(r"^\s*$")),
                   F.substring("detail_code", 1, 6)).otherwise(F.substring("txn_code", 1, 4))
    s = s.select(txn_key_of().alias("txn_key"), F.lit("sponsor").alias("kind"), norm(s_key).alias("_key"),
                 F.lit(SPONSOR_FLOW_SOURCE).alias("_src"), F.lit(True).alias("_eligible"))
    c = t["txn_corrections"].distinct()
    c = c.select("txn_key", F.lit("correction").alias("kind"), norm("txn_code").alias("_key"),
                 F.lit(fs).alias("_src"), (norm("txn_source") == F.lit(fs)).alias("_eligible"))
    rows = s.unionByName(c)
    j = rows.join(F.broadcast(mapping), (F.col("_key") == F.col("_m_code")) & (F.col("_src") == F.col("_m_source"))
                  & F.coalesce(F.col("_eligible"), F.lit(False)), "left")
    hit = F.col("_m_code").isNotNull()
    return j.select(
        "txn_key", "kind",
        F.when(hit, F.col("_m_code_raw")).otherwise(F.lit("N/A")).alias("source_code"),
        F.when(hit, F.col("_m_desc")).otherwise(F.lit("N/A")).alias("source_code_description"),
        F.when(hit, F.col("_m_rev")).otherwise(F.lit("0")).alias("reversal_code"),
        *[F.coalesce(F.col(f"_m_{f}"), F.lit(0)).alias(f) for f in flags])


def reit_flag_frame(t: Tables) -> DataFrame:
    v = t["security_versions"].withColumn("_reit", norm("partnership_code").isin(*REIT_PARTNERSHIP_CODES))
    by_cusip = v.filter(F.col("cusip").isNotNull()).groupBy(norm("cusip").alias("_cusip")).agg(
        F.max(F.col("_reit").cast("int")).alias("_r"))
    by_id = v.groupBy(F.col("security_id").alias("_sid")).agg(F.max(F.col("_reit").cast("int")).alias("_r"))
    s = t["sponsor_txns"].select("txn_id", "cusip").distinct()
    s = s.join(by_cusip, norm(s["cusip"]) == F.col("_cusip"), "left").groupBy(txn_key_of().alias("txn_key")).agg(
        F.max(F.coalesce(F.col("_r"), F.lit(0))).alias("reit_flag")).withColumn("kind", F.lit("sponsor"))
    c = t["txn_corrections"].select("txn_key", "security_id").distinct()
    c = c.join(by_id, c["security_id"] == F.col("_sid"), "left").groupBy("txn_key").agg(
        F.max(F.coalesce(F.col("_r"), F.lit(0))).alias("reit_flag")).withColumn("kind", F.lit("correction"))
    return s.unionByName(c).select("txn_key", "kind", "reit_flag")


def transaction_descriptions_frame(t: Tables, flow_source: str = DEFAULT_FLOW_SOURCE) -> DataFrame:
    v = t["security_versions"]
    by_cusip = v.filter(F.col("cusip").isNotNull()).groupBy(norm("cusip").alias("_cusip")).agg(
        F.max("description").alias("_sec_desc"))
    by_id = v.groupBy(F.col("security_id").alias("_sid")).agg(F.max("description").alias("_sec_desc"))
    codes = t["txn_codes"]
    txn_desc = codes.filter(norm("code_type") == "TXN").groupBy(norm("code").alias("_code")).agg(
        F.max("description").alias("_code_desc"))
    flow_desc = (codes.filter((norm("code_type") == "FLOW") & (norm("source") == flow_source.rstrip().upper()))
                 .groupBy(norm("code").alias("_code")).agg(F.max("description").alias("_code_desc")))
    s = t["sponsor_txns"].select("txn_id", "cusip", "txn_code").distinct()
    s = (s.join(by_cusip, norm(s["cusip"]) == F.col("_cusip"), "left")
         .join(F.broadcast(txn_desc), norm(s["txn_code"]) == F.col("_code"), "left")
         .groupBy(txn_key_of().alias("txn_key"))
         .agg(F.coalesce(F.max("_sec_desc"), F.max("_code_desc"), F.lit("")).alias("description"))
         .withColumn("kind", F.lit("sponsor")))
    c = t["txn_corrections"].select("txn_key", "security_id", "txn_code", "description_override").distinct()
    c = (c.join(by_id, c["security_id"] == F.col("_sid"), "left")
         .join(F.broadcast(flow_desc), norm(c["txn_code"]) == F.col("_code"), "left")
         .groupBy("txn_key")
         .agg(F.coalesce(F.max("description_override"), F.max("_sec_desc"), F.max("_code_desc"), F.lit(""))
              .alias("description"))
         .withColumn("kind", F.lit("correction")))
    return s.unionByName(c).select("txn_key", "kind", "description")


def unknown_txn_codes_frame(t: Tables) -> DataFrame:
    """Sponsor transaction codes missing from the dictionary, with transaction and account counts."""
    s = t["sponsor_txns"].select("txn_id", "txn_code", "sponsor_code", "sponsor_account_no").distinct()
    s = s.join(F.broadcast(txn_code_set(t)), norm(s["txn_code"]) == F.col("_code"), "left_anti")
    return (s.groupBy(norm("txn_code").alias("code"))
            .agg(F.count_distinct("txn_id").alias("txns"),
                 F.count_distinct(norm("sponsor_code"), norm("sponsor_account_no")).alias("accounts")))


def monthly_account_flows_frame(t: Tables, start=INCEPTION_DATE) -> DataFrame:
    """Monthly ledger totals per account: all amounts, flow amounts, row and transfer counts."""
    ledger = account_transactions_frame(t, start)
    flags = flow_flags(t).filter(F.col("kind") == "sponsor").groupBy("txn_key", "kind").agg(
        F.max("flow_flag").alias("_sponsor_flow"))
    codes = t["txn_codes"].filter((norm("code_type") == "FLOW") & (norm("source") == DEFAULT_FLOW_SOURCE)).groupBy(
        norm("code").alias("flow_code"), norm("source").alias("flow_source")).agg(
        F.max("flow_flag").alias("_correction_flow"))
    j = ledger.join(flags, ["txn_key", "kind"], "left").join(
        F.broadcast(codes), ["flow_code", "flow_source"], "left").withColumn(
        "_flow", F.coalesce("_correction_flow", "_sponsor_flow"))
    month = F.to_date(F.date_trunc("month", F.col("activity_as_of_date")))
    return (j.groupBy("account_id", "location_code", month.alias("month"))
            .agg(F.sum("amount").cast("decimal(38,4)").alias("amount"),
                 F.coalesce(F.sum(F.when(F.col("_flow") == 1, F.col("amount"))),
                            F.lit(0)).cast("decimal(38,4)").alias("flow_amount"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("classification").isin(1, 2), 1)).alias("transfers")))
