"""The transaction ledger with the security, flow flags and description of every row.

Every row brings along the codes of its own transaction or correction, so corrections that share a
key keep their own details. Securities are looked up through one key, which stands for a CUSIP or
for a security id, in a table that holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import DEFAULT_REPORT_DATE, INCEPTION_DATE, OPEN_START, is_external, is_white, norm, ts
from custodia.operators.relational import conform
from custodia.plans.calendar import with_price_date
from custodia.plans.position_details import listed_accounts
from custodia.plans.transactions import (DEFAULT_FLOW_SOURCE, REIT_PARTNERSHIP_CODES, SPONSOR_FLOW_SOURCE,
                                         transactions_corrected_frame, transactions_natural_frame,
                                         transactions_synthetic_frame, with_transfers)
from custodia.sources.tables import Tables

FLOW_FLAGS = ("fee_flag", "dividend_flag", "cap_gain_flag", "dividend_reinvest_flag", "cap_gain_reinvest_flag",
              "interest_flag", "principal_payment_flag", "flow_flag", "security_flow_flag",
              "check_internal_exchange_flag", "apply_offsetting_flow_flag", "investment_redemption_flag", "trade_flag")
TRANSFER_FLAGS = ("ps_transfer_flag", "exclude_from_classification")
DETAILS = (
    "trans_source string, transaction_source int, account_id bigint, location_code int, txn_key string, "
    "data_source string, activity_as_of_date timestamp_ntz, quantity decimal(18,6), amount decimal(19,4), "
    "ext_flow_amt decimal(19,4), int_flow_amt decimal(19,4), synthetic_open_close_flag int, classification int, "
    "src_txn_key string, dest_txn_key string, src_location_code int, dest_location_code int, security_id bigint, "
    "security_source_code int, security_no bigint, security_type_id int, cusip string, symbol string, reit_flag int, "
    "transaction_description string, source_code string, source_code_description string, reversal_code string, "
    + ", ".join(f"{f} int" for f in FLOW_FLAGS + TRANSFER_FLAGS))
REQUESTED = "request_id bigint, " + DETAILS
# Values of rows whose security is unknown.
NO_SECURITY = {"security_id": -1, "security_source_code": 0, "security_no": 0, "security_type_id": 0, "cusip": "", "symbol": ""}


def _by_cusip(cusip) -> Column:
    return F.concat(F.lit("cusip "), norm(cusip))


def _by_id(security_id) -> Column:
    return F.concat(F.lit("id "), F.col(security_id).cast("string"))


def ledger_rows(t: Tables, start=INCEPTION_DATE) -> DataFrame:
    """Corrected, natural and synthetic rows with the codes that their details are found by.

    ``security_key`` leads to the security, ``flow_code`` and ``flow_source`` to the flow mapping,
    ``text_code`` and ``text_source`` to the description of the code. Only corrections of the
    default flow source have a mapping.
    """
    own = ["security_key", "flow_code", "flow_source", "text_code", "text_source"]
    detail = F.when(~is_white("detail_code"), F.substring("detail_code", 1, 6)).otherwise(F.substring("txn_code", 1, 4))
    sponsor = [_by_cusip("cusip"), norm(detail), F.lit(SPONSOR_FLOW_SOURCE), norm("txn_code"), F.lit("")]
    mapped = F.when(norm("txn_source") == DEFAULT_FLOW_SOURCE, DEFAULT_FLOW_SOURCE)
    correction = [_by_id("security_id"), norm("txn_code"), mapped, norm("txn_code"), F.lit(DEFAULT_FLOW_SOURCE)]
    corrected = transactions_corrected_frame(
        t, start, *[c.alias(n) for c, n in zip(correction, own, strict=True)], "description_override").withColumn(
        "synthetic_open_close_flag", F.lit(0))
    natural, synthetic = (frame(t, start, *[c.alias(n) for c, n in zip(sponsor, own, strict=True)])
                          for frame in (transactions_natural_frame, transactions_synthetic_frame))
    parts = [("AIFF", 20, corrected.drop("security_id")), ("AI", 18, natural), ("AIS", 19, synthetic)]
    first, *rest = [df.withColumns({"trans_source": F.lit(name), "transaction_source": F.lit(number),
                                    "amount": F.col("amount").cast("decimal(19,4)")}) for name, number, df in parts]
    for part in rest:
        first = first.unionByName(part, allowMissingColumns=True)
    return first


def with_security(rows: DataFrame, t: Tables) -> DataFrame:
    """Add the greatest values of the security versions that a row's CUSIP or security id leads to."""
    reit = norm("partnership_code").isin(*REIT_PARTNERSHIP_CODES).cast("int")
    securities = t["security_versions"].select(
        F.explode(F.array(_by_cusip("cusip"), _by_id("security_id"))).alias("security_key"), *NO_SECURITY,
        F.col("description").alias("_text"), reit.alias("reit_flag")).filter("security_key is not null")
    found = securities.groupBy("security_key").agg(*[F.max(c).alias(c) for c in (*NO_SECURITY, "_text", "reit_flag")])
    return rows.join(found, "security_key", "left").withColumns(
        {c: F.coalesce(c, F.lit(v)) for c, v in {**NO_SECURITY, "reit_flag": 0}.items()})


def flow_mapping(t: Tables) -> DataFrame:
    """Mapping rows of the code dictionary, which has a fixed size, by normalised code and source."""
    codes = t["txn_codes"].distinct().filter((norm("code_type") == "FLOW") & norm("source").isin(
        SPONSOR_FLOW_SOURCE, DEFAULT_FLOW_SOURCE))
    return codes.select(norm("code").alias("flow_code"), norm("source").alias("flow_source"), F.lit(True).alias("_mapped"),
                        F.col("code").alias("source_code"), F.col("description").alias("source_code_description"),
                        "reversal_code", *FLOW_FLAGS, *TRANSFER_FLAGS)


def code_texts(t: Tables) -> DataFrame:
    """Greatest description of each transaction code (source '') and of each default flow code."""
    codes = t["txn_codes"]
    source = F.when(norm("code_type") == "TXN", "").when(
        (norm("code_type") == "FLOW") & (norm("source") == DEFAULT_FLOW_SOURCE), DEFAULT_FLOW_SOURCE)
    return codes.select(norm("code").alias("text_code"), source.alias("text_source"), "description").filter(
        "text_source is not null").groupBy("text_code", "text_source").agg(F.max("description").alias("_code_text"))


def described(rows: DataFrame, t: Tables) -> DataFrame:
    """Add security, description and flow mapping; a row that matches several mapping rows repeats."""
    rows = with_security(rows, t).join(F.broadcast(code_texts(t)), ["text_code", "text_source"], "left").join(
        F.broadcast(flow_mapping(t)), ["flow_code", "flow_source"], "left")
    unmapped = {"source_code": "N/A", "source_code_description": "N/A", "reversal_code": "0"}
    return rows.withColumns({
        "transaction_description": F.coalesce("description_override", "_text", "_code_text", F.lit("")),
        **{c: F.when(F.col("_mapped"), F.col(c)).otherwise(v) for c, v in unmapped.items()},
        **{c: F.coalesce(c, F.lit(0)) for c in FLOW_FLAGS}})


def ledger_details_frame(t: Tables, start=INCEPTION_DATE) -> DataFrame:
    """The ledger of all external accounts with everything a reader needs on each row."""
    return conform(described(with_transfers(ledger_rows(t, start), t), t), DETAILS)


# ---- queued requests ------------------------------------------------------------------------

def transaction_requests(t: Tables) -> DataFrame:
    """Start of each queued request; NULL if no trading day precedes the requested one."""
    asked = F.coalesce("start_date", ts(DEFAULT_REPORT_DATE))
    return with_price_date(t["report_requests"], t, asked, "trading_start").select(
        "request_id", "start_date", F.when(F.col("since_inception"), ts(INCEPTION_DATE)).otherwise(F.col("trading_start")).alias("start"))


def requested_transactions_frame(t: Tables) -> DataFrame:
    """The ledger of every queued request, over the external accounts that it lists.

    Each listed account's rows are found and described once, whatever the number of requests.
    Transfers are judged within a request: a link counts only if it touches one of its accounts.
    A repeated entry repeats the account's rows.
    """
    listed = listed_accounts(t)
    accounts = t["accounts"].join(listed.select("account_id").distinct(), "account_id", "left_semi")
    rows = described(ledger_rows(t.with_table("accounts", accounts.select(t["accounts"].columns)), OPEN_START), t)
    requests = transaction_requests(t).filter(F.col("start").isNotNull()).select("request_id", "start")
    asked = listed.join(requests, "request_id")
    rows = rows.join(asked, "account_id").filter(F.col("activity_as_of_date") >= F.col("start"))
    numbers = accounts.filter(is_external("location_code") & F.col("sponsor_account_no").isNotNull()).select(
        "account_id", norm("sponsor_account_no").alias("_no")).join(asked, "account_id").select("request_id", "_no").distinct()
    judged = with_transfers(rows, t, numbers=numbers, within=("request_id",))
    return conform(judged.withColumn("_entry", F.explode(F.sequence(F.lit(1), "entries"))), REQUESTED)


def unstarted_requests_frame(t: Tables) -> DataFrame:
    """Requests that give no ledger because no trading day precedes their start date."""
    return transaction_requests(t).filter(F.col("start").isNull()).select("request_id", "start_date")
