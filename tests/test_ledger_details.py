"""Details of ledger rows and queued ledgers, with values worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from custodia import queries
from custodia.plans.ledger_details import ledger_details_frame, requested_transactions_frame, unstarted_requests_frame
from custodia.sources.tables import Tables
from helpers import spark_rows

DAY = dt.datetime(2024, 3, 15)
CALENDAR = [{"day": DAY - dt.timedelta(days=i), "is_trading_day": i != 1} for i in range(5)]
OWNER = {"sponsor_code": "S", "sponsor_account_no": "9"}
ACCOUNT = OWNER | {"account_id": 1, "location_code": 4, "as_of_date": DAY}
BUY = {"code": "BUY", "code_type": "TXN", "description": "Bought"}
FLOWS = [{"code": "DEP", "code_type": "FLOW", "source": "FFX", "description": "deposit", "flow_flag": 1, "ps_transfer_flag": 5},
         {"code": "IN", "code_type": "FLOW", "source": "ALT", "description": "paid in", "interest_flag": 1, "reversal_code": "R"}]
FUND = {"security_id": 5, "security_source_code": 2, "security_no": 50, "cusip": "ab ", "symbol": "F", "partnership_code": "i"}


def sponsor_row(number, **values):
    return OWNER | {"txn_id": number, "synthetic": False, "txn_code": "BUY", "trade_date": DAY} | values


def correction(key, **values):
    return OWNER | {"txn_key": key, "data_source": "AI", "synthetic": "N", "activity_date": DAY, "txn_source": "FFX"} | values


def test_a_sponsor_row_finds_its_security_by_cusip_and_its_flags_by_detail_code(build):
    t = build(accounts=[ACCOUNT], txn_codes=[BUY, *FLOWS], security_versions=[FUND, FUND | {"security_id": 6, "cusip": "AB"}],
              sponsor_txns=[sponsor_row(1, cusip="AB", detail_code="in "), sponsor_row(2, detail_code="  ")])
    known, unknown = sorted(ledger_details_frame(t).collect(), key=lambda r: r.txn_key)
    assert (known.security_id, known.symbol, known.reit_flag, known.transaction_description) == (6, "F", 1, "Bought")
    assert (known.source_code, known.reversal_code, known.interest_flag, known.flow_flag, known.ps_transfer_flag) == (
        "IN", "R", 1, 0, None)
    assert (unknown.security_id, unknown.security_no, unknown.cusip, unknown.reit_flag) == (-1, 0, "", 0)
    assert (unknown.source_code, unknown.reversal_code, unknown.interest_flag) == ("N/A", "0", 0)
    assert (known.transaction_source, known.ext_flow_amt, known.synthetic_open_close_flag) == (18, None, 0)


def test_corrections_that_share_a_key_keep_their_own_details(build):
    t = build(accounts=[ACCOUNT], txn_codes=[BUY, *FLOWS], security_versions=[FUND | {"description": "Fund"}],
              txn_corrections=[correction("k", security_id=5, txn_code="dep", ext_flow_amt=Decimal(3)),
                               correction("k", txn_code="DEP", txn_source="OTHER"),
                               correction("k", txn_code="IN", txn_source="ALT", description_override="Adjusted")])
    rows = ledger_details_frame(t).collect()
    assert sorted((r.transaction_description, r.flow_flag, r.ps_transfer_flag, r.security_id, r.ext_flow_amt) for r in rows) == [
        ("Adjusted", 0, None, -1, None), ("Fund", 1, 5, 5, -3), ("deposit", 0, None, -1, None)]


def test_a_row_repeats_for_each_mapping_row(build):
    t = build(accounts=[ACCOUNT], txn_codes=[BUY, FLOWS[1], FLOWS[1], FLOWS[1] | {"description": "again"}],
              sponsor_txns=[sponsor_row(1, detail_code="IN")])
    assert sorted(r.source_code_description for r in ledger_details_frame(t).collect()) == ["again", "paid in"]


def test_details_agree_with_the_ledger_and_with_each_report_of_details(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = queries.detailed_transactions(spark, folder).cache()
        ledger = queries.account_transactions(spark, folder)
        assert set(spark_rows(found.select(ledger.columns))) == set(spark_rows(ledger))
        assert found.filter("source_code = 'N/A'").count() <= ledger.count() <= found.count()
        sponsor = found.filter("trans_source <> 'AIFF'").withColumn("description", F.col("transaction_description"))
        for report in (queries.flow_flag_mapping, queries.reit_flag, queries.transaction_descriptions):
            known = report(spark, folder).filter("kind = 'sponsor'").drop("kind")
            assert set(spark_rows(sponsor.select(known.columns))) <= set(spark_rows(known))


def test_transfers_are_judged_within_a_request(build):
    link = {"kind": "link", "src_txn_key": "1", "src_account_no": "9", "src_location_code": 4, "dest_account_no": "8",
            "dest_txn_key": "2", "dest_location_code": 8}
    other = {"account_id": 2, "location_code": 8, "sponsor_code": "S", "sponsor_account_no": "8", "as_of_date": DAY}
    # A second link, made up for the test, names account 1 as the sender of account 2's transaction.
    second = link | {"src_txn_key": "2", "src_location_code": 8, "dest_account_no": "7", "dest_txn_key": "3", "dest_location_code": 4}
    t = build(accounts=[ACCOUNT, other, ACCOUNT | {"account_id": 3, "location_code": 1}], txn_codes=[BUY], trading_calendar=CALENDAR,
              sponsor_txns=[sponsor_row(1), sponsor_row(2, sponsor_account_no="8"),
                            sponsor_row(3, trade_date=DAY - dt.timedelta(days=3))],
              transfer_links=[link, second],
              report_requests=[{"request_id": 1, "start_date": DAY - dt.timedelta(days=1)}, {"request_id": 2, "since_inception": True},
                               {"request_id": 3, "start_date": DAY - dt.timedelta(days=30)}],
              request_accounts=[{"request_id": r, "account_id": a} for r, a in
                                ((1, 2), (2, 1), (2, 2), (2, 2), (2, 3), (2, None), (3, 1))])
    rows = Counter((r.request_id, r.txn_key, r.classification, r.dest_txn_key) for r in requested_transactions_frame(t).collect())
    assert rows == {(1, "2", 1, "2"): 1, (2, "1", 2, "2"): 1, (2, "2", 2, "3"): 2, (2, "3", 0, None): 1}
    assert [r.request_id for r in unstarted_requests_frame(t).collect()] == [3]


def test_a_ledger_request_doesnt_depend_on_others(spark, small_dir):
    t = Tables(spark, small_dir)
    found = requested_transactions_frame(t).cache()
    for (number,) in t["report_requests"].select("request_id").limit(2).collect():
        own = t.with_table("request_accounts", t["request_accounts"].filter(F.col("request_id") == number))
        assert spark_rows(requested_transactions_frame(own)) == spark_rows(found.filter(F.col("request_id") == number))
