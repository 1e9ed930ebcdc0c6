"""Fields of the account summary, worked out by hand. All accounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from custodia.plans import transactions

EARLY, LATE = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)


def account(number, location=4, **values):
    return {"account_id": number, "location_code": location} | values


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_partnerships_are_flagged_once(build):
    t = build(security_versions=[{"security_id": 5, "cusip": "abc", "partnership_code": "I"},
                                 {"security_id": 5, "cusip": "ABC ", "partnership_code": "X"},
                                 {"security_id": 6, "cusip": "def", "partnership_code": "X"}],
              sponsor_txns=[{"txn_id": 1, "cusip": "ABC"}, {"txn_id": 2, "cusip": "def"}, {"txn_id": 3}],
              txn_corrections=[{"txn_key": "1", "security_id": 6}, {"txn_key": "k", "security_id": 5}])
    assert rows(transactions.reit_flag_frame(t), "txn_key", "kind", "reit_flag") == [
        ("1", "correction", 0), ("1", "sponsor", 1), ("2", "sponsor", 0), ("3", "sponsor", 0), ("k", "correction", 1)]
