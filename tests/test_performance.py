"""Values, returns, gains and checks of the ledger, against values worked out by hand or one by one."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from custodia.plans import performance

OWNER = {"sponsor_code": "S", "sponsor_account_no": "9"}
ACCOUNT = OWNER | {"account_id": 1, "location_code": 4, "as_of_date": dt.datetime(2026, 6, 30)}
FUND = {"security_id": 5, "cusip": "AB"}
CODES = [{"code": "BUY", "code_type": "TXN"}, {"code": "BUY", "code_type": "FLOW", "source": "ALT", "flow_flag": 1},
         {"code": "BUY", "code_type": "FLOW", "source": "ALT", "flow_flag": 1, "description": "again"}, {"code": "DIV", "code_type": "TXN"}]


def moved(number, day, quantity, amount=0, **values):
    return OWNER | {"txn_id": number, "synthetic": False, "txn_code": "BUY", "cusip": "AB", "trade_date": day,
                    "quantity": None if quantity is None else D(quantity), "amount": D(amount)} | values


def price(day, value):
    return {"security_id": 5, "price_date": day, "price": None if value is None else D(value)}


@pytest.fixture
def ledger(build):
    def tables(*moves, **more):
        return build(accounts=[ACCOUNT], txn_codes=CODES, security_versions=[FUND], sponsor_txns=moves, **more)

    return tables


def day(year, month=1, number=1):
    return dt.datetime(year, month, number)


def test_units_and_prices_carry_forward(ledger):
    t = ledger(moved(1, day(2019, 5), 3), moved(2, day(2021), 1), moved(3, day(2023), -4), moved(4, day(2019), 7, cusip="??"),
               moved(5, day(2025), "0.5"), moved(6, day(2026), 9),
               security_prices=[price(day(2018), 9), price(day(2020, 12, 31), "2.00005"), price(day(2020, 12, 31), 1),
                                price(day(2021, 6), None), price(day(2022, 6), 4), price(day(2026), 50)])
    rows = performance.year_end_values_frame(t).collect()
    assert sorted((r.year, r.units, r.price, r.value) for r in rows) == [
        (2019, 3, 9, 27), (2020, 3, D("2.00005"), D("6.0002")), (2021, 4, D("2.00005"), D("8.0002")), (2022, 4, 4, 16),
        (2025, D("0.5"), 4, 2)]


def test_an_investment_without_a_price_has_no_value(ledger):
    (row,) = performance.year_end_values_frame(ledger(moved(1, day(2025), -2))).collect()
    assert (row.units, row.price, row.price_date, row.value) == (-2, None, None, None)


def test_returns_weigh_flows_by_the_rest_of_the_year(ledger):
    t = ledger(moved(1, day(2022, 12, 31), 10, 100), moved(2, day(2024, 7, 1), 5, 60), moved(3, day(2024, 3), 0, 9, txn_code="DIV"),
               security_prices=[price(day(2022), 10), price(day(2024, 12), 12)])
    rows = {r.year: r for r in performance.annual_returns_frame(t).collect()}
    assert {y: (r.begin_value, r.net_flow, r.end_value) for y, r in rows.items()} == {
        2022: (0, 100, 100), 2023: (100, 0, 100), 2024: (100, 60, 180), 2025: (180, 0, 180)}
    # A flow on the last day weighs nothing, so the first year has no return.
    assert (rows[2022].weighted_flow, rows[2022].annual_return, rows[2023].annual_return) == (0, None, 0)
    assert rows[2024].weighted_flow == pytest.approx(60 * 183 / 366)
    assert rows[2024].annual_return == pytest.approx((180 - 100 - 60) / (100 + 30))


def test_breaks_name_the_side_that_knows_a_security(ledger):
    def held(number, quantity, **values):
        return {"position_id": number, "account_id": 1, "location_code": 4, "security_id": 5, "quantity": D(quantity)} | values

    both = {"sponsor_account_id": 1, "sponsor_location_code": 4}
    t = ledger(moved(1, day(2020), 3), moved(2, day(2020), 2, cusip="CD"), moved(3, day(2020), None, cusip="EF"),
               holdings=[held(1, 1, **both), held(1, 9, loaded_at=day(2021), **both), held(2, 2, security_id=6),
                         held(3, 4, security_id=8), held(4, 4, account_id=77)])
    versions = t["security_versions"]
    more = t.spark.createDataFrame([(6, "CD"), (7, "EF")], "security_id long, cusip string")
    t = t.with_table("security_versions", versions.unionByName(more, allowMissingColumns=True))
    assert sorted((r.security_id, r.ledger_units, r.held_units, r.difference, r.side) for r in
                  performance.holdings_breaks_frame(t).collect()) == [(5, 3, 9, 6, "both"), (8, 0, 4, 4, "holdings")]


def first_in_first_out(moves):
    """(sale, lot, units) by taking each sale from the oldest open purchases; lot is None for the rest."""
    lots, matched = [], []
    for key, quantity in moves:
        if quantity > 0:
            lots.append([key, quantity])
            continue
        left = -quantity
        while left and lots:
            units = min(left, lots[0][1])
            matched.append((key, lots[0][0], units))
            left, lots[0][1] = left - units, lots[0][1] - units
            if not lots[0][1]:
                lots.pop(0)
        if left:
            matched.append((key, None, left))
    return matched


def test_sales_take_the_oldest_units(ledger):
    r, moves, wanted = random.Random(3), [], []
    securities = [{"security_id": i, "cusip": str(i)} for i in range(1, 9)]
    for security in securities:
        own = []
        for _ in range(40):
            quantity = r.choice([-3, -2, -1, D("-0.5"), 1, 2, D("1.5")])
            own.append((len(moves) + 100, day(2020, 1, r.randint(1, 28)), quantity))
            moves.append(moved(own[-1][0], own[-1][1], quantity, r.randint(1, 90), cusip=security["cusip"]))
        own.sort(key=lambda m: (m[1], m[2] < 0, str(m[0])))
        wanted += first_in_first_out([(str(k), q) for k, _, q in own])
    t = ledger(*moves, moved(1, day(2020), 0, cusip="1"), moved(2, day(2020), None, cusip="1"))
    t = t.with_table("security_versions", t["security_versions"].limit(0).unionByName(
        t.spark.createDataFrame([tuple(s.values()) for s in securities], "security_id long, cusip string"), allowMissingColumns=True))
    rows = performance.realized_gains_frame(t).collect()
    assert sorted((x.sale_txn_key, x.lot_txn_key or "", x.units) for x in rows) == sorted((s, lot or "", u) for s, lot, u in wanted)
    by_key = {str(m["txn_id"]): m for m in moves}
    for x in rows:
        sale, lot = by_key[x.sale_txn_key], by_key.get(x.lot_txn_key)
        assert x.proceeds == pytest.approx(float(sale["amount"] * x.units / -sale["quantity"]))
        if lot:
            assert x.cost == pytest.approx(float(lot["amount"] * x.units / lot["quantity"]))
            assert (x.gain, x.held_days) == (pytest.approx(x.proceeds - x.cost), (sale["trade_date"] - lot["trade_date"]).days)
        else:
            assert (x.cost, x.gain, x.held_days, x.lot_date) == (None,) * 4


def test_late_rows_and_corrections_restate_a_month(ledger):
    march = day(2024, 3, 10)
    fix = OWNER | {"txn_key": "3", "data_source": "AI", "synthetic": "N", "activity_date": march, "amount": D(50)}
    t = ledger(moved(1, march, 1, 5, loaded_at=day(2024, 4, 15)), moved(2, day(2024, 4), 1, 7, loaded_at=day(2024, 5, 16)),
               moved(3, march, 1, 40), moved(4, day(2024, 6), 1, 1, loaded_at=day(2024, 7, 15) + dt.timedelta(hours=23)),
               txn_corrections=[fix | {"corrected_at": day(2024, 4, 16)}])
    assert sorted(tuple(r)[2:] for r in performance.restated_months_frame(t).collect()) == [
        (dt.date(2024, 3, 1), 2, 2, 45, 55, 10), (dt.date(2024, 4, 1), 0, 1, 0, 7, 7)]
    early = t.with_table("txn_corrections", t["txn_corrections"].withColumn("corrected_at", t["txn_corrections"]["activity_date"]))
    assert [r.month.month for r in performance.restated_months_frame(early).collect()] == [4]


def test_restated_months_agree_with_the_ledger(spark, small_dir):
    from custodia.plans.transactions import account_transactions_frame
    from custodia.sources.tables import Tables

    t = Tables(spark, small_dir)
    totals = defaultdict(lambda: [0, 0])
    for r in account_transactions_frame(t).collect():
        month = totals[r.account_id, r.location_code, r.activity_as_of_date.date().replace(day=1)]
        month[0] += 1
        month[1] += r.amount
    rows = performance.restated_months_frame(t).collect()
    assert rows
    for r in rows:
        assert [r.current_rows, r.current_amount] == totals.get((r.account_id, r.location_code, r.month), [0, 0])
