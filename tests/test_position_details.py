"""Details of positions, price dates and visibility, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

from custodia import queries
from custodia.plans.position_details import position_details_frame, requested_positions_frame, unpriced_requests_frame
from custodia.plans.visibility import with_exclusion

JUNE = dt.datetime(2026, 6, 30)
FRIDAY, SUNDAY, MONDAY = (dt.datetime(2024, 3, d) for d in (15, 17, 18))
CALENDAR = [{"day": FRIDAY + dt.timedelta(days=i), "is_trading_day": i not in (1, 2)} for i in range(5)]
SECURITY = {"security_id": 5, "security_source_code": 1}
DIRECT, NETWORKED, HOUSE = ({"account_id": a, "location_code": loc} for a, loc in ((1, 4), (2, 256), (3, 1)))


def position(number, account, **values):
    return {"position_id": number, "position_source_code": 1, "quantity": Decimal(2), "market_value": Decimal(30)} \
        | SECURITY | account | values


def test_a_missing_value_in_a_rule_stands_for_any(build, spark):
    rules = [(1, "DESK1 ", 4, None), (1, None, None, 70), (1, None, None, 70), (1, "desk2", None, 71), (2, None, None, None)]
    t = build(visibility_rules=[{"firm_id": f, "user_name": u, "location_code": loc, "position_id": p} for f, u, loc, p in rules])
    shown = [(1, "desk1", 4, 1), (1, "desk1", 8, 1), (1, "x", 8, 70), (1, None, None, 70), (1, "desk2", 8, 71),
             (1, None, 8, 71), (2, None, None, None), (3, "desk1", 4, 70)]
    rows = spark.createDataFrame(shown, "firm_id int, user_name string, location_code int, position_id long")
    hidden = {tuple(r)[:4]: r.exclude_position for r in with_exclusion(rows, t).collect()}
    assert [hidden[s] for s in shown] == [1, 0, 1, 1, 1, 0, 1, 0]
