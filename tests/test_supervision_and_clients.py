"""Tasks through the representative hierarchy and holdings of tied accounts, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from custodia.plans.clients import account_clients, client_holdings_frame
from custodia.plans.supervision import outside_reviews_frame, supervision_rollup_frame

OLD, NEW = dt.datetime(2026, 7, 14), dt.datetime(2026, 7, 15)
# c reports to b and b to a; x and y manage each other; "gone" is no representative.
REPS = [{"rep_id": r, "manager_id": m} for r, m in (("a", "gone"), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), ("alone", " "))]


def task(number, rep, **values):
    return {"task_id": number, "tenant_id": 1, "source": "review", "rep_id": rep, "updated_at": OLD, "status": "s"} | values


def test_tasks_count_once_for_everyone_above(build):
    t = build(reps=REPS, review_tasks=[
        task(1, "c", due_date=OLD), task(2, "c", due_date=NEW), task(3, "a"), task(4, "x"), task(5, "alone"), task(6, None),
        task(7, "c", completion_date=OLD, updated_at=NEW), task(7, "c"), task(8, "c", tenant_id=3)],
        task_activity=[{"activity_id": i, "task_id": 1, "kind": "risk", "text": "r"} for i in (1, 2)]
        + [{"activity_id": 3, "task_id": 2, "kind": "risk"}])
    found = {(r.tenant_id, r.supervisor_rep_id): tuple(r)[2:] for r in supervision_rollup_frame(t).collect()}
    assert found == {(1, "b"): (2, 1, 1, OLD), (1, "a"): (3, 1, 1, OLD), (1, "gone"): (3, 1, 1, OLD), (1, "x"): (1, 0, 0, None),
                     (1, "y"): (1, 0, 0, None), (3, "b"): (1, 0, 0, None), (3, "a"): (1, 0, 0, None), (3, "gone"): (1, 0, 0, None)}


def test_reviews_need_a_supervisor(build):
    reviewers = ["a", "b", "gone", "c", None, " ", "alone", "nobody"]
    tasks = [task(i, "c", reviewed_by=r, completion_date=OLD) for i, r in enumerate(reviewers)]
    tasks += [task(10, "a", reviewed_by="c", completion_date=OLD), task(11, "x", reviewed_by="y", completion_date=OLD),
              task(12, "c", reviewed_by="alone", supervisor_rep_id="alone", completion_date=OLD), task(13, "c", reviewed_by="alone"),
              task(14, "c", reviewed_by="c", supervisor_rep_id="c", completion_date=OLD), task(15, None, reviewed_by="a", completion_date=OLD)]
    rows = outside_reviews_frame(build(reps=REPS, review_tasks=tasks)).collect()
    assert {r.task_id: r.finding for r in rows} == {3: "self", 4: "missing", 5: "missing", 6: "outside", 7: "outside", 10: "below",
                                                    14: "self", 15: "outside"}


def test_accounts_are_tied_by_tax_id_and_parent(build):
    accounts = [{"account_id": a, "tax_id": tax, "parent_account_id": p} for a, tax, p in (
        (1, " T1", None), (2, "T1 ", 0), (3, None, 2), (4, " ", 99), (5, "", 99), (6, None, None), (7, "T2", None), (7, "T3", 8),
        (8, None, None), (9, "T3", None))]
    held = [(1, 1, None, 50, 3, 30), (2, 3, None, 50, None, 10), (3, None, 2, 51, 1, None), (4, 404, None, 50, 1, 1), (5, 6, None, 50, 1, 0),
            (1, 1, None, 50, 9, 60)]
    t = build(accounts=accounts, holdings=[
        {"position_id": p, "account_id": a, "sponsor_account_id": s, "security_id": sec, "quantity": None if q is None else D(q),
         "market_value": None if v is None else D(v), "loaded_at": OLD} for p, a, s, sec, q, v in held])
    assert {r.account_id: r.client_id for r in account_clients(t).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 7}
    assert sorted(tuple(r)[:5] for r in client_holdings_frame(t).filter("security_id = 50").collect()) == [(1, 50, 2, 9, 70), (6, 50, 1, 1, 0)]
    shares = {(r.client_id, r.security_id): r.client_share for r in client_holdings_frame(t).collect()}
    assert shares == {(1, 50): 1.0, (1, 51): None, (6, 50): None}
