"""Fields of review tasks, worked out by hand. All people, numbers and notes are made up for the tests."""

import datetime as dt

from custodia.plans import hierarchy, tasks

EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def task(number, **values):
    return {"task_id": number, "tenant_id": 1, "updated_at": EARLY, "status": "New"} | values


def note(number, of, text, at=None, kind="note", **values):
    return {"activity_id": number, "task_id": of, "kind": kind, "text": text, "occurred_at": at} | values


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_notes_join_in_time_order_and_are_cut(build):
    t = build(task_activity=[note(4, 1, "later", LATE), note(9, 1, "first", EARLY), note(3, 1, "undated"),
                             note(9, 1, "first", EARLY), note(5, 1, None, EARLY), note(6, 1, "first", LATE),
                             note(7, 2, "\U0001F600" * 4100, EARLY), note(8, 3, "x", EARLY, "risk")])
    assert rows(tasks.task_notes_frame(t), "task_id", "notes", "note_count") == [
        (1, "first\nlater\nfirst\nundated", 4), (2, "\U0001F600" * 4000, 1)]


def test_approval_is_asked_of_flagged_types_and_risky_tasks(build):
    t = build(review_tasks=[task(1, type_requires_approval=True), task(2), task(3, type_requires_approval=False), task(4),
                            task(5, type_requires_approval=True, completion_date=LATE),
                            task(4, type_requires_approval=True, updated_at=dt.datetime(2025, 1, 1))],
              task_activity=[note(1, 2, "large sum", kind="risk"), note(2, 3, None, kind="risk")])
    assert rows(tasks.task_requires_approval_frame(t)) == [(1, True), (2, True), (3, False), (4, False)]
    assert rows(tasks.task_requires_approval_frame(t, use_risk=False))[1] == (2, False)


def test_white_space_counts_as_missing(build):
    whole = {"account_number": "A", "client_name": "C", "rep_id": "R", "branch_id": "B"}
    t = build(review_tasks=[task(1, **whole), task(2, **whole | {"client_name": "\t  "}),
                            task(3, **whole | {"branch_id": None}), task(4, **whole | {"rep_id": ""})])
    assert rows(tasks.task_data_missing_frame(t)) == [(1, False), (2, True), (3, True), (4, True)]


def test_tasks_are_shared_within_a_master_code(build):
    t = build(reps=[{"rep_id": "a", "master_id": "m"}, {"rep_id": "b", "master_id": "m"}, {"rep_id": "c", "master_id": "n"},
                    {"rep_id": "d"}, {"rep_id": "e"}],
              review_tasks=[task(1, rep_id="a"), task(2, rep_id="c"), task(3, rep_id="A"), task(4, rep_id="d"),
                            task(5, rep_id="b", completion_date=LATE), task(6, rep_id="b", tenant_id=3)])
    assert rows(tasks.shared_rep_expansion_frame(t), "task_id", "member_rep_id") == [(1, "a"), (1, "b")]


def test_advisory_tasks_without_risk_are_approved(build):
    t = build(review_tasks=[task(1, task_category="ADVISORY"), task(2, task_category="ADVISORY"), task(3, task_category="OBA"),
                            task(4, task_category="oba"), task(5, task_category="OBA", tenant_id=3), task(6)],
              task_activity=[note(1, 2, "large sum", kind="risk"), note(2, 3, "large sum", kind="risk")])
    assert rows(tasks.auto_approval_frame(t)) == [
        (1, "Auto Approved"), (2, None), (3, "Auto Approved"), (4, None), (6, None)]


def test_new_accounts_fill_only_what_a_task_lacks(build):
    t = build(accounts=[{"account_id": 7, "location_code": 1, "house_account_no": "H1", "account_title": "Old", "updated_at": LATE},
                        {"account_id": 7, "location_code": 4, "house_account_no": "H4", "account_title": "New", "updated_at": LATE},
                        {"account_id": 7, "location_code": 8, "house_account_no": "H8", "updated_at": EARLY}],
              review_tasks=[task(1, task_type_id=96, account_id=7), task(2, task_type_id=97, account_id=7, client_name="Own"),
                            task(3, task_type_id=96, account_id=8, client_name="Own"), task(4, task_type_id=5, account_id=7)])
    assert rows(tasks.new_account_patch_frame(t)) == [(1, "H4", "New"), (2, "H4", "Own"), (3, None, "Own")]


def test_labels_are_cut_by_characters(build):
    t = build(review_tasks=[task(1, task_type_description=" " + "\U0001F600" * 60), task(2), task(3, completion_date=LATE)])
    assert rows(tasks.task_display_text_frame(t)) == [(1, " " + "\U0001F600" * 49), (2, None)]


def test_holder_and_group_come_from_the_account_updated_last(build):
    account = {"house_account_no": "H1", "updated_at": LATE}
    t = build(accounts=[account | {"account_id": 1, "group_id": 10, "holder": {"names": ["Ann"], "city": "Old"}},
                        account | {"account_id": 2, "group_id": 20, "account_name": "Joint", "tax_id": "000",
                                   "holder": {"names": ["Ann", "Bo"], "city": "New"}},
                        account | {"account_id": 3, "updated_at": EARLY, "group_id": 30}],
              review_tasks=[task(1, account_number="H1"), task(2, account_number="h1"), task(3)])
    assert rows(tasks.task_account_holders_frame(t), "task_id", "name1", "name2", "name3", "city", "tax_id") == [
        (1, "Ann", "Bo", None, "New", "000"), (2, *[None] * 5), (3, *[None] * 5)]
    assert rows(tasks.task_group_info_frame(t)) == [(1, 20, 2, "Joint"), (2, None, None, None), (3, None, None, None)]


def test_hierarchy_follows_managers_and_stops_at_cycles(build):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "gone"), ("e", " "), ("f", None)]
    t = build(reps=[{"rep_id": r, "manager_id": m} for r, m in pairs])
    assert rows(hierarchy.rep_hierarchy_closure_frame(t), "rep_id", "ancestor_rep_id", "depth") == [
        ("a", "b", 1), ("a", "c", 2), ("b", "a", 2), ("b", "c", 1), ("c", "a", 1), ("c", "b", 2), ("d", "gone", 1)]


def test_linked_transactions_form_chains(build):
    links = [("3", "2", "link"), ("10", "3", "link"), ("x", "X", "link"), ("2", "x", "other"), ("7", None, "link"), ("8", "8", "link")]
    t = build(transfer_links=[{"src_txn_key": a, "dest_txn_key": b, "kind": k} for a, b, k in links])
    assert rows(hierarchy.transfer_chains_frame(t), "txn_key", "chain_id", "chain_size") == [
        ("10", "10", 3), ("2", "10", 3), ("3", "10", 3), ("8", "8", 1), ("X", "X", 2), ("x", "X", 2)]
