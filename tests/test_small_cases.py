"""Values worked out by hand over tables of a few rows, which the tests build."""

import datetime as dt
from decimal import Decimal

from custodia.plans import ingest, tasks, transactions
from custodia.sinks.tables import fresh_path, publish, read_published, upsert, write_version

DAY = dt.datetime(2024, 3, 15)


FLOW_CODE = {"code": "DEP", "code_type": "FLOW", "source": "FFX", "description": "deposit", "flow_flag": 1}


def test_repeated_dictionary_rows_count_once(build):
    t = build(txn_codes=[FLOW_CODE, FLOW_CODE], txn_corrections=[{"txn_key": "k", "txn_code": "DEP", "txn_source": "FFX"}])
    assert [(r.txn_key, r.flow_flag) for r in transactions.flow_flags(t).collect()] == [("k", 1)]


def test_an_override_wins_over_the_security_of_another_correction(build):
    t = build(txn_corrections=[{"txn_key": "k", "description_override": "Adjusted"}, {"txn_key": "k", "security_id": 5}],
              security_versions=[{"security_id": 5, "description": "Zinc fund"}])
    assert [r.description for r in transactions.transaction_descriptions_frame(t).collect()] == ["Adjusted"]


def test_corrections_that_share_a_key_keep_their_own_flow_flag(build):
    shared = {"txn_key": "k", "data_source": "AI", "sponsor_code": "S", "sponsor_account_no": "9", "txn_source": "FFX",
              "activity_date": DAY}
    t = build(accounts=[{"account_id": 1, "location_code": 4, "sponsor_code": "S", "sponsor_account_no": "9",
                         "as_of_date": DAY}],
              txn_codes=[FLOW_CODE],
              txn_corrections=[shared | {"txn_code": "DEP", "amount": Decimal(3)},
                               shared | {"txn_code": "FEE", "amount": Decimal(5)}])
    assert [(r.amount, r.flow_amount, r.row_count) for r in transactions.monthly_account_flows_frame(t).collect()] == [
        (8, 3, 2)]


def test_an_unfinished_version_stays_unseen_and_an_empty_one_is_readable(spark):
    root, rows = fresh_path(spark, "versions"), spark.createDataFrame([(1, "a")], "id int, part string")
    publish(rows, root, partition_by=["part"])
    write_version(rows.limit(0), root, partition_by=["part"])
    assert read_published(spark, root).count() == 1
    publish(rows.limit(0), root, partition_by=["part"])
    assert read_published(spark, root).count() == 0


def test_an_older_load_does_not_replace_a_newer_row(spark):
    new, old = (spark.createDataFrame([(1, day)], "id int, day int") for day in (2, 1))
    assert [tuple(r) for r in upsert(new, old, ["id"], ["day"]).collect()] == [(1, 2)]


def test_a_repeated_load_changes_neither_clean_nor_unusable_rows(spark, build):
    root = fresh_path(spark, "loads")
    t = build(sponsor_txns=[{"txn_id": 1, "txn_code": "BUY", "as_of_date": DAY}, {"txn_id": 2, "txn_code": "BUY"}])
    for _ in range(2):
        assert [r.txn_id for r in ingest.load_sponsor_txns(t, root).collect()] == [1]
        assert [r.txn_id for r in read_published(spark, f"{root}/quarantine/sponsor_txns").collect()] == [2]


def test_refreshed_tasks_are_numbered_after_all_earlier_ones(spark, build):
    def completed(number, **values):
        return {"task_id": number, "tenant_id": 1, "source": "review", "status": "Done", "completion_date": DAY, "updated_at": DAY} | values

    root = fresh_path(spark, "completed")
    tasks.publish_completed_list(build(review_tasks=[completed(n) for n in (1, 2, 3)]), 1, root)
    later = build(review_tasks=[completed(1), completed(2, status_id=9), completed(3, status_id=9), completed(4),
                                completed(5, completion_date=None)])
    items = spark.createDataFrame([(3,), (4,), (5,)], "task_id long")
    for _ in range(2):  # a repeated refresh changes nothing
        rows = tasks.refresh_completed_items(later, 1, items, root).collect()
        assert sorted((r.task_id, r.row_number, r.status_id) for r in rows) == [(1, 1, None), (2, 2, None), (3, 4, 9), (4, 5, None)]
    rows = tasks.refresh_completed_items(later, 1, spark.createDataFrame([(2,)], "task_id long"), root).collect()
    assert sorted((r.task_id, r.row_number) for r in rows) == [(1, 1), (2, 6), (3, 4), (4, 5)]


def test_communication_statuses_are_published_where_the_open_list_keeps_them(spark, build):
    t = build(review_tasks=[{"task_id": 1, "tenant_id": 1, "task_category": "OBA", "source": "review", "updated_at": DAY}],
              task_activity=[{"activity_id": n, "task_id": 1, "kind": "communication", "status": s, "occurred_at": DAY}
                             for n, s in ((1, "Open"), (2, "open "))])
    root = fresh_path(spark, "statuses")
    tasks.publish_communication_statuses(t, root)
    rows = read_published(spark, f"{root}/task_lists/communication_status").collect()
    assert sorted((r.activity_id, r.new_status, r.changed) for r in rows) == [(1, "Closed", True), (2, "open ", False)]
