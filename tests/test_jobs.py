"""Laws the jobs must keep, checked over the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from custodia import queries
from custodia.sinks.tables import fresh_path
from helpers import spark_rows


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_ledger_is_the_union_of_its_branches(spark, folder):
    ledger = queries.account_transactions(spark, folder)
    parts = (queries.transactions_corrected(spark, folder).count() + queries.transactions_natural(spark, folder).count()
             + queries.transactions_synthetic(spark, folder).count())
    assert ledger.count() == parts


def test_ledger_since_date_is_the_dated_part_of_the_ledger(spark, folder):
    since = queries.account_transactions_since_date(spark, folder, start="2024-01-01")
    full = queries.account_transactions(spark, folder).filter(F.col("activity_as_of_date") >= F.lit("2024-01-01")
                                                               .cast("timestamp_ntz")).select(*since.columns)
    assert spark_rows(since) == spark_rows(full)


def test_refreshed_list_equals_a_fresh_build_apart_from_row_numbers(spark, folder):
    fresh = queries.completed_task_list(spark, folder, tenant=1, out=fresh_path(spark, "fresh-list"))
    refreshed = queries.completed_task_refresh(spark, folder, tenant=1)
    cols = ["task_id", "approval_status", "reviewer_name", "completion_date"]
    assert spark_rows(refreshed.select(*cols)) == spark_rows(fresh.select(*cols))
    numbers = [r.row_number for r in refreshed.collect()]
    assert len(numbers) == len(set(numbers)) and min(numbers, default=1) >= 1


def test_refresh_is_repeatable(spark, small_dir):
    root = fresh_path(spark, "refresh-twice")
    once = spark_rows(queries.completed_task_refresh(spark, small_dir, tenant=1, out=root))
    twice = spark_rows(queries.completed_task_refresh(spark, small_dir, tenant=1, out=root))
    assert once == twice


def test_unknown_tenant_is_rejected_before_writing(spark, small_dir):
    from custodia.sinks.tables import current_version

    root = fresh_path(spark, "tenant-check")
    with pytest.raises(ValueError):
        queries.open_task_list(spark, small_dir, tenant=2, out=root)
    assert current_version(spark, f"{root}/task_lists/open") is None


def test_open_list_numbers_rows_one_to_n(spark, folder):
    for tenant in (1, 3):
        rows = queries.open_task_list(spark, folder, tenant=tenant, out=fresh_path(spark, "open-list")).collect()
        assert sorted(r.row_number for r in rows) == list(range(1, len(rows) + 1))
        assert len({r.task_id for r in rows}) == len(rows)


def test_clean_and_quarantined_holdings_are_disjoint_or_mixed(spark, folder):
    from custodia.plans.ingest import holdings_clean
    from custodia.sources.tables import Tables

    clean, bad = holdings_clean(Tables(spark, folder))
    both = clean.select("position_id").intersect(bad.select("position_id"))
    good_ids = Tables(spark, folder)["holdings"].join(clean.select("position_id"), "position_id", "left_semi")
    assert both.join(good_ids.select("position_id"), "position_id", "left_anti").count() == 0


def test_overrides_touch_only_the_named_family(spark, small_dir):
    out = queries.task_description_override(spark, small_dir)
    changed = out.filter("overridden")
    assert changed.filter(F.upper(F.rtrim("task_category")) != "MFO").count() == 0
    assert changed.filter(F.col("task_type_description") != "MFO Review").count() == 0
