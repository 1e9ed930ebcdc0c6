"""Runnable jobs: one function per report or load, each taking ``(spark, folder, ...)``.

``folder`` holds the feed tables as ``<name>.parquet``. Every function reads the complete
tables, builds one lazy plan and returns it shaped to the job's published columns.
Jobs whose product is a table (the positions report, the ledger, the loads and the task
lists) also write it, and return the table read back from where it was written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import DEFAULT_REPORT_DATE, INCEPTION_DATE
from custodia.operators.relational import conform
from custodia.plans import (clients, hierarchy, ingest, ledger_details, performance, position_details,
                             supervision, tasks, transactions)
from custodia.plans.common import account_as_of_dates as _account_as_of_dates
from custodia.sinks.tables import fresh_path, materialize, output_root, write_parquet, written_by_request
from custodia.sources.tables import Tables

LEDGER_SINCE_DATE = "2024-01-01"
TASK_REFRESH_FROM = "2026-07-01"


def _t(spark: SparkSession, folder) -> Tables:
    from custodia.sources.tables import as_tables

    return as_tables(spark, folder)


def _shape(df: DataFrame, ddl: str) -> DataFrame:
    """Fit ``df`` to published columns; times are zone-less, as the feeds deliver them."""
    return conform(df, re.sub(r"\btimestamp\b(?!_)", "timestamp_ntz", ddl))


def _root(spark: SparkSession, out: str | None) -> str:
    return (out or output_root(spark)).rstrip("/")


def _load_root(spark: SparkSession, out: str | None, name: str) -> str:
    """Where a load keeps its current tables: ``out`` when given (loads upsert into what is
    there), else a fresh folder so an unnamed run starts from empty tables."""
    return out.rstrip("/") if out else fresh_path(spark, name)


# ---- positions ------------------------------------------------------------------------------

POSITIONS_DIRECT = ("account_id bigint, location_code int, account_no string, position_source_code int, "
                    "security_id bigint, security_source_code int, quantity decimal(38,6), "
                    "market_value decimal(38,4), end_price_date timestamp")
POSITIONS_NETWORKED = ("account_id bigint, location_code int, position_source_code int, holding_security_id bigint, "
                       "security_id bigint, security_source_code int, quantity decimal(38,6), "
                       "market_value decimal(38,4), end_price_date timestamp")
POSITIONS_HOUSE = ("account_id bigint, location_code int, account_no string, position_source_code int, "
                   "holding_security_id bigint, security_id bigint, security_source_code int, quantity decimal(38,6), "
                   "market_value decimal(38,4), end_price_date timestamp")
CASH_EXTERNAL = ("account_id bigint, location_code int, account_no string, position_source_code int, "
                 "security_id bigint, asset_class_code string, symbol string, quantity decimal(38,4), "
                 "market_value decimal(38,4), end_price_date timestamp")
CASH_HOUSE = ("account_id bigint, location_code int, account_no string, position_source_code int, "
              "security_id bigint, symbol string, quantity decimal(38,4), market_value decimal(38,4), "
              "end_price_date timestamp")


def account_as_of_dates(spark: SparkSession, folder):
    return _account_as_of_dates(_t(spark, folder))


def position_visibility_flag(spark: SparkSession, folder, user: str | None = None, firm: int = 1,
                             report_date=DEFAULT_REPORT_DATE):
    """Grouped direct positions with a flag for those the user may not see."""
    return position_details.position_visibility_frame(_t(spark, folder), user, firm, report_date)


def detailed_positions(spark: SparkSession, folder, report_date=DEFAULT_REPORT_DATE,
                       office: str | None = position_details.DEFAULT_OFFICE):
    """The positions report with asset class, type, price, CUSIP, symbol and description of each row."""
    return position_details.position_details_frame(_t(spark, folder), report_date, office)


def requested_positions(spark: SparkSession, folder, out: str | None = None):
    """The positions reports of all queued requests, written so that one request can be read alone.

    Requests without a price date are written beside them.
    """
    t, root = _t(spark, folder), _root(spark, out)
    write_parquet(position_details.unpriced_requests_frame(t), fresh_path(spark, "unpriced_position_requests", root))
    return written_by_request(position_details.requested_positions_frame(t), "requested_positions", root)


# ---- account summary ------------------------------------------------------------------------


# ---- transactions ---------------------------------------------------------------------------

LEDGER = ("trans_source string, account_id bigint, location_code int, txn_key string, data_source string, "
          "activity_as_of_date timestamp, quantity decimal(18,6), amount decimal(19,4), classification int, "
          "src_txn_key string, dest_txn_key string")
LEDGER_SINCE = ("trans_source string, account_id bigint, location_code int, txn_key string, "
                "activity_as_of_date timestamp, quantity decimal(18,6), amount decimal(19,4), classification int")


def account_transactions(spark: SparkSession, folder, start=INCEPTION_DATE, out: str | None = None):
    """Transaction ledger since inception, written partitioned by activity month.

    Sponsor rows dropped for codes missing from the dictionary are written beside it.
    """
    t = _t(spark, folder)
    root = _root(spark, out)
    write_parquet(transactions.dropped_unknown_codes(t), fresh_path(spark, "ledger_dropped_codes", root))
    ledger = _shape(transactions.account_transactions_frame(t, start), LEDGER)
    ledger = ledger.withColumn("activity_month", F.date_format("activity_as_of_date", "yyyy-MM"))
    written = materialize(ledger, "account_transactions", partition_by=["activity_month"], root=root)
    return _shape(written, LEDGER)


def account_transactions_since_date(spark: SparkSession, folder, start=LEDGER_SINCE_DATE):
    return _shape(transactions.account_transactions_frame(_t(spark, folder), start), LEDGER_SINCE)


def detailed_transactions(spark: SparkSession, folder, start=INCEPTION_DATE):
    """The transaction ledger with security, flow flags, REIT flag and description on each row."""
    return ledger_details.ledger_details_frame(_t(spark, folder), start)


def requested_transactions(spark: SparkSession, folder, out: str | None = None):
    """The ledgers of all queued requests, written so that one request can be read alone.

    Requests without a start date are written beside them.
    """
    t, root = _t(spark, folder), _root(spark, out)
    write_parquet(ledger_details.unstarted_requests_frame(t), fresh_path(spark, "unstarted_ledger_requests", root))
    return written_by_request(ledger_details.requested_transactions_frame(t), "requested_transactions", root)


def transactions_corrected(spark: SparkSession, folder, start=INCEPTION_DATE):
    return transactions.transactions_corrected_frame(_t(spark, folder), start)


def transactions_natural(spark: SparkSession, folder, start=INCEPTION_DATE):
    return transactions.transactions_natural_frame(_t(spark, folder), start)


def transactions_synthetic(spark: SparkSession, folder, start=INCEPTION_DATE):
    return transactions.transactions_synthetic_frame(_t(spark, folder), start)


def flow_flag_mapping(spark: SparkSession, folder):
    return transactions.flow_flags(_t(spark, folder))


def transfer_pairing(spark: SparkSession, folder):
    return transactions.transfer_pairing_frame(_t(spark, folder))


def transfer_classification(spark: SparkSession, folder):
    return transactions.transfer_classification_frame(_t(spark, folder))


def reit_flag(spark: SparkSession, folder):
    return transactions.reit_flag_frame(_t(spark, folder))


def transaction_descriptions(spark: SparkSession, folder):
    return transactions.transaction_descriptions_frame(_t(spark, folder))


def synthetic_amount_imputation(spark: SparkSession, folder):
    return transactions.synthetic_amount_imputation_frame(_t(spark, folder))


def superseded_transactions(spark: SparkSession, folder):
    return transactions.superseded_transactions_frame(_t(spark, folder))


def unknown_txn_codes(spark: SparkSession, folder):
    return transactions.unknown_txn_codes_frame(_t(spark, folder))


def monthly_account_flows(spark: SparkSession, folder, start=INCEPTION_DATE):
    return transactions.monthly_account_flows_frame(_t(spark, folder), start)


# ---- performance ----------------------------------------------------------------------------

def year_end_alternative_values(spark: SparkSession, folder, last: int = performance.LAST_YEAR):
    """Fair market value of every alternative investment at each year end."""
    return performance.year_end_values_frame(_t(spark, folder), last)


def annual_account_returns(spark: SparkSession, folder, last: int = performance.LAST_YEAR):
    """Yearly opening value, flows, closing value and return of each external account."""
    return performance.annual_returns_frame(_t(spark, folder), last)


def realized_gains(spark: SparkSession, folder):
    """Sales of alternative investments matched to the oldest units still held."""
    return performance.realized_gains_frame(_t(spark, folder))


# ---- monitoring -----------------------------------------------------------------------------

def ledger_holdings_breaks(spark: SparkSession, folder):
    """External accounts whose ledger and holdings disagree on their units of a security."""
    return performance.holdings_breaks_frame(_t(spark, folder))


def restated_ledger_months(spark: SparkSession, folder, days: int = performance.DAYS_TO_REPORT):
    """Account months whose ledger changed after it was reported."""
    return performance.restated_months_frame(_t(spark, folder), days)


def client_holdings(spark: SparkSession, folder):
    """Combined holdings of each client, security by security."""
    return clients.client_holdings_frame(_t(spark, folder))


def supervision_rollup(spark: SparkSession, folder, day=supervision.ROLLUP_DAY):
    """Open, overdue and high-risk review tasks under each supervisor, through all levels."""
    return supervision.supervision_rollup_frame(_t(spark, folder), day)


def reviews_outside_supervision(spark: SparkSession, folder):
    """Completed review tasks that nobody who supervises their representative signed off."""
    return supervision.outside_reviews_frame(_t(spark, folder))


def rep_hierarchy_closure(spark: SparkSession, folder):
    return hierarchy.rep_hierarchy_closure_frame(_t(spark, folder))


def transfer_chains(spark: SparkSession, folder):
    return hierarchy.transfer_chains_frame(_t(spark, folder))


# ---- loads ----------------------------------------------------------------------------------

def ingest_accounts(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_accounts(_t(spark, folder), _load_root(spark, out, "ingest_accounts"))
    return _shape(written, "account_id bigint, location_code int, location_class string, as_of_date timestamp, "
                           "parent_id bigint, parent_missing boolean, is_closed boolean, updated_at timestamp")


def ingest_holdings(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_holdings(_t(spark, folder), _load_root(spark, out, "ingest_holdings"))
    return _shape(written, "position_id bigint, owner_account_id bigint, location_code int, security_id bigint, "
                           "quantity decimal(18,6), market_value decimal(19,4), loaded_at timestamp")


def ingest_task_activity(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_task_activity(_t(spark, folder), _load_root(spark, out, "ingest_task_activity"))
    return _shape(written, "activity_id bigint, task_id bigint, kind string, occurred_at timestamp, status string, "
                           "actor string, text string, text_chars int")


def ingest_security_prices(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_security_prices(_t(spark, folder), _load_root(spark, out, "ingest_security_prices"))
    return _shape(written, "security_id bigint, price_date timestamp, price decimal(18,6), price_source string, "
                           "distinct_prices bigint, conflict boolean")


def ingest_sponsor_txns(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_sponsor_txns(_t(spark, folder), _load_root(spark, out, "ingest_sponsor_txns"))
    return _shape(written, "txn_id bigint, synthetic boolean, sponsor_code string, sponsor_account_no string, "
                           "txn_code string, activity_date timestamp, amount decimal(19,4)")


def ingest_security_versions(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_security_versions(_t(spark, folder), _load_root(spark, out, "ingest_security_versions"))
    return _shape(written, "security_id bigint, security_source_code int, start_date timestamp, "
                           "end_date timestamp, overlaps boolean, version_count bigint, bad_interval boolean")


def ingest_review_tasks(spark: SparkSession, folder, out: str | None = None):
    written = ingest.load_review_tasks(_t(spark, folder), _load_root(spark, out, "ingest_review_tasks"))
    return _shape(written, "task_id bigint, tenant_id int, status string, updated_at timestamp, is_open boolean, "
                           "versions bigint")


# ---- supervisory tasks ----------------------------------------------------------------------

OPEN_LIST = ("row_number int, task_id bigint, tenant_id int, task_type_id int, status string, account_number string, "
             "rep_id string, supervisor_rep_id string, approval_status string, own_task boolean")
COMPLETED_LIST = ("row_number int, task_id bigint, tenant_id int, task_type_id int, completion_date timestamp, "
                  "reviewed_by string, reviewer_name string, approval_status string, own_task boolean")
REFRESHED = "row_number int, task_id bigint, approval_status string, reviewer_name string, completion_date timestamp"


def open_task_list(spark: SparkSession, folder, tenant: int = 1, out: str | None = None):
    """Build and publish a tenant's open task list (with its shared-rep and communication side tables)."""
    return _shape(tasks.publish_open_list(_t(spark, folder), tenant, _root(spark, out)), OPEN_LIST)


def completed_task_list(spark: SparkSession, folder, tenant: int = 1, out: str | None = None):
    """Build and publish a tenant's completed task list."""
    return _shape(tasks.publish_completed_list(_t(spark, folder), tenant, _root(spark, out)), COMPLETED_LIST)


def completed_task_refresh(spark: SparkSession, folder, tenant: int = 1, changed_since=TASK_REFRESH_FROM,
                           out: str | None = None):
    """Refresh the items changed since a time in a completed list published before that time."""
    from custodia.sinks.tables import current_version

    t = _t(spark, folder)
    root = out.rstrip("/") if out else fresh_path(spark, "completed_task_refresh")
    if current_version(spark, f"{root}/task_lists/completed") is None:
        tasks.publish_completed_list(t, tenant, root, before=changed_since)
    refreshed = tasks.refresh_completed_items(t, tenant, tasks.changed_items(t, changed_since), root)
    return _shape(refreshed, REFRESHED)


def supervisor_snapshot(spark: SparkSession, folder, out: str | None = None):
    """Replace the supervisor snapshot with the current representative table, all or nothing."""
    return tasks.publish_supervisor_snapshot(_t(spark, folder), _root(spark, out))


def review_task_base(spark: SparkSession, folder, tenant: int = 1):
    return tasks.review_task_base_frame(_t(spark, folder), tenant)


def product_switch_tasks(spark: SparkSession, folder):
    return tasks.product_switch_tasks_frame(_t(spark, folder))


def task_communications(spark: SparkSession, folder):
    return tasks.task_communications_frame(_t(spark, folder))


def task_account_holders(spark: SparkSession, folder):
    return _shape(tasks.task_account_holders_frame(_t(spark, folder)),
                  "task_id bigint, name1 string, name2 string, name6 string, street_address1 string, city string, "
                  "state string, zip string, client_phone string, tax_id string, birth_date timestamp, "
                  "is_ssn boolean")


def task_group_info(spark: SparkSession, folder):
    return tasks.task_group_info_frame(_t(spark, folder))


def task_high_risk(spark: SparkSession, folder):
    return tasks.task_high_risk_frame(_t(spark, folder))


def task_notes(spark: SparkSession, folder):
    return tasks.task_notes_frame(_t(spark, folder))


def task_requires_approval(spark: SparkSession, folder):
    return tasks.task_requires_approval_frame(_t(spark, folder))


def task_approvals(spark: SparkSession, folder):
    return tasks.task_approvals_frame(_t(spark, folder))


def task_data_missing(spark: SparkSession, folder):
    return tasks.task_data_missing_frame(_t(spark, folder))


def task_coa_reasons(spark: SparkSession, folder):
    return tasks.task_coa_reasons_frame(_t(spark, folder))


def shared_rep_expansion(spark: SparkSession, folder):
    return tasks.shared_rep_expansion_frame(_t(spark, folder))


def supervisor_backfill(spark: SparkSession, folder):
    return tasks.supervisor_backfill_frame(_t(spark, folder))


def task_description_override(spark: SparkSession, folder):
    return tasks.task_description_override_frame(_t(spark, folder))


def auto_approval(spark: SparkSession, folder):
    return tasks.auto_approval_frame(_t(spark, folder))


def communication_sync(spark: SparkSession, folder, out: str | None = None):
    """Publish the statuses of auto-approved tasks' communications beside the open task list."""
    return tasks.publish_communication_statuses(_t(spark, folder), _root(spark, out))


def new_account_patch(spark: SparkSession, folder):
    return tasks.new_account_patch_frame(_t(spark, folder))


def task_display_text(spark: SparkSession, folder):
    return tasks.task_display_text_frame(_t(spark, folder))


def task_row_numbers(spark: SparkSession, folder, tenant: int = 1):
    return tasks.task_row_numbers_frame(_t(spark, folder), tenant)
