"""Declared schemas of the brokerage feeds, read explicitly rather than inferred.

Money is decimal(19,4), quantities and prices decimal(18,6), times zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "accounts": (
        "account_id bigint, location_code int, house_account_no string, rep_id string, "
        "sponsor_code string, sponsor_type string, sponsor_account_no string, as_of_date timestamp_ntz, "
        "class_code string, class_name string, billing_type string, investment_retirement string, "
        "parent_account_id bigint, tax_id string, account_title string, account_name string, cusip string, "
        "is_closed boolean, open_date timestamp_ntz, closed_date timestamp_ntz, birth_date timestamp_ntz, "
        "total_account_value decimal(19,4), cash_balance decimal(19,4), margin_balance decimal(19,4), "
        "investment_objective_code string, investment_objective_name string, description string, notes string, "
        "nickname string, product_name string, institution_type string, institution_description string, "
        "institution_browse_description string, ira_type_code string, ira_type_description string, "
        "ira_year_end_value decimal(19,4), perf_start_date timestamp_ntz, perf_end_date timestamp_ntz, "
        "perf_update_source string, is_perf_eligible boolean, perf_eligible_date timestamp_ntz, "
        "client_name string, advisory_fee_type string, advisory_fee_percent decimal(18,6), group_id bigint, "
        "holder struct<names:array<string>,street1:string,street2:string,city:string,state:string,"
        "zip:string,phone:string,is_ssn:boolean>, "
        "attributes array<struct<name:string,value:string>>, "
        "annuity struct<status_code:string,out_of_surrender_date:timestamp_ntz,death_benefit:decimal(19,4),"
        "cost_basis:decimal(19,4),min_required_distribution:decimal(19,4),contract_value:decimal(19,4),"
        "owner:string,annuitant:string,irs_tax_code:string>, "
        "annuity_override struct<status_code:string,death_benefit:decimal(19,4),owner:string,annuitant:string>, "
        "updated_at timestamp_ntz"
    ),
    "holdings": (
        "position_id bigint, account_id bigint, location_code int, sponsor_account_id bigint, "
        "sponsor_location_code int, security_id bigint, security_source_code int, position_source_code int, "
        "account_type_code int, quantity decimal(18,6), market_value decimal(19,4), price decimal(18,6), "
        "description string, loaded_at timestamp_ntz"
    ),
    "security_versions": (
        "security_id bigint, security_source_code int, start_date timestamp_ntz, end_date timestamp_ntz, "
        "security_id_as_of bigint, security_no bigint, cusip string, symbol string, description string, "
        "asset_class_code string, asset_class_global boolean, security_type_id int, "
        "product_security_type_id int, unit_quantity decimal(18,6), factor decimal(18,6), "
        "partnership_code string, "
        "office_overrides array<struct<office_id:string,description:string,asset_class_code:string>>"
    ),
    "security_prices": (
        "security_id bigint, price_date timestamp_ntz, price decimal(18,6), price_source string"
    ),
    "feed_dates": "feed string, sponsor_code string, sponsor_type string, as_of_date timestamp_ntz",
    "sponsor_txns": (
        "txn_id bigint, synthetic boolean, sponsor_code string, sponsor_account_no string, cusip string, "
        "txn_code string, detail_code string, trade_date timestamp_ntz, as_of_date timestamp_ntz, "
        "quantity decimal(18,6), amount decimal(19,4), open_close_indicator string, loaded_at timestamp_ntz"
    ),
    "txn_corrections": (
        "txn_key string, data_source string, synthetic string, sponsor_code string, "
        "sponsor_account_no string, security_id bigint, txn_code string, txn_source string, "
        "activity_date timestamp_ntz, quantity decimal(18,6), amount decimal(19,4), "
        "ext_flow_amt decimal(19,4), int_flow_amt decimal(19,4), description_override string, "
        "corrected_at timestamp_ntz"
    ),
    "txn_codes": (
        "code string, code_type string, source string, description string, reversal_code string, "
        "fee_flag int, dividend_flag int, cap_gain_flag int, dividend_reinvest_flag int, "
        "cap_gain_reinvest_flag int, interest_flag int, principal_payment_flag int, flow_flag int, "
        "security_flow_flag int, check_internal_exchange_flag int, apply_offsetting_flow_flag int, "
        "investment_redemption_flag int, trade_flag int, ps_transfer_flag int, "
        "exclude_from_classification int"
    ),
    "transfer_links": (
        "src_txn_key string, kind string, src_account_no string, src_location_code int, "
        "dest_account_no string, dest_txn_key string, dest_location_code int, linked_at timestamp_ntz"
    ),
    "review_tasks": (
        "task_id bigint, tenant_id int, source string, task_type_id int, task_type_description string, "
        "task_category string, type_requires_approval boolean, status_id int, status string, "
        "account_id bigint, account_number string, client_name string, branch_id string, rep_id string, "
        "rep_name string, supervisor_rep_id string, master_rep_id string, dp_id string, "
        "reviewed_by string, create_date timestamp_ntz, due_date timestamp_ntz, "
        "completion_date timestamp_ntz, updated_at timestamp_ntz"
    ),
    "task_activity": (
        "activity_id bigint, task_id bigint, kind string, occurred_at timestamp_ntz, status string, "
        "actor string, actor_name string, text string"
    ),
    "reps": (
        "rep_id string, master_id string, manager_id string, dp_rep_id string, rep_type_code string, "
        "corr_bd string, supervisor_rep_type string, rep_name string, branch_id string"
    ),
    "trading_calendar": "day timestamp_ntz, is_trading_day boolean",
    "visibility_rules": "rule_id bigint, firm_id int, user_name string, location_code int, position_id bigint",
    "report_requests": (
        "request_id bigint, end_date timestamp_ntz, start_date timestamp_ntz, since_inception boolean, "
        "office_id string, user_name string, firm_id int, separate_by_account_type boolean, "
        "requested_at timestamp_ntz"
    ),
    "request_accounts": "request_id bigint, account_id bigint, house_account_no string",
}

TABLE_NAMES = tuple(_DDL)


def schema_of(name: str) -> StructType:
    """The declared StructType of one feed table."""
    return StructType.fromDDL(_DDL[name])


def ddl_of(name: str) -> str:
    return _DDL[name]
