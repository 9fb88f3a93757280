"""Declared schemas of the input tables, read without inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
SCOPE = "business_unit string, region_1 string, region_2 string, region_3 string"

SCHEMAS: dict[str, str] = {
    "owners": (
        "owner_id bigint, manager_id bigint, email string, name string, level int, "
        "is_seller boolean, is_active boolean, lead_1_name string, lead_1_email string, "
        "lead_2_name string, lead_2_email string, lead_3_name string, lead_3_email string, "
        f"{SCOPE}, path string, snapshot_date date"
    ),
    "accounts": (
        "account_id bigint, account_name string, account_group string, owner_id bigint, "
        "owner_name string, architect string, architect_path string, "
        f"annualized_spend {MONEY}, is_interim boolean, size_band string, "
        "territory_name string, parent_0 string, parent_1 string, parent_2 string, "
        f"parent_3 string, {SCOPE}, path string, snapshot_date date"
    ),
    "account_aliases": "source_name string, account_group string",
    "use_cases": (
        "use_case_id bigint, name string, account_id bigint, account_name string, "
        "account_group string, owner_id bigint, path string, "
        f"{SCOPE}, stage string, stage_number int, health string, is_incremental boolean, "
        "is_migration boolean, migration_source string, onboarding_date date, "
        f"live_date date, live_quarter_label string, monthly_amount {MONEY}, "
        f"quarterly_amount {MONEY}, days_in_stage int, days_in_evaluating int, "
        "days_in_live int, confirming_date date, blocker_count int, eval_path string, "
        "notes string, partner string, delivery_architect string, products string, "
        "cloud string, documents array<struct<document_type: string, document_link: string>>"
    ),
    "use_case_changes": (
        "use_case_id bigint, period string, change_type string, live_quarter_label string, "
        "stage_number_prior int, stage_number_latest int, live_date_prior date, "
        f"live_date_latest date, quarterly_amount_prior {MONEY}, "
        f"quarterly_amount_latest {MONEY}"
    ),
    "blockers": (
        "blocker_id bigint, blocker_name string, use_case_id bigint, use_case_name string, "
        "account_name string, owner_name string, type string, category string, "
        "comment string, issue_id bigint, issue_key string, issue_title string, "
        "ideas array<struct<reference: string, name: string, status: string, link: string>>, "
        f"path string, {SCOPE}, snapshot_date date"
    ),
    "approvals": (
        "request_id string, use_case_id bigint, name string, type string, "
        f"owner_name string, status string, {SCOPE}"
    ),
    "targets": (
        "owner_id bigint, account_id bigint, crm_user_id string, email string, name string, "
        f"target_type string, target {MONEY}, fiscal_year int, quarter int, "
        f"quarter_label string, {SCOPE}, snapshot_date date"
    ),
    "forecast_calls": (
        "owner_id bigint, account_id bigint, quarter_end date, month_end date, "
        f"call {MONEY}, call_with_actuals {MONEY}, directs_call {MONEY}, "
        f"weighted_projection {MONEY}, model_forecast {MONEY}, organic_in_plan {MONEY}, "
        f"model_out_of_plan {MONEY}, adjustment {MONEY}, use_cases_in_plan {MONEY}, "
        f"{SCOPE}, snapshot_date date"
    ),
    "quarter_usage": (
        "account_id bigint, account_name string, account_group string, owner_id bigint, "
        f"path string, quarter_start date, amount_qtd {MONEY}, t7d {MONEY}, t28d {MONEY}, "
        f"t7d_prev {MONEY}, t28d_prev {MONEY}, {SCOPE}"
    ),
    "daily_usage": (
        "account_id bigint, usage_date date, account_group string, path string, "
        f"{SCOPE}, fiscal_year int, quarter_label string, amount {MONEY}, t7d {MONEY}, "
        f"t28d {MONEY}, "
        f"oltp_ytd {MONEY}, oltp_t7d {MONEY}, oltp_t7d_prev {MONEY}, oltp_t28d {MONEY}, "
        f"oltp_t28d_prev {MONEY}, oltp_t28d_sum {MONEY}, oltp_t28d_sum_prev {MONEY}, "
        f"gateway_ytd {MONEY}, gateway_t7d {MONEY}, gateway_t7d_prev {MONEY}, "
        f"gateway_t28d {MONEY}, gateway_t28d_prev {MONEY}, gateway_t28d_sum {MONEY}, "
        f"gateway_t28d_sum_prev {MONEY}, "
        f"warehouse_ytd {MONEY}, warehouse_t7d {MONEY}, warehouse_t7d_prev {MONEY}, "
        f"warehouse_t28d {MONEY}, warehouse_t28d_prev {MONEY}, loaded_at timestamp"
    ),
    "feature_usage": (
        "source_name string, usage_date date, assistant_users_t7d bigint, "
        f"assistant_users_t28d bigint, assistant_t1d {MONEY}, assistant_t7d {MONEY}, "
        f"assistant_t28d {MONEY}, assistant_t7d_lag28 {MONEY}, assistant_t28d_lag28 {MONEY}, "
        f"agent_users_t7d bigint, agent_users_t28d bigint, agent_t1d {MONEY}, "
        f"agent_t7d {MONEY}, agent_t28d {MONEY}, agent_t28d_lag28 {MONEY}"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of an input table."""
    return StructType.fromDDL(SCHEMAS[name])
