"""Entry points: one function per job, taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
job runs with the default ``Settings`` (override by passing ``settings``) and
returns a DataFrame with a fixed, documented schema; nothing is collected.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT, Settings
from tidemark.functions.fiscal import dash_label
from tidemark.operators.relational import pivot_periods, shape
from tidemark.pipeline import Refresh, labels_in_data, month_starts, quarter_columns
from tidemark.plans import forecast as fx
from tidemark.plans import growth as gr
from tidemark.plans import hierarchy as hi
from tidemark.plans import kpis as kp
from tidemark.plans import model as md
from tidemark.plans import reconciliation as rc
from tidemark.plans import reference_data as rd
from tidemark.plans import report as rp
from tidemark.plans import restatements as rs
from tidemark.plans import use_cases as uc
from tidemark.plans import viewer as vw
from tidemark.plans.refresh import Step, run_key, run_root, run_steps
from tidemark.session import store_root
from tidemark.sources import ingest as ing
from tidemark.sources.schemas import schema_of
from tidemark.sources.store import publish, read_published, row_counts
from tidemark.sources.tables import read_table
from tidemark.streaming.usage_upsert import read_serving, upsert_query

AMT = "decimal(38,2)"


def _r(spark: SparkSession, base_dir: str, settings: Settings, refresh: Refresh | None = None) -> Refresh:
    return refresh if refresh is not None else Refresh(spark, base_dir, settings)


# =========================================================================== reference data

def fiscal_period(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Fiscal year and quarter of every usage date, checked against stored labels."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.fiscal_period_check(r.t.daily_usage, settings.fy_start_month),
                 "usage_date date, fiscal_year int, fiscal_quarter int, label_dash string, "
                 "label_apos string, rows bigint, mismatched_rows bigint")


def normalize_quarter(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Every quarter-label spelling in the data mapped to year, quarter and standard forms."""
    r = _r(spark, base_dir, settings, refresh)
    out = rd.normalize_quarter(labels_in_data(r.t), "label", settings.fiscal_year)
    return shape(out, "label string, fiscal_year int, quarter int, dash_label string, "
                      "year_label string, is_current_year boolean")


def fiscal_quarters(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Quarter state of the calendar's quarters."""
    return shape(_r(spark, base_dir, settings, refresh).quarters, rd.FISCAL_QUARTERS_COLUMNS)


def active_owners(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Active people of the scope with level label and leads (optionally one viewer's)."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.active_owners(r.t.owners, settings.scope, settings.viewer), rd.ACTIVE_OWNERS_COLUMNS)


def account_territory(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Territory-based region levels of each account of the unit."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.account_territory(r.t.accounts, settings.scope.unit),
                 "account_id bigint, territory_name string, territory_unit string, "
                 "territory_region_1 string, territory_region_2 string, territory_region_3 string, "
                 "owner_unit string, owner_region_1 string, agrees boolean")


def filter_domains(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Distinct unit and region combinations of the scope."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.filter_domains(r.t.owners, settings.scope),
                 "business_unit string, region_1 string, region_2 string, region_3 string")


def user_paths(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Seller and architect user-to-path rows for row-level visibility."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.user_paths(r.t.owners, r.t.accounts, settings.scope),
                 "kind string, email string, name string, region_2 string, path string")


def coverage_map(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Architect paths covering each seller of the scope."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(rd.coverage_map(r.t.accounts, r.t.owners, settings.scope),
                 "architect_path string, seller_email string, seller_name string, "
                 "business_unit string, region_1 string, region_2 string")


def snapshot_registry(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """One row with the newest snapshot or data date of every dated source."""
    t = _r(spark, base_dir, settings, refresh).t
    return rd.snapshot_registry(spark, {
        "owners_snapshot": (t.owners, "snapshot_date"),
        "accounts_snapshot": (t.accounts, "snapshot_date"),
        "targets_snapshot": (t.targets, "snapshot_date"),
        "calls_snapshot": (t.forecast_calls, "snapshot_date"),
        "blockers_snapshot": (t.blockers, "snapshot_date"),
        "usage_date": (t.daily_usage, "usage_date"),
        "feature_usage_date": (t.feature_usage, "usage_date"),
    })


# =========================================================================== forecast inputs

def owner_targets_latest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Newest consumption target per active owner and quarter."""
    return shape(_r(spark, base_dir, settings, refresh).owner_targets,
                 "owner_id bigint, fiscal_year int, quarter int, quarter_label string, target decimal(18,2)")


def account_targets_direct(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Account-level consumption targets attached to the account's direct owner."""
    return shape(_r(spark, base_dir, settings, refresh).account_targets,
                 "owner_id bigint, account_id bigint, fiscal_year int, quarter int, target decimal(18,2)")


def model_forecast_rollup(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Model forecast rolled up the hierarchy to every covering owner."""
    return shape(_r(spark, base_dir, settings, refresh).model_rollup,
                 "owner_id bigint, quarter_end date, model_forecast decimal(38,2), accounts bigint")


def owner_calls_latest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Newest submitted call per active owner and quarter."""
    return shape(_r(spark, base_dir, settings, refresh).owner_calls,
                 "owner_id bigint, quarter_end date, call decimal(18,2), prev_call decimal(18,2), "
                 "call_with_actuals decimal(18,2), directs_call decimal(18,2), "
                 "weighted_projection decimal(18,2), model_forecast decimal(38,2)")


def account_calls_quarterly(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Monthly account calls summed to quarters per account and direct owner."""
    return shape(_r(spark, base_dir, settings, refresh).account_calls,
                 "account_id bigint, owner_id bigint, quarter_end date, account_name string, "
                 "call decimal(38,2), prev_call decimal(38,2), directs_call decimal(38,2), "
                 "call_with_actuals decimal(38,2), weighted_projection decimal(38,2), "
                 "model_forecast decimal(18,2)")


def owner_actuals(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Quarter-to-date consumption and run rates per owner over the hierarchy path."""
    return shape(_r(spark, base_dir, settings, refresh).owner_actuals,
                 "owner_id bigint, quarter_start date, actuals decimal(38,2), t7d decimal(38,2), "
                 "t28d decimal(38,2), t7d_prev decimal(38,2), t28d_prev decimal(38,2)")


def account_actuals(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Quarter-to-date consumption per account and direct owner, with territory."""
    return shape(_r(spark, base_dir, settings, refresh).account_actuals,
                 "owner_id bigint, account_id bigint, quarter_start date, account_name string, "
                 "actuals decimal(38,2), t7d decimal(38,2), t28d decimal(38,2), "
                 "t7d_prev decimal(38,2), t28d_prev decimal(38,2), territory_unit string, "
                 "territory_region_1 string, territory_region_2 string, territory_region_3 string")


RUN_RATE_TAIL = ("rate_t7d decimal(38,2), rate_t28d decimal(38,2), left_t7d decimal(38,2), "
                 "left_t28d decimal(38,2), actuals_or_call decimal(38,2), required_t7d double")


def owner_run_rate(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Per owner and quarter: actuals, target, calls, run rates and required rate."""
    return shape(_r(spark, base_dir, settings, refresh).owner_run_rate,
                 "owner_id bigint, fiscal_year int, quarter int, actuals decimal(38,2), "
                 "target decimal(18,2), settled_call decimal(38,2), settled_directs decimal(38,2), "
                 "model_forecast decimal(38,2), weighted_projection decimal(18,2), " + RUN_RATE_TAIL)


def account_run_rate(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The run-rate view per account and direct owner."""
    return shape(_r(spark, base_dir, settings, refresh).account_run_rate,
                 "owner_id bigint, account_id bigint, fiscal_year int, quarter int, "
                 "actuals decimal(38,2), target decimal(18,2), settled_call decimal(38,2), "
                 "settled_directs decimal(38,2), model_forecast decimal(18,2), "
                 "weighted_projection decimal(38,2), " + RUN_RATE_TAIL)


FORECAST_KEY_COLUMNS = "view string, owner_id bigint, account_id bigint, fiscal_year int, quarter int"
FORECAST_BASE_COLUMNS = (
    "view string, owner_id bigint, account_id bigint, account_name string, fiscal_year int, "
    "quarter int, actuals decimal(38,2), target decimal(18,2), settled_call decimal(38,2), "
    "settled_directs decimal(38,2), model_forecast decimal(38,2), "
    "weighted_projection decimal(38,2), rate_t7d decimal(38,2), rate_t28d decimal(38,2), "
    "left_t7d decimal(38,2), left_t28d decimal(38,2), actuals_or_call decimal(38,2), "
    "increment decimal(38,2), green decimal(38,2), yellow decimal(38,2), red decimal(38,2), "
    "unknown decimal(38,2), prev_peak_sum decimal(38,2), is_closed boolean, is_current boolean")
SCENARIO_COLUMNS = (
    FORECAST_KEY_COLUMNS + ", prev decimal(38,2), target_growth double, base decimal(38,2), "
    "base_caption string, weighted_open decimal(38,4), flat_t7d decimal(38,2), "
    "flat_t28d decimal(38,2), best decimal(38,4), worst decimal(38,4)")
VARIANCE_COLUMNS = (
    FORECAST_KEY_COLUMNS + ", "
    + ", ".join(f"gap_{m} decimal(38,4)" for m in fx.MEASURES) + ", gap_call_vs_directs decimal(38,4), "
    + ", ".join(f"delta_{m} decimal(38,4)" for m in fx.MEASURES)
    + ", call_att double, call_qoq double, directs_att double, directs_qoq double")
LABEL_COLUMNS = FORECAST_KEY_COLUMNS + ", " + ", ".join(f"label_{m} string" for m in fx.MEASURES)


def forecast_base(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Owner and account run-rate rows with their open-use-case increments."""
    return shape(_r(spark, base_dir, settings, refresh).forecast_base, FORECAST_BASE_COLUMNS)


def scenario_projection(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Best, worst and flat projections per forecast row."""
    return shape(_r(spark, base_dir, settings, refresh).scenario, SCENARIO_COLUMNS)


def forecast_variance(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Gaps, deltas and attainment ratios per forecast row."""
    return shape(_r(spark, base_dir, settings, refresh).variance, VARIANCE_COLUMNS)


def forecast_labels(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Display strings per forecast row and measure."""
    return shape(_r(spark, base_dir, settings, refresh).labels, LABEL_COLUMNS)


def forecast_waterfall(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The finished quarterly waterfall: one row per (view, owner, account,
    quarter) with run rates, pipeline, scenarios, gaps, ratios and labels."""
    cols = ", ".join(dict.fromkeys(
        FORECAST_BASE_COLUMNS.split(", ") + SCENARIO_COLUMNS.split(", ")[5:]
        + VARIANCE_COLUMNS.split(", ")[5:] + LABEL_COLUMNS.split(", ")[5:]))
    return shape(_r(spark, base_dir, settings, refresh).waterfall, cols)


VIEWER_COLUMNS = (
    "view string, owner_id bigint, owner_name string, level_label string, lead_1_name string, lead_1_email string, "
    "lead_2_name string, lead_2_email string, lead_3_name string, lead_3_email string, unit string, region_1 string, "
    "region_2 string, region_3 string, account_id bigint, account_name string, fiscal_year int, quarter int, "
    "quarter_label string, days_left int, is_closed boolean, is_current boolean, actuals decimal(38,2), "
    "target decimal(18,2), settled_call decimal(38,2), settled_directs decimal(38,2), model_forecast decimal(38,2), "
    "weighted_projection decimal(38,2), increment decimal(38,2), green_weighted decimal(38,4), "
    "yellow_weighted decimal(38,4), red_weighted decimal(38,4), unknown_weighted decimal(38,4), "
    "weighted_open decimal(38,4), prev decimal(38,2), base decimal(38,2), base_caption string, flat_t7d decimal(38,2), "
    "flat_t28d decimal(38,2), best decimal(38,4), worst decimal(38,4), gap_call decimal(38,4), gap_best decimal(38,4), "
    "gap_worst decimal(38,4), call_att double, call_qoq double, label_call string, label_directs string, "
    "label_best string, label_worst string, label_flat_t7d string, label_flat_t28d string, label_weighted string, "
    "label_model string")


def viewer_forecast(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None, viewer: str = "ann@example.com") -> DataFrame:
    """The waterfall of one viewer and everyone below them, with names, leads, regions and weighted open value."""
    r = _r(spark, base_dir, settings, refresh)
    seen = rd.active_owners(r.t.owners, settings.scope, viewer)
    return shape(vw.viewer_forecast(r.waterfall, seen, r.t.accounts, r.quarters, viewer, settings.scenario), VIEWER_COLUMNS)


def forecast_movement(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Calls, model forecasts and targets of the two newest snapshots side by side."""
    r = _r(spark, base_dir, settings, refresh)
    out = rc.forecast_movement(r.t.forecast_calls, r.t.targets, r.t.accounts, r.owners_active, settings.scope, settings.fy_start_month)
    return shape(out, "owner_id bigint, fiscal_year int, quarter int, measure string, prev_value decimal(38,2), "
                      "cur_value decimal(38,2), change decimal(38,2), change_pct double")


def forecast_reconciliation(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Amounts that reach no active owner, per source and quarter; their records are stored, so that they can be mended."""
    r = _r(spark, base_dir, settings, refresh)
    records = rc.forecast_records(r.t.quarter_usage, r.t.targets, r.t.forecast_calls, r.t.use_cases, r.owners_active,
                                  settings.scope, settings.fy_start_month)
    publish(records.where("not reached").drop("reached"), store_root(spark), "forecast_unreached")
    return shape(rc.unreached_totals(records), "source string, fiscal_year int, quarter int, records bigint, amount decimal(38,2), "
                                               "unreached_records bigint, unreached_amount decimal(38,2)")


def trained_forecast_waterfall(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The waterfall with the trained consumption forecast and every quarter's true calendar state."""
    r = _r(spark, base_dir, settings, refresh)
    predicted = md.as_model_forecast(r.trained_forecast, r.quarters)
    base = fx.with_trained_model(r.forecast_base, predicted, r.t.accounts, r.owners_active)
    out = fx.variance_columns(fx.scenario_projection(base, settings.scenario))
    return shape(out, FORECAST_KEY_COLUMNS.replace("account_id bigint", "account_id bigint, account_name string")
                 + ", is_closed boolean, is_current boolean, actuals decimal(38,2), target decimal(18,2), "
                 "settled_call decimal(38,2), settled_directs decimal(38,2), weighted_projection decimal(38,2), "
                 "model_forecast decimal(38,2), supplied_forecast decimal(38,2), model_shift decimal(38,2), "
                 "increment decimal(38,2), prev decimal(38,2), base decimal(38,2), base_caption string, "
                 "weighted_open decimal(38,4), flat_t7d decimal(38,2), flat_t28d decimal(38,2), best decimal(38,4), "
                 "worst decimal(38,4), gap_call decimal(38,4), gap_best decimal(38,4), gap_worst decimal(38,4), "
                 "gap_model decimal(38,4), delta_call decimal(38,4), delta_model decimal(38,4), call_att double, call_qoq double")


def gap_bridge(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Six labelled gaps per owner row for a bridge chart."""
    return shape(fx.gap_bridge(_r(spark, base_dir, settings, refresh).scenario),
                 "owner_id bigint, fiscal_year int, quarter int, settled_call decimal(38,2), "
                 "target decimal(18,2), gap_name string, gap decimal(38,4)")


def coverage_split(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Interim versus regular accounts per owner and quarter."""
    r = _r(spark, base_dir, settings, refresh)
    out = fx.coverage_split(r.account_actuals, r.account_projection, r.t.accounts,
                            settings.scenario, settings.fy_start_month)
    return shape(out, "owner_id bigint, fiscal_year int, quarter int, interim_actuals decimal(38,2), "
                      "regular_actuals decimal(38,2), interim_t7d decimal(38,2), "
                      "regular_t7d decimal(38,2), interim_increment decimal(38,2), "
                      "regular_increment decimal(38,2), interim_weighted_open decimal(38,4), "
                      "regular_weighted_open decimal(38,4)")


def organic_growth(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Closed-quarter actuals and organic-growth T7D projections per owner and quarter."""
    from decimal import Decimal
    r = _r(spark, base_dir, settings, refresh)
    out = fx.organic_growth(r.owner_run_rate, Decimal("1.03"))
    return shape(out, "owner_id bigint, fiscal_year int, quarter int, closed_value decimal(38,2), "
                      "open_actuals decimal(38,2), og_projection decimal(38,4), quarters_since_close int")


# =========================================================================== projections

def ramp_projection(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Monthly linear ramp, baseline, remaining and realized per open use case."""
    return shape(_r(spark, base_dir, settings, refresh).ramp,
                 "use_case_id bigint, month_start date, quarter_label string, ramp decimal(38,2), "
                 "baseline decimal(38,2), remaining decimal(38,2), realized decimal(38,2), "
                 "is_onboarding int")


def quarterly_ramp(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Quarter sums of the ramp and the previous quarter's peak per use case."""
    return shape(_r(spark, base_dir, settings, refresh).quarterly_ramp,
                 "use_case_id bigint, fiscal_year int, quarter int, quarter_label string, "
                 "quarter_ramp decimal(38,2), quarter_realized decimal(38,2), prev_peak decimal(38,2)")


def monthly_increment(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Per owner, use case and month: consumption above the quarter floor by health."""
    return shape(_r(spark, base_dir, settings, refresh).monthly_increment,
                 "owner_id bigint, use_case_id bigint, account_id bigint, month_start date, "
                 "fiscal_year int, quarter int, ramp decimal(38,2), baseline decimal(38,2), "
                 "prev_peak decimal(38,2), floor decimal(38,2), increment decimal(38,2), "
                 "green decimal(38,2), yellow decimal(38,2), red decimal(38,2), "
                 "unknown decimal(38,2), is_closed boolean, is_current boolean")


def use_case_monthly(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Monthly increments per use case, without the owner dimension."""
    return shape(_r(spark, base_dir, settings, refresh).use_case_monthly,
                 "use_case_id bigint, account_id bigint, month_start date, fiscal_year int, "
                 "quarter int, ramp decimal(38,2), baseline decimal(38,2), floor decimal(38,2), "
                 "increment decimal(38,2), green decimal(38,2), yellow decimal(38,2), "
                 "red decimal(38,2), unknown decimal(38,2), is_closed boolean")


PROJECTION_TAIL = ("increment decimal(38,2), green decimal(38,2), yellow decimal(38,2), "
                   "red decimal(38,2), unknown decimal(38,2), prev_peak_sum decimal(38,2), "
                   "is_closed boolean, is_current boolean")


def account_projection(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Open-use-case increments per owner, account and quarter."""
    return shape(_r(spark, base_dir, settings, refresh).account_projection,
                 "owner_id bigint, account_id bigint, fiscal_year int, quarter int, " + PROJECTION_TAIL)


def owner_projection(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Open-use-case increments per owner and quarter: the pipeline's new consumption."""
    return shape(_r(spark, base_dir, settings, refresh).owner_projection,
                 "owner_id bigint, fiscal_year int, quarter int, " + PROJECTION_TAIL)


def use_case_quarter_pivot(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """One row per open use case with a zero-filled column per fiscal quarter."""
    r = _r(spark, base_dir, settings, refresh)
    periods = quarter_columns(settings)
    src = r.use_case_monthly.withColumn("quarter_label", dash_label(F.col("fiscal_year"), F.col("quarter")))
    out = pivot_periods(src, ["use_case_id"], "quarter_label", periods, "increment")
    return shape(out, "use_case_id bigint, " + ", ".join(f"{c} {AMT}" for _, c in periods))


def use_case_month_pivot(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """One row per open use case with a zero-filled ramp column per month."""
    r = _r(spark, base_dir, settings, refresh)
    periods = [(m, f"m_{m.year:04d}_{m.month:02d}") for m in month_starts(settings)]
    out = pivot_periods(r.ramp, ["use_case_id"], "month_start", periods, "ramp")
    return shape(out, "use_case_id bigint, " + ", ".join(f"{c} {AMT}" for _, c in periods))


# =========================================================================== use cases

def blocker_summary(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Blocked and friction counts and one blocker text per use case."""
    return shape(_r(spark, base_dir, settings, refresh).blocker_summary,
                 "use_case_id bigint, blocked_count bigint, friction_count bigint, blocker_details string")


BLOCKER_DETAIL_COLUMNS = (
    "region_3 string, account_name string, owner_name string, use_case_id bigint, "
    "blocker_id bigint, blocker_name string, category string, type string, "
    "monthly_amount decimal(18,2), blocked_amount decimal(18,2), blocked_count int, "
    "friction_amount decimal(18,2), friction_count int, comment string, idea_reference string, "
    "idea_url string, idea_status string")


def blocker_detail(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Current blockers on open use cases, one row per idea, sorted for display."""
    r = _r(spark, base_dir, settings, refresh)
    out = uc.blocker_detail(r.t.blockers, r.t.use_cases, settings.scope, settings.links, settings.viewer)
    return shape(out, BLOCKER_DETAIL_COLUMNS)


def deal_changes(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Stage, date and amount moves over the change period."""
    return shape(_r(spark, base_dir, settings, refresh).deal_changes,
                 "use_case_id bigint, stage_dir int, stage_text string, date_dir int, "
                 "date_text string, date_diff_days int, amount_dir int, amount_text string, "
                 "change_amount decimal(19,2), change_label string")


def change_counters(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Change directions with defaults and up/down counters per open use case."""
    r = _r(spark, base_dir, settings, refresh)
    out = uc.change_counters(r.t.use_cases, r.t.use_case_changes, settings.scope, settings.change_period)
    return shape(out, "use_case_id bigint, stage_dir int, date_dir int, amount_dir int, "
                      "stage_text string, date_text string, amount_text string, "
                      "change_amount decimal(19,2), change_label string, stage_up int, "
                      "stage_down int, date_up int, date_down int, amount_up int, amount_down int")


def note_sections(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Risk-mitigation and acceleration sections and the manager note."""
    return shape(uc.note_sections(_r(spark, base_dir, settings, refresh).t.use_cases),
                 "use_case_id bigint, mitigation string, acceleration string, manager_note string")


def note_tags(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Key technical win flag and planned technical-win date from notes."""
    return shape(uc.note_tags(_r(spark, base_dir, settings, refresh).t.use_cases),
                 "use_case_id bigint, is_keytechwin boolean, planned_techwin_date date")


def note_freshness(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Last note-update date by the ordered date rules, and staleness."""
    return shape(uc.note_freshness(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of),
                 "use_case_id bigint, last_update_date date, matched_rule int, "
                 "days_since_update int, is_stale boolean")


def stage_aging(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Age band of each use case's days in stage."""
    ucs = _r(spark, base_dir, settings, refresh).t.use_cases
    return shape(ucs.withColumn("stage_age", uc.stage_age(F.col("days_in_stage"))),
                 "use_case_id bigint, days_in_stage int, stage_age string")


def milestones(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Ramp anchors, ramp length, milestone quarters and countdowns per use case."""
    out = uc.milestones(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of, settings.fy_start_month)
    return shape(out, "use_case_id bigint, onboarding_anchor date, live_anchor date, ramp_days int, "
                      "onboarding_quarter string, live_quarter string, days_to_onboarding int, "
                      "days_to_live int, live_in_past boolean")


def document_status(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Evaluation and onboarding document links and whether a missing one is required."""
    return shape(uc.document_status(_r(spark, base_dir, settings, refresh).t.use_cases),
                 "use_case_id bigint, eval_link string, onboarding_link string, eval_status string")


def record_links(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """HTML links to use cases and accounts."""
    return shape(uc.record_links(_r(spark, base_dir, settings, refresh).t.use_cases, settings.links),
                 "use_case_id bigint, use_case_url string, account_url string")


def slippage_risk(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Go-live and onboarding slippage risk of open use cases."""
    return shape(uc.slippage_risk(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of),
                 "use_case_id bigint, live_text string, onboarding_text string, "
                 "has_live_risk boolean, has_onboarding_risk boolean, slippage_label string")


def legacy_slippage_risk(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The older fixed 30-day slippage rules."""
    return shape(uc.legacy_slippage_risk(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of),
                 "use_case_id bigint, live_text string, onboarding_text string")


def hygiene_rules(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Every failed hygiene check of each open use case."""
    return shape(uc.hygiene_rules(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of),
                 "use_case_id bigint, failed_checks array<string>, has_hygiene_issues boolean")


def priority_alert(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The single most urgent alert of each open use case."""
    return shape(uc.priority_alert(_r(spark, base_dir, settings, refresh).t.use_cases, settings.as_of),
                 "use_case_id bigint, category string, message string")


def open_use_cases(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Open use cases per active owner on the hierarchy, with defaults and blocker counts."""
    return shape(_r(spark, base_dir, settings, refresh).open_cases,
                 "owner_id bigint, owner_email string, use_case_id bigint, account_id bigint, "
                 "stage_number int, health string, monthly_amount decimal(18,2), partner string, "
                 "delivery_architect string, blocked_count bigint, friction_count bigint")


def approval_summary(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Approval requests of each open use case as one text."""
    return shape(_r(spark, base_dir, settings, refresh).approval_summary, "use_case_id bigint, summary string")


def onboarding_gantt(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Timeline rows: open use case by month between onboarding and go-live."""
    r = _r(spark, base_dir, settings, refresh)
    out = uc.onboarding_gantt(r.t.use_cases, settings.scope, settings.first_fiscal_year,
                              settings.calendar_months, settings.fy_start_month)
    return shape(out, "use_case_id bigint, month_start date, quarter_label string, name string, "
                      "account_name string, health string, monthly_amount decimal(18,2)")


# =========================================================================== KPIs

WEEKLY_KEY_COLUMNS = ("path string, region_2 string, account_group string, fiscal_year int, "
                      "quarter string, usage_date date, latest string")
PENETRATION_COLUMNS = (
    WEEKLY_KEY_COLUMNS + ", t7d decimal(38,2), t28d decimal(38,2), oltp_t7d decimal(38,2), "
    "oltp_t28d decimal(38,2), gateway_t7d decimal(38,2), gateway_t28d decimal(38,2), "
    "warehouse_t7d decimal(38,2), warehouse_t28d decimal(38,2), oltp_share_t7d double, "
    "oltp_share_t28d double, gateway_share_t7d double, gateway_share_t28d double, "
    "warehouse_share_t7d double, warehouse_share_t28d double")


def product_penetration(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Weekly product share of trailing spend per account group and path."""
    r = _r(spark, base_dir, settings, refresh)
    usage = r.usage_for(*kp.WEEKLY_COLUMNS, *kp.share_columns())
    return shape(kp.product_penetration(usage, settings.scope, settings.min_fiscal_year),
                 PENETRATION_COLUMNS)


def product_activation(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Weekly activation flags of two products per account group and path."""
    r = _r(spark, base_dir, settings, refresh)
    usage = r.usage_for(*kp.WEEKLY_COLUMNS, *kp.activation_columns())
    return shape(kp.product_activation(usage, settings.scope, settings.min_fiscal_year),
                 WEEKLY_KEY_COLUMNS + ", oltp_t28d_sum decimal(38,2), oltp_t28d_sum_prev decimal(38,2), "
                 "oltp_activated boolean, gateway_t28d_sum decimal(38,2), "
                 "gateway_t28d_sum_prev decimal(38,2), gateway_activated boolean")


def product_open_value(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Open use-case value and count per consuming account, quarter and product."""
    r = _r(spark, base_dir, settings, refresh)
    usage = r.usage_for("account_group", "path", "region_2", "fiscal_year", "t7d", "business_unit", "region_1")
    out = kp.product_open_value(usage, r.t.use_cases, settings.scope, settings.min_fiscal_year,
                                settings.fiscal_year, settings.fiscal_year)
    cols = ", ".join(f"{p}_value decimal(38,2), {p}_count bigint" for p in kp.PIPELINE_PRODUCTS)
    return shape(out, "account_id bigint, account_group string, path string, region_2 string, "
                      f"quarter string, {cols}, is_current_year boolean")


def quarter_end_rate(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Average T28D on the last day seen per account group and quarter."""
    r = _r(spark, base_dir, settings, refresh)
    usage = r.usage_for("path", "region_2", "fiscal_year", "account_group", "quarter_label", "t28d",
                        "business_unit", "region_1")
    return shape(kp.quarter_end_rate(usage, settings.scope, settings.min_fiscal_year),
                 "account_group string, quarter string, fiscal_year int, path string, "
                 "region_2 string, usage_date date, rate decimal(38,2)")


def fiscal_ytd_delta(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Change in T28D per account group since the fiscal year's first data day."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(kp.fiscal_ytd_delta(r.usage_for("account_group", "t28d"), settings.fy_start_month),
                 "account_group string, latest_date date, baseline_date date, "
                 "latest_t28d decimal(38,2), baseline_t28d decimal(38,2), delta decimal(38,2)")


def feature_adoption(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Weekly users and spend of two product features per account group and path."""
    r = _r(spark, base_dir, settings, refresh)
    since = date(settings.first_fiscal_year - 1, settings.fy_start_month, 1)
    usage = r.usage_for("account_group", "path", "region_2", "business_unit", "region_1")
    out = kp.feature_adoption(r.t.feature_usage, r.t.account_aliases, usage, settings.scope,
                              since, settings.fy_start_month)
    return shape(out, "account_group string, path string, region_2 string, usage_date date, "
                      "fiscal_year int, quarter string, latest string, users_t7d bigint, "
                      "users_t28d bigint, fy_users bigint, users_ytd bigint, spend_t1d decimal(38,2), "
                      "spend_t7d decimal(38,2), spend_t7d_prev decimal(38,2), "
                      "spend_t28d decimal(38,2), spend_t28d_prev decimal(38,2)")


def viewer_adoption(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None, viewer: str = "ann@example.com",
        region_2: str = "Iberia") -> DataFrame:
    """Ad hoc weekly adoption of one feature for one viewer's account groups."""
    r = _r(spark, base_dir, settings, refresh)
    usage = r.usage_for("account_group", "path", "fiscal_year", "business_unit", "region_1", "region_2")
    out = kp.viewer_adoption(r.t.feature_usage, r.t.account_aliases, usage, settings.scope,
                             viewer, region_2, settings.min_fiscal_year, settings.fy_start_month)
    return shape(out, "usage_date date, account_group string, fiscal_year int, quarter string, "
                      "latest string, users_t7d bigint, users_t28d bigint, fy_users bigint, "
                      "users_ytd bigint, spend_t1d decimal(38,2), spend_t7d decimal(38,2), "
                      "spend_t7d_prev decimal(38,2), spend_t28d decimal(38,2), "
                      "spend_t28d_prev decimal(38,2)")


def migration_outlook(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Total and migration-only use-case value per go-live quarter."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(kp.migration_outlook(r.t.use_cases, settings.scope, settings.min_fiscal_year,
                                      settings.fy_start_month),
                 "path string, region_2 string, account_group string, live_fiscal_year int, "
                 "live_quarter string, total decimal(38,2), migration decimal(38,2), use_cases bigint")


def evaluation_velocity(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Evaluation-stage velocity per architect and confirming month."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(kp.evaluation_velocity(r.t.use_cases, settings.scope, settings.min_fiscal_year,
                                        fy_start_month=settings.fy_start_month),
                 "path string, region_2 string, delivery_architect string, confirming_month string, "
                 "confirming_fiscal_year int, confirming_quarter string, skipped bigint, "
                 "within_60 bigint, eval_days bigint, evaluated bigint")


def go_live_velocity(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Live-stage velocity per architect and go-live quarter."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(kp.go_live_velocity(r.t.use_cases, settings.scope, settings.min_fiscal_year,
                                     fy_start_month=settings.fy_start_month),
                 "path string, region_2 string, delivery_architect string, live_fiscal_year int, "
                 "live_quarter string, skipped bigint, within_60 bigint, live_days bigint, settled bigint")


def kpi_clustered_write(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Store the product-share table clustered by region and quarter, verify the
    stored copy against its input, and count stored rows per (region_2, quarter)."""
    source = product_penetration(spark, base_dir, settings, refresh)
    root = store_root(spark)
    publish(source, root, "product_penetration", cluster_by=["region_2", "quarter"], verify=True)
    got = row_counts(read_published(spark, root, "product_penetration"), ["region_2", "quarter"])
    return shape(got, "region_2 string, quarter string, rows bigint")


# =========================================================================== growth

def monthly_account_usage(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Monthly consumption per account from the cleaned daily usage."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(r.monthly_usage,
                 "account_id bigint, month_start date, fiscal_year int, quarter string, "
                 "region_3 string, owner_name string, amount decimal(38,2), days bigint")


BOOKS_CLOSED = datetime(2026, 8, 2, tzinfo=timezone.utc)


def usage_restatements(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None, cutoff: datetime = BOOKS_CLOSED) -> DataFrame:
    """Apply usage that was loaded from ``cutoff`` on to the stored monthly table, and list the closed months it changed."""
    r = _r(spark, base_dir, settings, refresh)
    root = run_root(store_root(spark), run_key("usage_restatements", base_dir, settings, cutoff))
    return shape(rs.late_usage_report(r.t.daily_usage, r.t.accounts, root, cutoff, settings.fy_start_month),
                 "account_id bigint, month_start date, amount_before decimal(38,2), amount_after decimal(38,2), "
                 "change decimal(38,2), days_before bigint, days_after bigint")


def yoy_growth(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Current against previous fiscal year per region and account owner."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(gr.yoy_growth(r.monthly_usage, settings.fiscal_year - 1, settings.fiscal_year),
                 "region_3 string, owner_name string, prev_amount decimal(38,2), "
                 "cur_amount decimal(38,2), increment decimal(38,2), growth double")


def product_growth(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Yearly growth of the total and each product, with shares, per region and account owner."""
    r = _r(spark, base_dir, settings, refresh)
    years = settings.fiscal_year - 1, settings.fiscal_year
    usage = r.usage_for("region_3", *[f"{p}_ytd" for p in kp.PRODUCTS])
    found = gr.product_growth(gr.yoy_growth(r.monthly_usage, *years), usage, r.t.accounts, kp.PRODUCTS, *years, settings.fy_start_month)
    columns = ["region_3 string", "owner_name string"]
    for part in ("total", *kp.PRODUCTS):
        columns += [f"{side}_{part} decimal(38,2)" for side in ("prev", "cur", "incr")] + [f"growth_{part} double"]
        columns += [f"share_{part} double"] if part != "total" else []
    return shape(found, ", ".join(columns))


def qoq_growth(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None, quarter: str | None = None) -> DataFrame:
    """One fiscal quarter against the previous one per account; by default the
    last quarter closed before the as-of date."""
    r = _r(spark, base_dir, settings, refresh)
    if quarter is None:
        shifted = settings.as_of.month - settings.fy_start_month
        current = f"FY{settings.fiscal_year % 100:02d}-Q{shifted % 12 // 3 + 1}"
        quarter = gr.previous_quarter(current)
    return shape(gr.qoq_growth(r.monthly_usage, quarter),
                 "account_id bigint, region_3 string, owner_name string, prev_amount decimal(38,2), "
                 "cur_amount decimal(38,2), increment decimal(38,2), growth double")


def half_year_growth(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """First-half increment per account with both quarters' growth."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(gr.half_year_growth(r.monthly_usage, settings.fiscal_year),
                 "account_id bigint, region_3 string, owner_name string, prev_q4_amount decimal(38,2), "
                 "q1_amount decimal(38,2), q2_amount decimal(38,2), half_year_increment decimal(38,2), "
                 "q1_growth double, q2_growth double")


# =========================================================================== hierarchy, model

def org_path_rebuild(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Paths rebuilt from manager links and compared with the stored ones."""
    r = _r(spark, base_dir, settings, refresh)
    return shape(hi.org_path_check(r.t.owners),
                 "owner_id bigint, built_path string, depth int, top_email string, path_matches boolean")


def usage_forecast_model(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Per-account trend model forecasting the current and next fiscal quarter."""
    return shape(_r(spark, base_dir, settings, refresh).trained_forecast, "account_id bigint, fiscal_year int, quarter int, quarter_label string, "
                      "slope double, intercept double, actual_to_date double, "
                      "predicted_remaining double, forecast double")


# =========================================================================== ingest and stream

INGEST_COLUMNS = ("account_id bigint, usage_date date, account_group string, path string, "
                  "business_unit string, region_1 string, region_2 string, region_3 string, "
                  "fiscal_year int, quarter_label string, amount decimal(18,2), t7d decimal(18,2), "
                  "t28d decimal(18,2), loaded_at timestamp")


def daily_usage_ingest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Validate raw daily usage, quarantine bad rows, keep each account-day's
    newest version and publish it partitioned by fiscal year and quarter."""
    raw = read_table(spark, base_dir, "daily_usage")
    valid, bad = ing.split_valid(raw)
    root = store_root(spark)
    publish(bad, root, "daily_usage_quarantine")
    publish(ing.with_partitions(ing.clean_usage(valid), settings.fy_start_month), root, "daily_usage_clean",
            cluster_by=["usage_fiscal_year", "usage_fiscal_quarter", "account_id"],
            partition_by=["usage_fiscal_year", "usage_fiscal_quarter"])
    return shape(read_published(spark, root, "daily_usage_clean"), INGEST_COLUMNS)


def usage_stream_upsert(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Consume daily usage as a stream, upsert per account and day, and return
    the serving table once everything available has been consumed."""
    source = f"{base_dir.rstrip('/')}/daily_usage.parquet"
    stream = spark.readStream.schema(schema_of("daily_usage")).parquet(f"{source[:-1]}[t]")  # a pattern may name one file, a plain path only a folder
    place = f"{store_root(spark)}/usage_upsert/{run_key(source)}"
    query = upsert_query(stream, place, f"{place}/checkpoint")
    query.awaitTermination()
    return shape(read_serving(spark, place),
                 "account_id bigint, usage_date date, amount decimal(18,2), t7d decimal(18,2), "
                 "t28d decimal(18,2), loaded_at timestamp")


# =========================================================================== waterfall outputs

def _slice_rows(r: Refresh, view: str) -> DataFrame:
    """Waterfall rows of one view with the owner's regions for the stored layout."""
    regions = r.t.owners.select("owner_id", "business_unit", "region_1", "region_2", "region_3")
    cols = [c for c in r.waterfall.columns if not c.startswith("_")]
    return r.waterfall.where(F.col("view") == view).select(*cols).join(regions, "owner_id", "left")


SLICE_LAYOUT = ["region_2", "fiscal_year", "quarter"]


def forecast_slices(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Store the org and account views of the waterfall, each replacing its
    previous copy and laid out by region and quarter; count the stored rows."""
    r = _r(spark, base_dir, settings, refresh)
    root = store_root(spark)
    for name, view in (("org_forecast", fx.ORG_VIEW), ("account_forecast", fx.ACCOUNT_VIEW)):
        publish(_slice_rows(r, view), root, name, cluster_by=SLICE_LAYOUT)
    return _slice_counts(spark, root)


GROUP_FORECAST_COLUMNS = (
    "owner_id bigint, account_group string, fiscal_year int, quarter int, actuals decimal(38,2), "
    "target decimal(38,2), settled_call decimal(38,2), settled_directs decimal(38,2), "
    "weighted_projection decimal(38,2), model_forecast decimal(38,2), rate_t7d decimal(38,2), "
    "left_t7d decimal(38,2), increment decimal(38,2), green decimal(38,2), yellow decimal(38,2), "
    "red decimal(38,2), unknown decimal(38,2), is_closed boolean, is_current boolean, "
    "prev decimal(38,2), base decimal(38,2), base_caption string, best decimal(38,4), "
    "worst decimal(38,4), flat_t7d decimal(38,2), gap_call decimal(38,4), gap_best decimal(38,4), "
    "gap_worst decimal(38,4), call_att double, call_qoq double, label_call string, "
    "label_best string, label_worst string")


def group_forecast(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The waterfall per owner and customer account group."""
    return shape(_r(spark, base_dir, settings, refresh).group_forecast, GROUP_FORECAST_COLUMNS)


def total_with_override(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """The group waterfall plus an 'All' row per owner and quarter in which the
    owner's own target and calls override the summed values."""
    r = _r(spark, base_dir, settings, refresh)
    out = fx.total_with_override(r.t.quarter_usage, r.t.accounts, r.owners_active, r.t.targets,
                                 r.t.forecast_calls, r.account_projection, r.quarters, r.owner_targets,
                                 r.owner_calls, settings.scenario, settings.scope)
    return shape(out, GROUP_FORECAST_COLUMNS)


# =========================================================================== use-case report

def _enriched(r: Refresh) -> DataFrame:
    return rp.enriched_use_cases(r.t.use_cases, r.s.as_of, r.s.links)


def _detail(r: Refresh) -> DataFrame:
    counters = r.change_counters.drop("change_amount")
    return rp.use_case_detail(r.open_cases, _enriched(r), counters, r.approval_summary)


def _wide(r: Refresh) -> DataFrame:
    q = use_case_quarter_pivot(r.spark, r.base_dir, r.s, r)
    m = use_case_month_pivot(r.spark, r.base_dir, r.s, r)
    return rp.wide_report(_detail(r), q, m)


def use_case_report(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Dashboard read of the wide use-case table for the configured viewer
    (all use cases when none), one row per use case."""
    r = _r(spark, base_dir, settings, refresh)
    return rp.viewer_report(_wide(r), settings.viewer)


# =========================================================================== refreshes

def _steps_reference(r: Refresh) -> list[Step]:
    s, t, sp = r.s, r.t, r.spark
    return [
        Step("fiscal_months", lambda: r.months),
        Step("fiscal_quarters", lambda: fiscal_quarters(sp, r.base_dir, s, r)),
        Step("newest_usage_date", lambda: r.newest_usage),
        Step("account_territory", lambda: account_territory(sp, r.base_dir, s, r)),
        Step("filter_domains", lambda: filter_domains(sp, r.base_dir, s, r)),
        Step("user_paths", lambda: user_paths(sp, r.base_dir, s, r)),
        Step("coverage_map", lambda: coverage_map(sp, r.base_dir, s, r)),
        Step("quarter_labels", lambda: rd.quarter_label_list(sp, s.first_fiscal_year, 3)),
        Step("reference_data_refresh", lambda: _reference_owner_list(r)),
    ]


def _reference_owner_list(r: Refresh) -> DataFrame:
    return shape(rd.active_owners(r.t.owners, r.s.scope),
                 "owner_id bigint, email string, name string, level int, level_label string, "
                 "lead_1_email string, lead_2_email string, lead_3_email string, region_2 string, "
                 "region_3 string, path string")


def _stage(r: Refresh, attr: str):
    def reuse(stored: DataFrame) -> None:
        r.__dict__[attr] = stored
    return reuse


def _steps_use_cases(r: Refresh) -> list[Step]:
    sp, s = r.spark, r.s
    return [
        Step("blocker_summary", lambda: blocker_summary(sp, r.base_dir, s, r)),
        Step("open_use_cases", lambda: open_use_cases(sp, r.base_dir, s, r)),
        Step("deal_changes", lambda: deal_changes(sp, r.base_dir, s, r)),
        Step("approval_summary", lambda: approval_summary(sp, r.base_dir, s, r)),
    ]


def _steps_projection(r: Refresh) -> list[Step]:
    sp, s = r.spark, r.s
    return [
        Step("ramp_projection", lambda: ramp_projection(sp, r.base_dir, s, r)),
        Step("monthly_increment", lambda: monthly_increment(sp, r.base_dir, s, r)),
        Step("use_case_monthly", lambda: use_case_monthly(sp, r.base_dir, s, r)),
        Step("account_projection", lambda: account_projection(sp, r.base_dir, s, r)),
        Step("owner_projection", lambda: owner_projection(sp, r.base_dir, s, r)),
    ]


def _slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the org and account tables stored below ``root``."""
    parts = [read_published(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("slice"), "rows") for name in ("org_forecast", "account_forecast")]
    return shape(parts[0].unionByName(parts[1]), "slice string, rows bigint")


def _steps_forecast(r: Refresh, root: str) -> list[Step]:
    return [
        Step("org_forecast", lambda: _slice_rows(r, fx.ORG_VIEW), cluster_by=SLICE_LAYOUT),
        Step("account_forecast", lambda: _slice_rows(r, fx.ACCOUNT_VIEW), cluster_by=SLICE_LAYOUT),
        Step("forecast_slices", lambda: _slice_counts(r.spark, root)),
    ]


def _steps_report(r: Refresh) -> list[Step]:
    sp, s = r.spark, r.s
    return [
        Step("use_case_quarter_pivot", lambda: use_case_quarter_pivot(sp, r.base_dir, s, r)),
        Step("use_case_month_pivot", lambda: use_case_month_pivot(sp, r.base_dir, s, r)),
        Step("use_case_report_refresh", lambda: _wide(r), cluster_by=["use_case_id"]),
    ]


def _steps_kpis(r: Refresh) -> list[Step]:
    sp, s = r.spark, r.s
    scope_q = ["region_2", "quarter"]
    return [
        Step("product_penetration", lambda: product_penetration(sp, r.base_dir, s, r), cluster_by=scope_q),
        Step("product_activation", lambda: product_activation(sp, r.base_dir, s, r), cluster_by=scope_q),
        Step("product_open_value", lambda: product_open_value(sp, r.base_dir, s, r),
             cluster_by=["region_2", "quarter"]),
        Step("quarter_end_rate", lambda: quarter_end_rate(sp, r.base_dir, s, r),
             cluster_by=["account_group", "quarter"]),
        Step("feature_adoption", lambda: feature_adoption(sp, r.base_dir, s, r), cluster_by=["region_2", "quarter"]),
        Step("migration_outlook", lambda: migration_outlook(sp, r.base_dir, s, r),
             cluster_by=["region_2", "live_quarter"]),
        Step("evaluation_velocity", lambda: evaluation_velocity(sp, r.base_dir, s, r),
             cluster_by=["region_2", "confirming_quarter"]),
        Step("go_live_velocity", lambda: go_live_velocity(sp, r.base_dir, s, r),
             cluster_by=["region_2", "live_quarter"]),
        Step("blocker_detail", lambda: blocker_detail(sp, r.base_dir, s, r), cluster_by=["region_3"]),
    ]


def _usage_stage(r: Refresh) -> Step:
    """Cleaned daily usage, stored once and read back by every later step."""
    def reuse(stored: DataFrame) -> None:
        r.stored_usage = stored
    return Step("_stage_usage_clean", lambda: r.usage_clean, reuse=reuse)


def _increments_stage(r: Refresh) -> Step:
    return Step("_stage_case_increments", lambda: r.increments, reuse=_stage(r, "increments"))


def _run(spark: SparkSession, base_dir: str, settings: Settings, refresh: Refresh | None,
         build_steps, name: str) -> DataFrame:
    r = _r(spark, base_dir, settings, refresh)
    root, key = store_root(spark), run_key(name, base_dir, settings)
    out = run_steps(spark, root, key, build_steps(r, run_root(root, key)))
    return shape(out.where(~F.col("output").startswith("_stage")), "output string, rows bigint")


def reference_data_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh the scope's reference data and return the active owner list."""
    r = _r(spark, base_dir, settings, refresh)
    root, key = store_root(spark), run_key("reference_data_refresh", base_dir, settings)
    run_steps(spark, root, key, _steps_reference(r))
    return read_published(spark, run_root(root, key), "reference_data_refresh")


def use_case_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh enriched open use cases per owner: blockers, changes, notes,
    risk and hygiene rules and approvals."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return _steps_use_cases(r) + [Step("use_case_detail", lambda: _detail(r), cluster_by=["use_case_id"])]
    return _run(spark, base_dir, settings, refresh, steps, "use_case_refresh")


def projection_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh ramp projections and their account and owner roll-ups."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return [_increments_stage(r)] + _steps_projection(r)
    return _run(spark, base_dir, settings, refresh, steps, "projection_refresh")


def forecast_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh the quarterly forecast waterfall and store the org and account tables."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return [_increments_stage(r)] + _steps_forecast(r, root)
    return _run(spark, base_dir, settings, refresh, steps, "forecast_refresh")


def use_case_report_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh the wide use-case table with quarter and month columns and approvals."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return [_increments_stage(r)] + _steps_report(r)
    return _run(spark, base_dir, settings, refresh, steps, "use_case_report_refresh")


def kpi_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh the KPI tables, stored clustered by scope and quarter keys."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return [_usage_stage(r)] + _steps_kpis(r)
    return _run(spark, base_dir, settings, refresh, steps, "kpi_refresh")


def full_refresh(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
        refresh: Refresh | None = None) -> DataFrame:
    """Refresh every stored output of the scope in dependency order; a rerun
    with the same parameters resumes, skipping outputs already completed."""
    def steps(r: Refresh, root: str) -> list[Step]:
        return ([_usage_stage(r)] + _steps_reference(r) + _steps_use_cases(r)
                + [_increments_stage(r)] + _steps_projection(r) + _steps_forecast(r, root)
                + _steps_report(r)[:2] + _steps_kpis(r))
    return _run(spark, base_dir, settings, refresh, steps, "full_refresh")
