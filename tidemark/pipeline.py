"""The dependency graph of one refresh, as lazily built DataFrames.

A ``Refresh`` holds the inputs of one data folder and one ``Settings``; each
property is one node of the graph and is built once. Nothing here runs a Spark
job: every node is a logical plan until a job writes or collects it.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT, Settings
from tidemark.operators.relational import newest
from tidemark.plans import forecast as fx
from tidemark.plans import growth as gr
from tidemark.plans import model as md
from tidemark.plans import projections as pj
from tidemark.plans import reference_data as rd
from tidemark.plans import use_cases as uc
from tidemark.sources.ingest import USAGE_KEYS, VERSION_ORDER, clean_usage
from tidemark.sources.tables import Tables


def month_starts(settings: Settings) -> list[date]:
    """Python-side list of the calendar's month starts (no Spark job needed)."""
    first = date(settings.first_fiscal_year - (1 if settings.fy_start_month > 1 else 0),
                 settings.fy_start_month, 1)
    out = []
    y, m = first.year, first.month
    for _ in range(settings.calendar_months):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def quarter_columns(settings: Settings) -> list[tuple[str, str]]:
    """(dash label, column name) per calendar quarter, in order."""
    out = []
    for fy in range(settings.first_fiscal_year, settings.fiscal_year + 1):
        for q in range(1, 5):
            out.append((f"FY{fy % 100:02d}-Q{q}", f"q_fy{fy % 100:02d}_q{q}"))
    return out


class Refresh:
    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.base_dir = base_dir
        self.s = settings
        self.t = Tables(spark, base_dir)

    # ----------------------------------------------------------- reference data
    @cached_property
    def months(self) -> DataFrame:
        return rd.fiscal_months(self.spark, self.s.first_fiscal_year, self.s.calendar_months,
                                self.s.fy_start_month)

    @cached_property
    def newest_usage(self) -> DataFrame:
        return rd.newest_usage_date(self.t.daily_usage)

    @cached_property
    def usage_u(self) -> Column:
        """The newest usage date (U) as a scalar subquery, evaluated once per query."""
        return newest(self.t.daily_usage, "usage_date")

    @cached_property
    def quarters(self) -> DataFrame:
        return rd.fiscal_quarters(self.months, self.usage_u, self.s.as_of)

    @cached_property
    def owners_active(self) -> DataFrame:
        return rd.active_owners(self.t.owners, self.s.scope)

    @cached_property
    def usage_clean(self) -> DataFrame:
        """Daily usage reduced to the newest version of each account and day."""
        return clean_usage(self.t.daily_usage)

    stored_usage: DataFrame | None = None

    def usage_for(self, *cols: str) -> DataFrame:
        """The newest version of each account-day with only the listed columns.

        Reads just those columns (plus key and version order) from the raw
        table, or from the stored cleaned copy once a refresh has staged it."""
        keep = list(dict.fromkeys([*USAGE_KEYS, *cols]))
        if self.stored_usage is not None:
            return self.stored_usage.select(*keep)
        wanted = list(dict.fromkeys([*USAGE_KEYS, *VERSION_ORDER, *cols]))
        return clean_usage(self.t.daily_usage.select(*wanted)).select(*keep)

    @cached_property
    def monthly_usage(self) -> DataFrame:
        usage = self.usage_for("amount", "region_3")
        return gr.monthly_account_usage(usage, self.t.accounts, self.s.fy_start_month)

    @cached_property
    def trained_forecast(self) -> DataFrame:
        """Each account's consumption in the current and next quarter, by its fitted trend."""
        usage = self.usage_for("amount")
        return md.forecast_quarters(usage, md.fit_trend(usage, self.usage_u), self.usage_u, self.s.fy_start_month)

    # ----------------------------------------------------------- use cases
    @cached_property
    def blocker_summary(self) -> DataFrame:
        return uc.blocker_summary(self.t.blockers, self.s.scope, self.s.links)

    @cached_property
    def open_cases(self) -> DataFrame:
        return uc.open_use_cases(self.t.use_cases, self.owners_active, self.blocker_summary, self.s.scope)

    @cached_property
    def deal_changes(self) -> DataFrame:
        return uc.deal_changes(self.t.use_case_changes, self.t.use_cases, self.s.scope,
                               self.s.change_period)

    @cached_property
    def approval_summary(self) -> DataFrame:
        return uc.approval_summary(self.t.approvals, self.open_cases, self.s.scope, self.s.links)

    # ----------------------------------------------------------- projections
    @cached_property
    def ramp(self) -> DataFrame:
        cases = uc.open_case_filter(self.t.use_cases, self.s.scope)
        return pj.ramp_projection(cases, self.s.first_fiscal_year, self.s.calendar_months, self.usage_u,
                                  self.s.fy_start_month)

    @cached_property
    def quarterly_ramp(self) -> DataFrame:
        return pj.quarterly_ramp(self.ramp)

    @cached_property
    def increments(self) -> DataFrame:
        return pj.case_increments(self.ramp, self.quarterly_ramp, self.quarters)

    @cached_property
    def pairs(self) -> DataFrame:
        return pj.owner_case_pairs(self.open_cases)

    @cached_property
    def monthly_increment(self) -> DataFrame:
        return pj.monthly_increment(self.increments, self.pairs)

    @cached_property
    def use_case_monthly(self) -> DataFrame:
        return pj.use_case_monthly(self.increments, self.pairs)

    @cached_property
    def account_projection(self) -> DataFrame:
        return pj.account_projection(self.increments, self.pairs)

    @cached_property
    def owner_projection(self) -> DataFrame:
        return pj.owner_projection(self.account_projection)

    # ----------------------------------------------------------- forecast
    @cached_property
    def owner_targets(self) -> DataFrame:
        return fx.owner_targets_latest(self.t.targets, self.owners_active, self.s.scope)

    @cached_property
    def account_targets(self) -> DataFrame:
        return fx.account_targets_direct(self.t.targets, self.t.accounts, self.owners_active)

    @cached_property
    def model_rollup(self) -> DataFrame:
        return fx.model_forecast_rollup(self.t.forecast_calls, self.t.accounts, self.owners_active,
                                        self.s.scope)

    @cached_property
    def owner_calls(self) -> DataFrame:
        return fx.owner_calls_latest(self.t.forecast_calls, self.owners_active, self.model_rollup,
                                     self.s.scope)

    @cached_property
    def account_calls(self) -> DataFrame:
        return fx.account_calls_quarterly(self.t.forecast_calls, self.t.accounts, self.owners_active)

    @cached_property
    def owner_actuals(self) -> DataFrame:
        return fx.owner_actuals(self.t.quarter_usage, self.owners_active, self.s.scope)

    @cached_property
    def account_actuals(self) -> DataFrame:
        return fx.account_actuals(self.t.quarter_usage, self.owners_active, self.t.accounts, self.s.scope)

    @cached_property
    def owner_run_rate(self) -> DataFrame:
        return fx.owner_run_rate(self.owner_actuals, self.quarters, self.owner_calls, self.owner_targets)

    @cached_property
    def account_run_rate(self) -> DataFrame:
        return fx.account_run_rate(self.account_actuals, self.quarters, self.account_calls,
                                   self.account_targets)

    @cached_property
    def forecast_base(self) -> DataFrame:
        return fx.forecast_base(self.owner_run_rate, self.account_run_rate, self.account_projection)

    @cached_property
    def scenario(self) -> DataFrame:
        return fx.scenario_projection(self.forecast_base, self.s.scenario)

    @cached_property
    def variance(self) -> DataFrame:
        return fx.variance_columns(self.scenario)

    @cached_property
    def labels(self) -> DataFrame:
        return fx.label_columns(self.variance)

    @cached_property
    def group_forecast(self) -> DataFrame:
        return fx.group_forecast(self.t.quarter_usage, self.t.accounts, self.owners_active, self.t.targets,
                                 self.t.forecast_calls, self.account_projection, self.quarters,
                                 self.s.scenario, self.s.scope)

    @cached_property
    def change_counters(self) -> DataFrame:
        return uc.change_counters(self.t.use_cases, self.t.use_case_changes, self.s.scope,
                                  self.s.change_period)

    @cached_property
    def waterfall(self) -> DataFrame:
        """The finished waterfall: base, scenarios, variance and labels per row."""
        return self.labels


def labels_in_data(t: Tables) -> DataFrame:
    """Every quarter label spelling stored in the inputs."""
    return (t.targets.select(F.col("quarter_label").alias("label"))
            .unionByName(t.use_cases.select(F.col("live_quarter_label").alias("label")))
            .unionByName(t.daily_usage.select(F.col("quarter_label").alias("label"))))
