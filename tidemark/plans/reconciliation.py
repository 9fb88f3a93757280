"""What the forecast leaves out, and how it moved: amounts that reach no active owner,
and each measure beside its value in the snapshot before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import Scope
from tidemark.functions import fiscal as fc
from tidemark.operators.relational import before_latest, latest_snapshot, scoped, snapshot_join, with_reached
from tidemark.plans.forecast import model_forecast_rollup, owner_targets_latest
from tidemark.plans.use_cases import open_case_filter

RECORD_KEYS = {"owner_id": "bigint", "account_id": "bigint", "use_case_id": "bigint", "path": "string"}


def _owner_rows(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("account_id").isNull())


def _target_rows(targets: DataFrame, scope: Scope) -> DataFrame:
    """Owner-level consumption targets of the newest snapshot in scope, whoever owns them."""
    rows = latest_snapshot(targets).where(F.col("account_id").isNull() & (F.col("target_type") == "Consumption"))
    return scoped(rows, scope)


def _quarter(day: str, fy_start_month: int) -> dict[str, Column]:
    return {"fiscal_year": fc.fiscal_year(F.col(day), fy_start_month), "quarter": fc.fiscal_quarter(F.col(day), fy_start_month)}


def forecast_records(quarter_usage: DataFrame, targets: DataFrame, calls: DataFrame, use_cases: DataFrame,
                     owners_active: DataFrame, scope: Scope, fy_start_month: int = 2) -> DataFrame:
    """Every record that feeds the forecast, by source, and whether an active owner receives it.

    Records go to everyone on their path, or to their owner alone. One that several
    owners receive stays one record.
    """
    usage = scoped(quarter_usage, scope).withColumns(_quarter("quarter_start", fy_start_month))
    own_calls = latest_snapshot(_owner_rows(calls), scope=scope).withColumns(_quarter("quarter_end", fy_start_month))
    cases = open_case_filter(use_cases, scope).withColumns(_quarter("live_date", fy_start_month))
    people = owners_active.select("email")
    ids = owners_active.select(F.col("owner_id").alias("_owner")).distinct()

    def by_owner(rows: DataFrame) -> DataFrame:
        return rows.join(ids, rows["owner_id"] == ids["_owner"], "left").withColumn("reached", F.col("_owner").isNotNull())

    sources = [
        ("usage by path", with_reached(usage, people), "amount_qtd"),
        ("usage by owner", by_owner(usage), "amount_qtd"),
        ("targets", by_owner(_target_rows(targets, scope)), "target"),
        ("calls", by_owner(own_calls), "call"),
        ("use cases", with_reached(cases, people), "quarterly_amount"),
    ]
    return reduce(DataFrame.unionByName, [df.select(
        F.lit(source).alias("source"), *[(F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in RECORD_KEYS.items()],
        "fiscal_year", "quarter", F.coalesce(F.col(amount), F.lit(0)).cast("decimal(38,2)").alias("amount"), "reached")
        for source, df, amount in sources])


def unreached_totals(records: DataFrame) -> DataFrame:
    """Records and amounts per source and quarter, in all and without any active owner."""
    missed = ~F.col("reached")
    return records.groupBy("source", "fiscal_year", "quarter").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount"), F.count_if(missed).alias("unreached_records"),
        F.coalesce(F.sum(F.when(missed, F.col("amount"))), F.lit(0)).alias("unreached_amount"))


def _measures(calls: DataFrame, account_calls: DataFrame, targets: DataFrame, accounts: DataFrame, owners_active: DataFrame,
              scope: Scope, fy_start_month: int) -> DataFrame:
    """Each owner's calls, model forecast and target per quarter in the newest snapshots of the given rows."""
    names = ["call", "directs_call", "weighted_projection"]
    own = latest_snapshot(calls, scope=scope).join(owners_active.select("owner_id"), "owner_id", "left_semi")
    own = own.groupBy("owner_id", "quarter_end").agg(*[F.max(c).alias(c) for c in names])  # repeated rows are copies
    rollup = model_forecast_rollup(account_calls, accounts, owners_active, scope)
    keys = ["owner_id", "fiscal_year", "quarter"]
    amount = [F.col(c).cast("decimal(38,2)").alias(c) for c in names]
    long = own.withColumns(_quarter("quarter_end", fy_start_month)).select(*keys, *amount).unpivot(keys, names, "measure", "value")
    model = rollup.withColumns(_quarter("quarter_end", fy_start_month)).select(*keys, F.lit("model_forecast").alias("measure"), F.col("model_forecast").alias("value"))
    aims = owner_targets_latest(targets, owners_active, scope).select(*keys, F.lit("target").alias("measure"), F.col("target").cast("decimal(38,2)").alias("value"))
    return long.unionByName(model).unionByName(aims)


def forecast_movement(calls: DataFrame, targets: DataFrame, accounts: DataFrame, owners_active: DataFrame, scope: Scope,
                      fy_start_month: int = 2) -> DataFrame:
    """Each measure of an owner and quarter in the newest snapshot beside the one before it.

    A value missing in one of them is NULL there and counts as 0 in the change, so
    changes add up to the difference of the totals.
    """
    own, by_account = _owner_rows(calls), calls.where(F.col("account_id").isNotNull())
    now = _measures(own, by_account, targets, accounts, owners_active, scope, fy_start_month)
    then = _measures(before_latest(own, scope=scope), before_latest(by_account, scope=scope), before_latest(targets), accounts,
                     owners_active, scope, fy_start_month)
    out = snapshot_join(now, then, ["owner_id", "fiscal_year", "quarter", "measure"], "value")
    zero = F.lit(0).cast("decimal(38,2)")
    out = out.withColumn("change", F.coalesce("cur_value", zero) - F.coalesce("prev_value", zero))
    return out.withColumn("change_pct", F.when(F.col("prev_value") != 0, F.col("change").cast("double") / F.col("prev_value").cast("double")).otherwise(0.0))
