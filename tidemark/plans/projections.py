"""Ramp projections of open use cases.

Every quantity that does not depend on the owner (ramp, baseline, quarter peak,
floor, increment, health bucket) is computed once per use case and month; the
fan-out to every owner above the use case happens last, on already aggregated
rows. The 24-month calendar is a bounded dimension and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import pivot_periods
from tidemark.plans.reference_data import with_calendar_months

AMT = "decimal(38,2)"
HEALTH_BUCKETS = [("green", "Green"), ("yellow", "Yellow"), ("red", "Red"), ("unknown", "Unknown")]


def _ramp_at(t: Column) -> Column:
    """Linear ramp between the mid-month anchors, whole units, half away from zero.
    Tests on a NULL date are false, so missing dates give NULL through the ratio."""
    a, on15, live15, n = F.col("_A"), F.col("_on15"), F.col("_live15"), F.col("_N")
    linear = F.round(F.try_divide(a * F.datediff(t, on15), n), 0)
    return (F.when(t < on15, F.lit(0)).when(t > live15, a).otherwise(linear)).cast(AMT)


def ramp_projection(cases: DataFrame, first_fiscal_year: int, n_months: int, newest_usage: Column,
                    fy_start_month: int = 2) -> DataFrame:
    """Per use case and calendar month: ramp at the month end, baseline at the
    newest usage date (U), the part still to come and the part realized. The
    months are generated per use case (a fixed fan-out of ``n_months``)."""
    c = cases.select(
        "use_case_id", "account_id", "health", "onboarding_date", "live_date",
        F.coalesce("monthly_amount", F.lit(0).cast("decimal(18,2)")).alias("_A"),
        F.date_add(F.trunc("onboarding_date", "month"), 14).alias("_on15"),
        F.date_add(F.trunc("live_date", "month"), 14).alias("_live15"),
        F.datediff("live_date", "onboarding_date").alias("_N"))
    c = c.withColumn("_U", newest_usage)
    grid = with_calendar_months(c, first_fiscal_year, n_months, fy_start_month)
    e, u = F.col("month_end"), F.col("_U")
    grid = grid.withColumns({"ramp": _ramp_at(e), "baseline": _ramp_at(u)})
    remaining = (F.when((e < u) | (e < F.col("_on15")), F.lit(0))
                 .when(e > F.col("_live15"), F.col("_A") - F.col("baseline"))
                 .otherwise(F.col("ramp") - F.col("baseline"))).cast(AMT)
    grid = grid.withColumn("remaining", remaining)
    realized = F.when(u > F.col("month_start"), F.col("ramp") - F.col("remaining")).otherwise(F.lit(0))
    onboarding = ((F.col("onboarding_date") <= F.col("month_start"))
                  & (F.col("month_start") <= F.col("live_date")))
    return grid.withColumns({
        "realized": realized.cast(AMT),
        "is_onboarding": F.when(onboarding, 1).otherwise(0),
    }).drop("_A", "_on15", "_live15", "_N", "_U")


def quarterly_ramp(ramp: DataFrame) -> DataFrame:
    """Per use case and quarter: summed ramp and realized, and the previous
    quarter's peak monthly ramp (range window on the quarter index, so a missing
    quarter gives NULL rather than an older peak)."""
    q = ramp.groupBy("use_case_id", "fiscal_year", "quarter", "quarter_label", "quarter_index").agg(
        F.sum("ramp").alias("quarter_ramp"), F.sum("realized").alias("quarter_realized"),
        F.max("ramp").alias("_peak"))
    w = Window.partitionBy("use_case_id").orderBy("quarter_index").rangeBetween(-1, -1)
    return q.withColumn("prev_peak", F.max("_peak").over(w)).drop("_peak")


def case_increments(ramp: DataFrame, qramp: DataFrame, quarters: DataFrame) -> DataFrame:
    """Per use case and month: floor, increment above it and health buckets."""
    qstate = F.broadcast(quarters.select("fiscal_year", "quarter", "is_closed", "is_current"))
    out = (ramp.join(qramp.select("use_case_id", "fiscal_year", "quarter", "prev_peak"),
                     ["use_case_id", "fiscal_year", "quarter"], "left")
           .join(qstate, ["fiscal_year", "quarter"], "left"))
    out = out.withColumn("floor", F.greatest("prev_peak", "baseline"))
    out = out.withColumn("increment",
                         F.coalesce(F.greatest(F.col("ramp") - F.col("floor"), F.lit(0)), F.lit(0)).cast(AMT))
    health = F.coalesce("health", F.lit("Unknown"))
    open_q = ~F.coalesce(F.col("is_closed"), F.lit(False))
    zero = F.lit(0).cast(AMT)
    return out.withColumns({
        name: F.when((health == label) & open_q, F.col("increment")).otherwise(zero)
        for name, label in HEALTH_BUCKETS
    })


def owner_case_pairs(open_cases: DataFrame) -> DataFrame:
    return open_cases.select("owner_id", "use_case_id").distinct()


def monthly_increment(increments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fan the per-use-case months out to every (owner, use case) pair."""
    return pairs.join(increments, "use_case_id")


def use_case_monthly(increments: DataFrame, pairs: DataFrame) -> DataFrame:
    """The monthly increments of use cases that have at least one owner."""
    return increments.join(pairs.select("use_case_id").distinct(), "use_case_id", "left_semi")


_SUMS = ["increment", "green", "yellow", "red", "unknown", "prev_peak"]


def account_projection(increments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Increments per owner, account and quarter. Months are summed per use case
    first, so the owner fan-out touches one row per use case and quarter."""
    per_case = increments.groupBy("use_case_id", "account_id", "fiscal_year", "quarter",
                                  "is_closed", "is_current").agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    fanned = pairs.join(per_case, "use_case_id")
    out = fanned.groupBy("owner_id", "account_id", "fiscal_year", "quarter", "is_closed", "is_current").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMT).alias(c) for c in _SUMS])
    return out.withColumnRenamed("prev_peak", "prev_peak_sum")


def owner_projection(acct: DataFrame) -> DataFrame:
    sums = ["increment", "green", "yellow", "red", "unknown", "prev_peak_sum"]
    return acct.groupBy("owner_id", "fiscal_year", "quarter", "is_closed", "is_current").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMT).alias(c) for c in sums])


def quarter_pivot(case_monthly: DataFrame, months: DataFrame) -> DataFrame:
    """One row per use case with a zero-filled increment column per fiscal quarter."""
    quarters = (months.select("fiscal_year", "quarter", "quarter_label").distinct()
                .orderBy("fiscal_year", "quarter").collect())
    periods = [(r.quarter_label, f"q_fy{r.fiscal_year % 100:02d}_q{r.quarter}") for r in quarters]
    return pivot_periods(case_monthly, ["use_case_id"], "quarter_label", periods, "increment")


def month_pivot(ramp: DataFrame, months: DataFrame) -> DataFrame:
    """One row per use case with a zero-filled ramp column per calendar month."""
    rows = months.select("month_start").orderBy("month_start").collect()
    periods = [(r.month_start, f"m_{r.month_start.year:04d}_{r.month_start.month:02d}") for r in rows]
    src = ramp.withColumn("_m", F.col("month_start"))
    return pivot_periods(src, ["use_case_id"], "_m", periods, "ramp")
