"""Product-adoption KPI tables and pipeline velocity.

Most tables start from the cleaned daily usage (newest version per account and
day), keep the scope and a weekly sample (Fridays plus the newest day), and
aggregate per account group and hierarchy path. Global values such as the
newest date are one-row aggregates attached with a broadcast cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import Scope
from tidemark.functions import fiscal as fc
from tidemark.operators.relational import (
    conditional_count, exact_ratio, first_per_key, newest, scalar, scoped, weekly_sample,
)

PRODUCTS = ["oltp", "gateway", "warehouse"]  # products with trailing spend on daily usage
SHARE_DECIMALS = {"oltp": 4, "gateway": 4, "warehouse": 2}
ACTIVATED_PRODUCTS = ["oltp", "gateway"]
PIPELINE_PRODUCTS = ["warehouse", "oltp", "gateway", "ml", "apps"]
WEEKLY_KEYS = ["path", "region_2", "account_group", "fiscal_year", "quarter", "usage_date", "latest"]
# cleaned-usage columns the weekly tables read, besides their measures
WEEKLY_COLUMNS = ["path", "region_2", "account_group", "fiscal_year", "quarter_label", "t7d",
                  "business_unit", "region_1"]


def share_columns() -> list[str]:
    return ["t28d"] + [f"{p}_{w}" for p in PRODUCTS for w in ("t7d", "t28d")]


def activation_columns() -> list[str]:
    return [f"{p}_{s}" for p in ACTIVATED_PRODUCTS for s in ("t28d_sum", "t28d_sum_prev")]


def _weekly_rows(clean_usage: DataFrame, scope: Scope, min_fy: int) -> DataFrame:
    """Consuming rows (T7D > 0) of the scope since ``min_fy``, sampled weekly."""
    rows = scoped(clean_usage.where((F.col("t7d") > 0) & (F.col("fiscal_year") >= min_fy)), scope)
    rows = weekly_sample(rows, "usage_date", newest(clean_usage, "usage_date"))
    return rows.withColumn("quarter", fc.compact_label(F.col("quarter_label")))


def _rsum(c: str) -> Column:
    return F.round(F.sum(c), 2)


def product_penetration(clean_usage: DataFrame, scope: Scope, min_fy: int) -> DataFrame:
    """Weekly product share of trailing 7- and 28-day spend per group and path."""
    measures = ["t7d", "t28d"] + [f"{p}_{w}" for p in PRODUCTS for w in ("t7d", "t28d")]
    g = _weekly_rows(clean_usage, scope, min_fy).groupBy(*WEEKLY_KEYS).agg(
        *[_rsum(m).alias(m) for m in measures])
    shares = {}
    for p in PRODUCTS:
        for w in ("t7d", "t28d"):
            ratio = exact_ratio(F.col(f"{p}_{w}") * 100, F.col(w))
            shares[f"{p}_share_{w}"] = F.round(ratio, SHARE_DECIMALS[p]).cast("double")
    return g.withColumns(shares)


def product_activation(clean_usage: DataFrame, scope: Scope, min_fy: int,
                       threshold: int = 5000) -> DataFrame:
    """A product is activated when its current and previous 28-day spend both
    exceed the threshold (SQL three-valued logic for missing sums)."""
    cols = [f"{p}_{s}" for p in ACTIVATED_PRODUCTS for s in ("t28d_sum", "t28d_sum_prev")]
    g = _weekly_rows(clean_usage, scope, min_fy).groupBy(*WEEKLY_KEYS).agg(
        *[_rsum(c).alias(c) for c in cols])
    return g.withColumns({
        f"{p}_activated": (F.col(f"{p}_t28d_sum") > threshold) & (F.col(f"{p}_t28d_sum_prev") > threshold)
        for p in ACTIVATED_PRODUCTS
    })


def product_open_value(clean_usage: DataFrame, use_cases: DataFrame, scope: Scope, min_fy: int,
                       pipeline_min_fy: int, current_fy: int) -> DataFrame:
    """Open use-case value and count per consuming account, go-live quarter and
    product; consuming accounts with no pipeline keep one row of NULLs."""
    consuming = (scoped(clean_usage.where((F.col("fiscal_year") >= min_fy) & (F.col("t7d") > 0)), scope)
                 .select("account_id", "account_group", "path", "region_2").distinct())
    year, quarter = fc.parse_quarter_label(F.col("live_quarter_label"))
    ucs = (use_cases.where((F.col("stage_number") <= 5) & F.col("live_quarter_label").isNotNull())
           .withColumns({"_fy": year, "_q": quarter})
           .where(F.col("_fy") >= pipeline_min_fy)
           .withColumn("_products", F.transform(F.split("products", ","), lambda t: F.trim(t))))
    amount = F.coalesce("quarterly_amount", F.lit(0).cast("decimal(18,2)"))
    aggs = []
    for p in PIPELINE_PRODUCTS:
        has = F.array_contains("_products", p)
        aggs += [F.sum(F.when(has, amount).otherwise(F.lit(0))).alias(f"{p}_value"),
                 F.count(F.when(has, F.lit(1))).alias(f"{p}_count")]
    pipe = ucs.groupBy("account_id", "live_quarter_label", "_fy", "_q").agg(*aggs)
    pipe = pipe.withColumns({"quarter": fc.year_label(F.col("_fy"), F.col("_q")),
                             "is_current_year": F.col("_fy") == current_fy})
    return consuming.join(pipe, "account_id", "left")


def quarter_end_rate(clean_usage: DataFrame, scope: Scope, min_fy: int) -> DataFrame:
    """Average T28D on the last day seen per account group and fiscal quarter.

    The per-day averages are computed first; the top-1 per (group, quarter) is
    then a group limit that runs on each partition before the shuffle."""
    rows = scoped(clean_usage.where(F.col("fiscal_year") >= min_fy), scope) \
        .withColumn("quarter", fc.compact_label(F.col("quarter_label")))
    per_day = rows.groupBy("path", "region_2", "fiscal_year", "account_group", "quarter", "usage_date") \
        .agg(F.round(F.avg("t28d"), 2).alias("rate"))
    return first_per_key(per_day, ["account_group", "quarter"],
                         [F.col("usage_date").desc(), F.col("path").asc_nulls_first(),
                          F.col("region_2").asc_nulls_first()])


def fiscal_ytd_delta(clean_usage: DataFrame, fy_start_month: int = 2) -> DataFrame:
    """Per account group: T28D on the newest day against the first data day of
    the fiscal year holding it (0 when the group has no row that day)."""
    latest = newest(clean_usage, "usage_date")
    start = fc.fiscal_year_start(latest, fy_start_month)
    baseline = scalar(clean_usage.where(F.col("usage_date") >= start).agg(F.min("usage_date")))
    rows = clean_usage.withColumns({"latest_date": latest, "baseline_date": baseline})
    d = F.col("usage_date")
    on_latest, on_base = d == F.col("latest_date"), d == F.col("baseline_date")
    g = (rows.where(on_latest | on_base)
         .groupBy("account_group", "latest_date", "baseline_date")
         .agg(F.sum(F.when(on_latest, F.col("t28d"))).alias("latest_t28d"),
              F.coalesce(F.sum(F.when(on_base, F.col("t28d"))), F.lit(0)).alias("baseline_t28d"),
              F.count(F.when(on_latest, F.lit(1))).alias("_n")))
    return g.where(F.col("_n") > 0).withColumn("delta", F.col("latest_t28d") - F.col("baseline_t28d"))


def _alias_keys(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.lower(F.trim("source_name")).alias("_key"), "account_group").distinct()


def _feature_rows(features: DataFrame, aliases: DataFrame, since: date) -> DataFrame:
    """Distinct feature rows with a source name, mapped to every alias group."""
    f = features.where(F.col("source_name").isNotNull() & (F.col("usage_date") >= since)).distinct()
    return f.withColumn("_key", F.lower(F.trim("source_name"))).join(_alias_keys(aliases), "_key")


def _fy_first_date(features: DataFrame, fy_start_month: int) -> tuple[Column, Column]:
    """Newest feature date and the first feature date of its fiscal year, as scalars."""
    latest = newest(features, "usage_date")
    start = fc.fiscal_year_start(latest, fy_start_month)
    first = scalar(features.where(F.col("usage_date") >= start).agg(F.min("usage_date")))
    return latest, first


def _calendar_columns(fy_start_month: int) -> dict[str, Column]:
    d = F.col("usage_date")
    return {"fiscal_year": fc.fiscal_year(d, fy_start_month),
            "quarter": fc.quarter_label_of(d, fy_start_month)}


def feature_adoption(features: DataFrame, aliases: DataFrame, clean_usage: DataFrame, scope: Scope,
                     since: date, fy_start_month: int = 2) -> DataFrame:
    """Weekly users and spend of both features per account group and path."""
    rows = _feature_rows(features, aliases, since)

    def both(a: str, b: str | None) -> Column:
        left = F.coalesce(F.col(a), F.lit(0))
        return left + F.coalesce(F.col(b), F.lit(0)) if b else left

    per_day = rows.groupBy("usage_date", "account_group").agg(
        F.sum(both("assistant_users_t7d", "agent_users_t7d")).alias("users_t7d"),
        F.sum(both("assistant_users_t28d", "agent_users_t28d")).alias("users_t28d"),
        F.round(F.sum(both("assistant_t1d", "agent_t1d")), 2).alias("spend_t1d"),
        F.round(exact_ratio(F.sum(both("assistant_t7d", "agent_t7d")), F.lit(7)), 2).alias("spend_t7d"),
        F.round(exact_ratio(F.sum(both("assistant_t7d_lag28", None)), F.lit(7)), 2).alias("spend_t7d_prev"),
        F.round(exact_ratio(F.sum(both("assistant_t28d", "agent_t28d")), F.lit(28)), 2).alias("spend_t28d"),
        F.round(exact_ratio(F.sum(both("assistant_t28d_lag28", "agent_t28d_lag28")), F.lit(28)), 2).alias("spend_t28d_prev"))
    latest, first = _fy_first_date(features, fy_start_month)
    per_day = per_day.withColumns({"_newest": latest, "_fy_first": first})
    fy_users = (per_day.where(F.col("usage_date") == F.col("_fy_first"))
                .select("account_group", F.col("users_t28d").alias("fy_users")))
    out = weekly_sample(per_day, "usage_date", F.col("_newest"))
    out = out.join(fy_users, "account_group", "left").withColumn(
        "fy_users", F.coalesce("fy_users", F.lit(0).cast("bigint")))
    out = out.withColumn("users_ytd", F.col("users_t28d") - F.col("fy_users"))
    dims = (scoped(clean_usage.where(F.col("usage_date") >= since), scope)
            .select("account_group", "path", "region_2").distinct())
    return out.join(dims, "account_group").withColumns(_calendar_columns(fy_start_month))


def viewer_adoption(features: DataFrame, aliases: DataFrame, clean_usage: DataFrame, scope: Scope,
                    viewer: str, region_2: str, min_fy: int, fy_start_month: int = 2) -> DataFrame:
    """Ad hoc weekly adoption of one feature for the account groups under one
    viewer: users over the viewer's groups, spend over those also in the region,
    a seven-row lag of spend and fiscal-year user growth."""
    from tidemark.functions.paths import path_tokens
    d = F.col("usage_date")
    c = clean_usage.where(F.col("fiscal_year") >= min_fy)
    mine = c.where(F.array_contains(path_tokens(F.col("path")), viewer.strip().lower()))
    g1 = mine.select("account_group").distinct()
    g2 = scoped(mine, scope).where(F.col("region_2") == region_2).select("account_group").distinct()
    rows = _feature_rows(features, aliases, date(1900, 1, 1)).where(
        fc.fiscal_year(d, fy_start_month) >= min_fy)
    users = rows.join(g1, "account_group", "left_semi").groupBy("usage_date", "account_group").agg(
        F.sum("assistant_users_t7d").alias("users_t7d"), F.sum("assistant_users_t28d").alias("users_t28d"))
    spend = rows.join(g2, "account_group", "left_semi").groupBy("usage_date", "account_group").agg(
        F.sum("assistant_t1d").alias("spend_t1d"), F.sum("assistant_t7d").alias("spend_t7d"),
        F.sum("assistant_t28d").alias("spend_t28d"), F.sum("assistant_t28d_lag28").alias("spend_t28d_prev"))
    w = Window.partitionBy("account_group").orderBy("usage_date")
    spend = spend.withColumn("spend_t7d_prev", F.lag("spend_t7d", 7).over(w))
    _, first = _fy_first_date(features, fy_start_month)
    users = users.withColumns({"_newest": newest(users, "usage_date"), "_fy_first": first})
    fy_users = users.where(d == F.col("_fy_first")).select("account_group", F.col("users_t28d").alias("fy_users"))
    out = weekly_sample(users, "usage_date", F.col("_newest"))
    out = out.join(fy_users, "account_group", "left").withColumn(
        "users_ytd", F.col("users_t28d") - F.col("fy_users"))
    out = out.join(spend, ["usage_date", "account_group"], "left").withColumns(_calendar_columns(fy_start_month))
    return out.orderBy("usage_date", "account_group")


def migration_outlook(use_cases: DataFrame, scope: Scope, min_fy: int, fy_start_month: int = 2) -> DataFrame:
    """Total and migration-only quarterly use-case value by go-live quarter."""
    rows = scoped(use_cases, scope).where(
        (F.col("stage_number") <= 6) & (F.col("is_incremental") == F.lit(True))
        & (fc.fiscal_year(F.col("live_date"), fy_start_month) >= min_fy))
    qa = F.col("quarterly_amount")
    return rows.groupBy(
        "path", "region_2", "account_group",
        fc.fiscal_year(F.col("live_date"), fy_start_month).alias("live_fiscal_year"),
        F.col("live_quarter_label").alias("live_quarter"),
    ).agg(F.round(F.sum(qa), 2).alias("total"),
          F.round(F.sum(F.when(F.col("is_migration") == F.lit(True), qa).otherwise(F.lit(0))), 2).alias("migration"),
          F.count(F.lit(1)).alias("use_cases"))


def _velocity(rows: DataFrame, keys: list, days: str, limit: int, names: tuple[str, str, str, str]) -> DataFrame:
    d = F.col(days)
    skipped, within, total, count = names
    return rows.groupBy(*keys).agg(
        conditional_count(d == 0, empty_as_null=True).alias(skipped),
        conditional_count((d > 0) & (d <= limit), empty_as_null=True).alias(within),
        F.sum(F.when(d > 0, d)).alias(total),
        conditional_count(d > 0, empty_as_null=True).alias(count))


def evaluation_velocity(use_cases: DataFrame, scope: Scope, min_fy: int, limit: int = 60,
                        fy_start_month: int = 2) -> DataFrame:
    """Per architect and confirming month: evaluations skipped, done within the
    limit, total evaluation days and count (NULL when none qualify)."""
    cd = F.col("confirming_date")
    rows = scoped(use_cases, scope).where(
        (F.col("stage_number") > 3) & F.col("delivery_architect").isNotNull()
        & (fc.fiscal_year(cd, fy_start_month) >= min_fy))
    keys = ["path", "region_2", "delivery_architect",
            F.date_format(cd, "yyyy-MM").alias("confirming_month"),
            fc.fiscal_year(cd, fy_start_month).alias("confirming_fiscal_year"),
            fc.quarter_label_of(cd, fy_start_month).alias("confirming_quarter")]
    return _velocity(rows, keys, "days_in_evaluating", limit, ("skipped", "within_60", "eval_days", "evaluated"))


def go_live_velocity(use_cases: DataFrame, scope: Scope, min_fy: int, limit: int = 60,
                     fy_start_month: int = 2) -> DataFrame:
    """Per architect and go-live quarter: live use cases that skipped the live
    stage, settled within the limit, total live days and count."""
    ld = F.col("live_date")
    rows = scoped(use_cases, scope).where(
        (F.col("stage_number") == 6) & F.col("delivery_architect").isNotNull()
        & (fc.fiscal_year(ld, fy_start_month) >= min_fy))
    keys = ["path", "region_2", "delivery_architect",
            fc.fiscal_year(ld, fy_start_month).alias("live_fiscal_year"),
            fc.quarter_label_of(ld, fy_start_month).alias("live_quarter")]
    return _velocity(rows, keys, "days_in_live", limit, ("skipped", "within_60", "live_days", "settled"))
