"""Period-over-period consumption comparisons from cleaned daily usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import fiscal as fc


def monthly_account_usage(clean_usage: DataFrame, accounts: DataFrame, fy_start_month: int = 2) -> DataFrame:
    """Monthly consumption per account. Each (account, day) is unique in the
    cleaned usage, so the region of the month's latest day is well defined."""
    rows = clean_usage.withColumn("month_start", F.trunc("usage_date", "month"))
    g = rows.groupBy("account_id", "month_start").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("days"),
        F.max_by("region_3", "usage_date").alias("region_3"))
    m = F.col("month_start")
    g = g.withColumns({"fiscal_year": fc.fiscal_year(m, fy_start_month),
                       "quarter": fc.quarter_label_of(m, fy_start_month)})
    return g.join(accounts.select("account_id", "owner_name"), "account_id", "left")


def _growth(increment: Column, prev: Column) -> Column:
    """``increment`` as a part of ``prev``; NULL when that is zero."""
    return F.when(prev != 0, increment.cast("double") / prev.cast("double"))


def _period_sums(rows: DataFrame, keys: list, in_prev: Column, in_cur: Column) -> DataFrame:
    zero = F.lit(0).cast("decimal(38,2)")
    g = rows.where(in_prev | in_cur).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(in_prev, F.col("amount"))), zero).alias("prev_amount"),
        F.coalesce(F.sum(F.when(in_cur, F.col("amount"))), zero).alias("cur_amount"),
        F.max_by(F.struct("region_3", "owner_name"), "month_start").alias("_latest"))
    g = g.withColumn("increment", F.col("cur_amount") - F.col("prev_amount"))
    return g.withColumn("growth", _growth(F.col("increment"), F.col("prev_amount")))


def yoy_growth(monthly: DataFrame, prev_fy: int, cur_fy: int) -> DataFrame:
    """Previous and current fiscal-year consumption per region and account owner."""
    fy = F.col("fiscal_year")
    return _period_sums(monthly, ["region_3", "owner_name"], fy == prev_fy, fy == cur_fy).drop("_latest")


def previous_quarter(label: str) -> str:
    """'FY27-Q2' -> 'FY27-Q1'; after Q1 comes the prior year's Q4."""
    yy, q = int(label[2:4]), int(label[-1])
    yy, q = (yy - 1, 4) if q == 1 else (yy, q - 1)
    return f"FY{yy % 100:02d}-Q{q}"


def qoq_growth(monthly: DataFrame, quarter: str) -> DataFrame:
    """One fiscal quarter against the one before it, per account; region and
    owner come from the account's latest month in the two quarters."""
    q = F.col("quarter")
    g = _period_sums(monthly, ["account_id"], q == previous_quarter(quarter), q == quarter)
    return g.withColumns({"region_3": F.col("_latest.region_3"),
                          "owner_name": F.col("_latest.owner_name")}).drop("_latest")


def half_year_growth(monthly: DataFrame, fiscal_year: int) -> DataFrame:
    """First-half increment per account: second quarter against the previous
    year's fourth quarter, with the growth of the first and second quarter."""
    q = F.col("quarter")
    labels = {"prev_q4": f"FY{(fiscal_year - 1) % 100:02d}-Q4",
              "q1": f"FY{fiscal_year % 100:02d}-Q1", "q2": f"FY{fiscal_year % 100:02d}-Q2"}
    zero = F.lit(0).cast("decimal(38,2)")
    rows = monthly.where(q.isin(list(labels.values())))
    g = rows.groupBy("account_id").agg(
        *[F.coalesce(F.sum(F.when(q == lbl, F.col("amount"))), zero).alias(f"{name}_amount")
          for name, lbl in labels.items()],
        F.max_by(F.struct("region_3", "owner_name"), "month_start").alias("_latest"))
    p4, q1, q2 = F.col("prev_q4_amount"), F.col("q1_amount"), F.col("q2_amount")
    return g.withColumns({
        "region_3": F.col("_latest.region_3"), "owner_name": F.col("_latest.owner_name"),
        "half_year_increment": (q2 - q1) + (q1 - p4),
        "q1_growth": _growth(q1 - p4, p4),
        "q2_growth": _growth(q2 - q1, q1),
    }).drop("_latest")


def product_growth(yearly: DataFrame, clean_usage: DataFrame, accounts: DataFrame, products: list[str],
                   prev_fy: int, cur_fy: int, fy_start_month: int = 2) -> DataFrame:
    """Growth of the total (``yearly``, from ``yoy_growth``) and of each product, per region and account owner.

    An account's amount of a product in a fiscal year is its latest year-to-date
    amount that isn't NULL, counted for the region of that day.
    """
    usage = clean_usage.withColumn("fy", fc.fiscal_year(F.col("usage_date"), fy_start_month))
    latest = usage.where(F.col("fy").isin(prev_fy, cur_fy)).groupBy("account_id", "fy").agg(*[
        F.max_by(F.struct(F.col(f"{p}_ytd").cast("decimal(38,2)").alias("amount"), "region_3"),
                 F.when(F.col(f"{p}_ytd").isNotNull(), F.col("usage_date"))).alias(p) for p in products])
    by_product = latest.select("account_id", "fy", F.inline(F.array(*[
        F.struct(F.lit(p).alias("part"), F.col(f"{p}.amount").alias("amount"), F.col(f"{p}.region_3").alias("region_3"))
        for p in products]))).where(F.col("amount").isNotNull())
    by_product = by_product.join(accounts.select("account_id", "owner_name"), "account_id", "left")
    total = yearly.select("region_3", "owner_name", F.lit("total").alias("part"), F.inline(F.array(
        F.struct(F.lit(prev_fy).alias("fy"), F.col("prev_amount").alias("amount")),
        F.struct(F.lit(cur_fy).alias("fy"), F.col("cur_amount").alias("amount")))))
    zero = F.lit(0).cast("decimal(38,2)")
    parts = ("total", *products)
    sums = total.unionByName(by_product.drop("account_id")).groupBy("region_3", "owner_name").agg(*[
        F.coalesce(F.sum(F.when((F.col("part") == p) & (F.col("fy") == fy), F.col("amount"))), zero).alias(f"{side}_{p}")
        for p in parts for side, fy in (("prev", prev_fy), ("cur", cur_fy))])
    sums = sums.withColumns({f"incr_{p}": F.col(f"cur_{p}") - F.col(f"prev_{p}") for p in parts})
    return sums.withColumns(
        {f"growth_{p}": _growth(F.col(f"incr_{p}"), F.col(f"prev_{p}")) for p in parts}
        | {f"share_{p}": _growth(F.col(f"cur_{p}"), F.col("cur_total")) for p in products})
