"""Keeping a stored monthly-usage table up to date with late and restated days.

The stored table has one partition a month. Rows that arrive late name the accounts
and months they touch. Only these are computed again, from all versions of their
days, and only the partitions of their months are written and switched, in one step.
Since a touched month is rebuilt rather than added to, applying the same rows again
gives the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.growth import monthly_account_usage
from tidemark.sources.ingest import USAGE_KEYS, VERSION_ORDER, clean_usage
from tidemark.sources.store import read_published, replace_partitions

TABLE = "monthly_usage_books"
KEYS = ["account_id", "month_start"]
STORED = ("account_id bigint, month_start date, amount decimal(38,2), days bigint, region_3 string, "
          "fiscal_year int, quarter string, owner_name string")


def _monthly(usage: DataFrame, accounts: DataFrame, fy_start_month: int) -> DataFrame:
    rows = clean_usage(usage.select(*USAGE_KEYS, *VERSION_ORDER, "region_3"))
    found = monthly_account_usage(rows, accounts, fy_start_month)
    return found.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in STORED.split(", ")])


def _same(left: DataFrame, right: DataFrame) -> list:
    return [left[k].eqNullSafe(right[k]) for k in KEYS]


def close_books(usage: DataFrame, accounts: DataFrame, root: str, fy_start_month: int = 2) -> DataFrame:
    """Store monthly usage of the rows known so far, in place of any earlier table."""
    replace_partitions(_monthly(usage, accounts, fy_start_month), root, TABLE, "month_start", anew=True)
    return read_published(usage.sparkSession, root, TABLE, STORED)


def apply_arrivals(usage: DataFrame, arrivals: DataFrame, accounts: DataFrame, root: str, fy_start_month: int = 2) -> DataFrame:
    """Bring the stored table up to date with ``arrivals``; ``usage`` holds all rows, these included."""
    spark = usage.sparkSession
    month = F.trunc("usage_date", "month").alias("month_start")
    touched = arrivals.select("account_id", month).distinct()
    versions = usage.withColumn("month_start", month)
    again = versions.join(touched, _same(versions, touched), "left_semi").drop("month_start")
    stored = read_published(spark, root, TABLE, STORED)
    months = touched.select("month_start").distinct()
    beside = stored.join(months, stored["month_start"].eqNullSafe(months["month_start"]), "left_semi")
    untouched = beside.join(touched, _same(beside, touched), "left_anti")
    replace_partitions(untouched.unionByName(_monthly(again, accounts, fy_start_month)), root, TABLE, "month_start")
    return read_published(spark, root, TABLE, STORED)


def restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts' months whose amount or number of days differs between two states of the table."""
    sides = [df.select(*KEYS, F.lit(k).alias("side"), F.coalesce("amount", F.lit(0)).alias("amount"), "days") for k, df in enumerate((before, after))]

    def of(side: int, column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    both = sides[0].unionByName(sides[1]).groupBy(*KEYS).agg(
        of(0, "amount").alias("amount_before"), of(1, "amount").alias("amount_after"), of(0, "days").alias("days_before"), of(1, "days").alias("days_after"))
    changed = (F.col("amount_before") != F.col("amount_after")) | (F.col("days_before") != F.col("days_after"))
    return both.where(changed).withColumn("change", F.col("amount_after") - F.col("amount_before"))


def late_usage_report(usage: DataFrame, accounts: DataFrame, root: str, cutoff: datetime, fy_start_month: int = 2) -> DataFrame:
    """Close the books at ``cutoff``, apply what was loaded since, and list the closed months that changed."""
    known = F.col("loaded_at") < F.lit(cutoff)
    before = close_books(usage.where(known), accounts, root, fy_start_month)
    late = usage.where(~known)
    after = apply_arrivals(usage, late, accounts, root, fy_start_month)
    if not restated(after, apply_arrivals(usage, late, accounts, root, fy_start_month)).isEmpty():
        raise RuntimeError("applying the same rows again changed the stored monthly usage")
    return restated(before, after).where(F.col("month_start") < F.lit(cutoff.date().replace(day=1)))
