"""Loading raw daily usage: validation, quarantine and newest-version selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import fiscal as fc
from tidemark.operators.relational import newest_version

USAGE_KEYS = ["account_id", "usage_date"]
# Version order: newest load first; equal loads prefer the larger amount, then T28D.
VERSION_ORDER = ["loaded_at", "amount", "t28d"]


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def rejection_reason(fy_start_month: int = 2) -> Column:
    """First failed check of a raw usage row, NULL for a valid row."""
    checks = [
        (F.col("account_id").isNull(), "missing account_id"),
        (F.col("usage_date").isNull(), "missing usage_date"),
        (F.col("loaded_at").isNull(), "missing loaded_at"),
        (F.col("usage_date") > _utc_date(F.col("loaded_at")), "usage_date after load"),
        (F.col("amount").isNull(), "missing amount"),
        (F.col("amount") < 0, "negative amount"),
        (F.col("t7d").isNull(), "missing t7d"),
        (F.col("t7d") < 0, "negative t7d"),
        (F.col("t28d").isNull(), "missing t28d"),
        (F.col("t28d") < 0, "negative t28d"),
    ]
    reason = F.lit(None).cast("string")
    for test, text in reversed(checks):
        reason = F.when(test, F.lit(text)).otherwise(reason)
    return reason


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def clean_usage(raw: DataFrame) -> DataFrame:
    """Newest version of every account and day (exact copies count once)."""
    return newest_version(raw, USAGE_KEYS, VERSION_ORDER)


def with_partitions(df: DataFrame, fy_start_month: int = 2) -> DataFrame:
    """Partition columns derived from the usage date, so stored values stay as loaded."""
    d = F.col("usage_date")
    return df.withColumns({"usage_fiscal_year": fc.fiscal_year(d, fy_start_month),
                           "usage_fiscal_quarter": fc.fiscal_quarter(d, fy_start_month)})
