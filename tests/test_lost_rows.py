"""Rows that joins on missing groups, quiet accounts or rounding could lose."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.plans.forecast import _label
from tidemark.plans.model import fit_trend


def test_account_between_two_large_days_keeps_a_forecast(spark):
    last = date(2026, 9, 2)
    rows = [(1, last - timedelta(days=k), 100.0) for k in (95, 195, 295, 395)]
    usage = spark.createDataFrame(rows, "account_id long, usage_date date, amount double")
    assert fit_trend(usage, F.lit(last)).first().intercept > 0


def test_shares_are_rounded_once(spark):
    values = [Decimal("124499999.99"), Decimal("124500000.00"), Decimal("124500000.01")]
    rows = spark.createDataFrame([(v, Decimal("1000000000")) for v in values], "value decimal(18,2), target decimal(18,2)")
    labels = rows.withColumn("prev", F.col("target")).select(_label(F.col("value"), F.col("value"), F.col("value")).alias("label")).collect()
    assert [r.label.split(" | ")[0] for r in labels] == ["12.4%", "12.4%", "12.5%"]
