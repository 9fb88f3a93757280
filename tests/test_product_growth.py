"""Growth per product on built rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from tidemark.plans.growth import product_growth


def test_product_growth(spark):
    usage = spark.createDataFrame([
        (1, date(2025, 6, 1), "North", D(10)), (1, date(2025, 7, 1), "North", D(40)), (1, date(2025, 8, 1), "South", None),
        (1, date(2026, 3, 1), "North", D(50)), (2, date(2026, 3, 1), None, D(7)), (3, date(2024, 3, 1), "North", D(99)),
    ], "account_id long, usage_date date, region_3 string, oltp_ytd decimal(18,2)")
    accounts = spark.createDataFrame([(1, "Ann"), (3, "Ann")], "account_id long, owner_name string")
    yearly = spark.createDataFrame([("North", "Ann", D(80), D(200)), ("South", "Ann", D(0), D(5))],
                                   "region_3 string, owner_name string, prev_amount decimal(38,2), cur_amount decimal(38,2)")
    rows = product_growth(yearly, usage, accounts, ["oltp"], 2026, 2027).collect()
    assert {(r.region_3, r.owner_name): (r.incr_total, r.growth_total, r.prev_oltp, r.cur_oltp, r.growth_oltp, r.share_oltp)
            for r in rows} == {
        ("North", "Ann"): (120, 1.5, 40, 50, 0.25, 0.25),
        ("South", "Ann"): (5, None, 0, 0, None, 0.0),
        (None, None): (0, None, 0, 7, None, None)}
