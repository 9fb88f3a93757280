"""Worked cases of the ramp projection and the forecast waterfall."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark.config import Scenario
from tidemark.plans import forecast as fx
from tidemark.plans import projections as pj
from tidemark.plans import reference_data as rd


def _calendar(spark):
    months = rd.fiscal_months(spark, 2026, 24)
    newest = F.lit(date(2026, 9, 13))
    return months, newest, rd.fiscal_quarters(months, newest, date(2026, 9, 15))


def test_ramp_worked_case(spark):
    months, newest, quarters = _calendar(spark)
    cases = spark.createDataFrame(
        [(1, 10, "Green", date(2026, 6, 10), date(2026, 11, 20), D("10000")),
         (2, 10, None, date(2026, 3, 31), date(2026, 4, 1), D("1000")),      # overshoot, not capped
         (3, 10, "Red", None, date(2026, 4, 1), None),                      # missing date and amount
         (4, 10, "Red", date(2026, 5, 5), date(2026, 5, 20), D("500"))],    # same month: N > 0
        "use_case_id long, account_id long, health string, onboarding_date date, live_date date, "
        "monthly_amount decimal(18,2)")
    ramp = pj.ramp_projection(cases, 2026, 24, newest)
    r1 = {r.month_start.month: r.ramp for r in ramp.where("use_case_id = 1 and month_start >= '2026-06-01'"
                                                          " and month_start < '2027-02-01'").collect()}
    assert [int(r1[m]) for m in (6, 7, 8, 9, 10, 11, 12, 1)] == [920, 2822, 4724, 6564, 8466, 10000, 10000, 10000]
    base = ramp.where("use_case_id = 1").select("baseline").distinct().collect()
    assert [int(b.baseline) for b in base] == [5521]
    march = ramp.where("use_case_id = 2 and month_start = '2026-03-01'").collect()[0]
    assert int(march.ramp) == 16000
    missing = ramp.where("use_case_id = 3").select("ramp").distinct().collect()
    assert {r.ramp for r in missing} <= {None, D("0.00")}

    qramp = pj.quarterly_ramp(ramp)
    inc = pj.case_increments(ramp, qramp, quarters)
    pairs = spark.createDataFrame([(100, 1)], "owner_id long, use_case_id long")
    acct = pj.account_projection(inc.where("use_case_id = 1"), pairs)
    got = {(r.fiscal_year, r.quarter): int(r.increment) for r in acct.collect() if r.increment}
    assert got == {(2027, 3): 3988, (2027, 4): 4602}
    monthly = {r.month_start.month: int(r.increment)
               for r in inc.where("use_case_id = 1 and month_start >= '2026-06-01'").collect()}
    assert [monthly[m] for m in (6, 7, 8, 9, 10, 11, 12, 1)] == [0, 0, 0, 1043, 2945, 1534, 1534, 1534]


def test_waterfall_worked_case(spark):
    """Current quarter: actuals 400,000, T7D 10,000, call 900,000, target
    1,000,000, previous quarter 800,000, pipeline 10,000 Green and 5,000 Yellow."""
    row = dict(view="Org Forecast", owner_id=1, account_id=None, fiscal_year=2027, quarter=3,
               actuals=D("400000"), target=D("1000000"), settled_call=D("900000"),
               settled_directs=D("900000"), model_forecast=D("0"), weighted_projection=D("0"),
               left_t7d=D("480000"), left_t28d=D("0"), actuals_or_call=D("900000"),
               green=D("10000"), yellow=D("5000"), red=D("0"), unknown=D("0"),
               is_closed=False, is_current=True)
    prev = dict(row, quarter=2, actuals_or_call=D("800000"), is_current=False, is_closed=True)
    schema = ("view string, owner_id long, account_id long, fiscal_year int, quarter int, "
              "actuals decimal(38,2), target decimal(18,2), settled_call decimal(38,2), "
              "settled_directs decimal(38,2), model_forecast decimal(38,2), "
              "weighted_projection decimal(38,2), left_t7d decimal(38,2), left_t28d decimal(38,2), "
              "actuals_or_call decimal(38,2), green decimal(38,2), yellow decimal(38,2), "
              "red decimal(38,2), unknown decimal(38,2), is_closed boolean, is_current boolean")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (prev, row)], schema)
    out = fx.label_columns(fx.variance_columns(fx.scenario_projection(df, Scenario())))
    cur = out.where("quarter = 3").collect()[0]
    assert cur.flat_t7d == D("880000.00")
    assert cur.best == D("916000.0000")
    assert cur.worst == D("889000.0000")
    assert cur.label_call == "90% | 12.5% | -$100,000"
    first = out.where("quarter = 2").collect()[0]
    assert first.label_call is None      # no previous quarter: prev is 0, so the ratio is undefined


def test_quarter_state_edges(spark):
    months = rd.fiscal_months(spark, 2026, 24)
    newest = F.lit(date(2026, 10, 31))
    q = {(r.fiscal_year, r.quarter): r for r in
         rd.fiscal_quarters(months, newest, date(2026, 10, 31)).collect()}
    last_day = q[(2027, 3)]
    assert last_day.is_current and not last_day.is_closed and last_day.days_left == 0
    assert q[(2027, 4)].days_left == q[(2027, 4)].length_days
    assert q[(2027, 2)].last_closed_q == 2 and q[(2027, 4)].current_quarter_number == 0
