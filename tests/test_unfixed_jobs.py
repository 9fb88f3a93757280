"""Jobs without reference SQL, checked by brute force in Python or by laws."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from tidemark import jobs


def _pct(v: Decimal) -> str:
    s = format((v * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN), "f")
    s = s.rstrip("0").rstrip(".") if "." in s else s
    return s + "%"


def _money(v: Decimal) -> str:
    q = abs(v).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
    whole, frac = divmod(q, 1)
    text = f"{int(whole):,}" + (f".{str(frac)[2:3]}" if frac else "")
    return ("-$" if v < 0 else "$") + text


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    return Decimal(a) / Decimal(b)


def test_forecast_labels_brute_force(spark, sf001):
    scen = {(r.view, r.owner_id, r.account_id, r.fiscal_year, r.quarter): r
            for r in jobs.scenario_projection(spark, sf001).collect()}
    base = {(r.view, r.owner_id, r.account_id, r.fiscal_year, r.quarter): r
            for r in jobs.forecast_base(spark, sf001).collect()}
    labels = jobs.forecast_labels(spark, sf001).collect()
    assert len(labels) == len(base)
    measures = {"call": "settled_call", "directs": "settled_directs", "best": "best", "worst": "worst",
                "flat_t7d": "flat_t7d", "flat_t28d": "flat_t28d", "weighted": "weighted_projection",
                "model": "model_forecast"}
    checked = 0
    for row in labels:
        key = (row.view, row.owner_id, row.account_id, row.fiscal_year, row.quarter)
        b, s = base[key], scen[key]
        values = {**b.asDict(), **s.asDict()}
        for name, col in measures.items():
            x, target, prev = values[col], values["target"], values["prev"]
            gap = None if x is None or target is None else x - target
            delta = None if x is None or prev is None else x - prev
            first = _div(gap if name == "best" else x, target)
            second = _div(delta, prev)
            want = None if first is None or second is None or gap is None else \
                f"{_pct(first)} | {_pct(second)} | {_money(gap)}"
            assert getattr(row, f"label_{name}") == want, (key, name)
            checked += want is not None
    assert checked > 0


def test_group_forecast_sums_to_owner_actuals(spark, sf001):
    groups = jobs.group_forecast(spark, sf001)
    per_owner = groups.groupBy("owner_id", "fiscal_year", "quarter").agg(F.sum("actuals").alias("a"))
    owners = {(r.owner_id, r.fiscal_year, r.quarter): r.actuals
              for r in jobs.owner_run_rate(spark, sf001).collect()}
    got = {(r.owner_id, r.fiscal_year, r.quarter): r.a for r in per_owner.collect()}
    assert got and got == owners


def test_total_row_overrides_with_owner_target(spark, sf001):
    rows = jobs.total_with_override(spark, sf001).where(F.col("account_group") == "All").collect()
    targets = {(r.owner_id, r.fiscal_year, r.quarter): r.target
               for r in jobs.owner_targets_latest(spark, sf001).collect()}
    groups = jobs.group_forecast(spark, sf001).groupBy("owner_id", "fiscal_year", "quarter") \
        .agg(F.sum("target").alias("t")).collect()
    summed = {(r.owner_id, r.fiscal_year, r.quarter): r.t for r in groups}
    assert rows
    for r in rows:
        key = (r.owner_id, r.fiscal_year, r.quarter)
        assert r.target == (targets[key] if key in targets else summed[key])


def test_half_year_growth_brute_force(spark, sf001):
    monthly = jobs.monthly_account_usage(spark, sf001).collect()
    sums = defaultdict(lambda: defaultdict(Decimal))
    for r in monthly:
        sums[r.account_id][r.quarter] += r.amount
    got = {r.account_id: r for r in jobs.half_year_growth(spark, sf001).collect()}
    want_ids = {a for a, q in sums.items() if {"FY26-Q4", "FY27-Q1", "FY27-Q2"} & set(q)}
    assert set(got) == want_ids
    for a in want_ids:
        p4, q1, q2 = (sums[a].get(k, Decimal(0)) for k in ("FY26-Q4", "FY27-Q1", "FY27-Q2"))
        r = got[a]
        assert r.half_year_increment == q2 - p4
        assert r.q1_growth == (None if p4 == 0 else float(q1 - p4) / float(p4))


def test_use_case_report_one_row_per_use_case(spark, sf001):
    report = jobs.use_case_report(spark, sf001)
    ids = [r.use_case_id for r in report.select("use_case_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.use_case_id for r in jobs.open_use_cases(spark, sf001).collect()}
    q = jobs.use_case_quarter_pivot(spark, sf001)
    qcols = [c for c in q.columns if c.startswith("q_")]
    total = report.select(sum(F.col(c) for c in qcols).alias("t")).agg(F.sum("t")).collect()[0][0]
    assert total == q.select(sum(F.col(c) for c in qcols).alias("t")).agg(F.sum("t")).collect()[0][0]
