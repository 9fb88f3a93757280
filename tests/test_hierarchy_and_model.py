"""Org-path rebuild against a brute-force walk; the consumption model against
an exact trend and held-out actuals."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import hierarchy as hi
from tidemark.plans import model as md
from tidemark.sources.ingest import clean_usage
from tidemark.sources.tables import read_table
from tests.conftest import sf_dir


def _walk(rows, oid):
    by_id = {r[0]: r for r in rows}
    chain, seen, cur = [], set(), by_id[oid]
    while True:
        chain.append(cur[2])
        seen.add(cur[0])
        nxt = cur[1]
        if nxt is None or nxt not in by_id or nxt in seen:
            return chain
        cur = by_id[nxt]


def test_org_paths_match_brute_force(spark):
    # made-up people: a chain, a cycle, a dangling manager id and a self-loop
    rows = [(1, None, "top@x", "top@x"), (2, 1, "lead@x", "lead@x,top@x"), (3, 2, "ae@x", "ae@x, lead@x ,top@x"),
            (4, 5, "c1@x", "c1@x,c2@x"), (5, 4, "c2@x", None), (6, 99, "orphan@x", "orphan@x,gone@x"),
            (7, 7, "self@x", "self@x")]
    owners = spark.createDataFrame(rows, "owner_id long, manager_id long, email string, path string")
    got = {r.owner_id: r for r in hi.org_path_check(owners).collect()}
    for oid, _, _, path in rows:
        chain = _walk(rows, oid)
        assert got[oid].built_path == ",".join(chain)
        assert got[oid].depth == len(chain) - 1 and got[oid].top_email == chain[-1]
        want = None if path is None else [t.strip() for t in path.split(",")] == chain
        assert got[oid].path_matches == want


def test_trend_fit_recovers_a_line(spark):
    u = date(2026, 9, 13)
    rows = [(1, u - timedelta(days=k), D(str(100 - 2 * k))) for k in range(40)]
    rows += [(2, u, D("5")), (3, u + timedelta(days=1), D("9"))]   # a single day; a day after the newest one
    usage = spark.createDataFrame(rows, "account_id long, usage_date date, amount decimal(18,2)")
    fit = {r.account_id: r for r in md.fit_trend(usage, F.lit(u), steadiness=0).collect()}
    assert abs(fit[1].slope - 2.0) < 1e-6 and abs(fit[1].intercept - 100.0) < 1e-6
    assert (fit[2].slope, round(fit[2].intercept, 9)) == (0.0, 5.0) and set(fit) == {1, 2}
    steady = {r.account_id: r for r in md.fit_trend(usage, F.lit(u)).collect()}
    assert 0 < steady[1].slope < 1 and steady[1].intercept < 100


def test_weight_sums_match_a_loop(spark):
    ratio = 0.5 ** (1 / 60)
    found = spark.range(1, 700, 99).select("id", *md.weight_sums(F.col("id"), ratio)).collect()
    for n, *sums in map(tuple, found):
        want = [sum(k ** power * ratio ** k for k in range(n)) for power in range(3)]
        assert all(abs(a - b) <= 1e-6 * (1 + b) for a, b in zip(sums, want, strict=True)), n


def test_model_beats_recent_average_on_a_held_out_quarter(spark):
    """Train with the data up to a quarter's start, forecast the quarter, and compare
    with what the accounts consumed and with their average of the 90 days before."""
    usage = clean_usage(read_table(spark, sf_dir("sf0.1"), "daily_usage"))
    cutoff = date(2026, 4, 30)
    train = usage.where(F.col("usage_date") <= cutoff)
    pred = md.forecast_quarters(train, md.fit_trend(train, F.lit(cutoff)), F.lit(cutoff)).where("fiscal_year = 2027 and quarter = 2")
    recent = train.where(F.datediff(F.lit(cutoff), "usage_date") < 90).groupBy("account_id").agg((F.sum("amount").cast("double") * 92 / 90).alias("recent"))
    actual = usage.where((F.col("usage_date") > cutoff) & (F.col("usage_date") <= date(2026, 7, 31))) \
        .groupBy("account_id").agg(F.sum("amount").cast("double").alias("actual"))
    rows = pred.join(actual, "account_id", "left").join(recent, "account_id", "left").fillna(0.0, subset=["actual", "recent"]).collect()
    total = sum(r.actual for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows) / total
    assert error < 0.15 and error < sum(abs(r.recent - r.actual) for r in rows) / total


def test_trained_forecast_in_the_waterfall(spark, sf001):
    base, found = jobs.forecast_base(spark, sf001), jobs.trained_forecast_waterfall(spark, sf001)
    rows, predicted = found.collect(), jobs.usage_forecast_model(spark, sf001)
    assert len(rows) == base.count()
    by_account = {(r.account_id, r.fiscal_year, r.quarter): round(r.forecast, 2) for r in predicted.collect()}
    state = {(r.fiscal_year, r.quarter): (r.is_closed, r.is_current) for r in jobs.fiscal_quarters(spark, sf001).collect()}
    trained = 0
    for r in rows:
        assert (r.is_closed, r.is_current) == state[r.fiscal_year, r.quarter]
        if (want := by_account.get((r.account_id, r.fiscal_year, r.quarter))) is not None:
            assert abs(float(r.model_forecast) - want) < 0.011
            trained += 1
        elif (r.fiscal_year, r.quarter) not in {(y, q) for _, y, q in by_account}:
            assert r.model_forecast == r.supplied_forecast and r.model_shift == 0
    assert trained > 0
    flags = {(r.view, r.owner_id, r.account_id, r.fiscal_year, r.quarter): (r.is_closed, r.is_current) for r in base.collect()}
    scenario = {(r.view, r.owner_id, r.account_id, r.fiscal_year, r.quarter): (r.base, r.flat_t7d, r.best, r.worst) for r in jobs.scenario_projection(spark, sf001).collect()}
    for r in rows:
        key = r.view, r.owner_id, r.account_id, r.fiscal_year, r.quarter
        if flags[key] == (r.is_closed, r.is_current):
            assert scenario[key] == (r.base, r.flat_t7d, r.best, r.worst)


def test_floored_line_sum_matches_loop(spark):
    cases = [(5.0, -1.0, 1, 10), (-3.0, 0.5, 1, 20), (2.0, 0.0, 3, 7), (-1.0, 0.0, 1, 5),
             (0.0, 1.0, 1, 4), (7.5, -2.5, 1, 3), (1.0, -0.3, 5, 2), (4.0, -1.0, 4, 4)]
    df = spark.createDataFrame(cases, "a double, b double, lo int, hi int")
    got = [r.s for r in df.select(md.floored_line_sum(F.col("a"), F.col("b"), F.col("lo"), F.col("hi"))
                                  .alias("s")).collect()]
    want = [sum(max(a + b * x, 0.0) for x in range(lo, hi + 1)) for a, b, lo, hi in cases]
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want)), (got, want)
