"""Late usage merged into a stored table, snapshots side by side, records that reach nobody,
substring matches in paths, and stored copies that differ. All rows are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.config import Scope
from tidemark.operators.relational import hierarchy_join, with_reached
from tidemark.plans import hierarchy as hi
from tidemark.plans import reconciliation as rc
from tidemark.plans import restatements as rs
from tidemark.sources.store import check_copy, fingerprint, publish, read_published, replace_partitions

SCOPE = Scope("U", "R")


def test_late_days_are_merged_once(spark):
    def usage(account, month, day, loaded, amount):
        return account, date(2026, month, day), datetime(2026, loaded, 1), D(amount), D(1), "R3"

    rows = [usage(1, 6, 1, 7, 10), usage(1, 6, 2, 7, 5), usage(1, 7, 1, 7, 4), usage(2, 6, 1, 7, 3),
            usage(1, 6, 2, 9, 8), usage(1, 6, 3, 9, 1),  # restated and late
            usage(3, 7, 9, 9, 2),                        # an account without earlier usage
            usage(2, 6, 1, 7, 3), usage(1, 8, 2, 9, 7)]  # a repeat, and a month that isn't closed
    days = spark.createDataFrame(rows, "account_id long, usage_date date, loaded_at timestamp, amount decimal(18,2), t28d decimal(18,2), region_3 string")
    accounts = spark.createDataFrame([(1, "Ann"), (2, None)], "account_id long, owner_name string")
    root = tempfile.mkdtemp(prefix="store-")
    found = rs.late_usage_report(days, accounts, root, datetime(2026, 8, 2, tzinfo=timezone.utc))
    columns = ["account_id", "month_start", "amount_before", "amount_after", "change", "days_before", "days_after"]
    assert sorted(map(tuple, found.select(*columns).collect())) == [
        (1, date(2026, 6, 1), 15, 19, 4, 2, 3), (3, date(2026, 7, 1), 0, 2, 2, 0, 1)]
    stored, whole = read_published(spark, root, rs.TABLE), rs._monthly(days, accounts, 2)
    assert stored.count() == whole.count() == 5 and stored.exceptAll(whole).isEmpty()


def test_stored_months_equal_a_full_rebuild(spark, sf001):
    jobs.usage_restatements(spark, sf001)
    root = jobs.run_root(jobs.store_root(spark), jobs.run_key("usage_restatements", sf001, jobs.DEFAULT, jobs.BOOKS_CLOSED))
    whole = jobs.monthly_account_usage(spark, sf001)
    stored = read_published(spark, root, rs.TABLE).select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()


def test_only_changed_partitions_are_written(spark):
    root = tempfile.mkdtemp(prefix="store-")
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "v int, k string"), root, "t", "k", anew=True)
    assert replace_partitions(spark.createDataFrame([(5, "b"), (6, "c")], "v int, k string"), root, "t", "k") == ["_partition=b", "_partition=c"]
    assert sorted(r.v for r in read_published(spark, root, "t").collect()) == [1, 3, 5, 6]


def test_a_changed_value_is_noticed(spark):
    rows = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (2, None, 1.0)], "k int, s string, x double")
    expected = rows.agg(*fingerprint(rows.columns)).first().asDict()
    check_copy(rows.orderBy("x", ascending=False), expected, "t")
    for changed in (rows.withColumn("x", F.when(F.col("k") == 2, 1.5).otherwise(F.col("x"))), rows.distinct(), rows.unionByName(rows)):
        with pytest.raises(RuntimeError, match="differs from its input"):
            check_copy(changed, expected, "t")
    root = tempfile.mkdtemp(prefix="store-")
    publish(rows, root, "t", cluster_by=["k"], verify=True)
    publish(rows.limit(0), root, "none", verify=True)
    assert read_published(spark, root, "t").count() == 3


def _calls(spark, rows):
    full = [(o, a, date(2026, 10, 31), snap, call, directs, None, model, "U", "R") for o, a, snap, call, directs, model in rows]
    money = "call decimal(18,2), directs_call decimal(18,2), weighted_projection decimal(18,2), model_forecast decimal(18,2)"
    return spark.createDataFrame(full, f"owner_id long, account_id long, quarter_end date, snapshot_date date, {money}, business_unit string, region_1 string")


def test_movement_between_snapshots(spark):
    old, new = date(2026, 9, 7), date(2026, 9, 14)
    owners = spark.createDataFrame([(1, "ann@x"), (2, "bob@x")], "owner_id long, email string")
    accounts = spark.createDataFrame([(10, "bob@x, ann@x")], "account_id long, path string")
    targets = spark.createDataFrame([(1, None, "Consumption", D(50), 2027, 3, new, "U", "R")],
                                    "owner_id long, account_id long, target_type string, target decimal(18,2), fiscal_year int, quarter int, "
                                    "snapshot_date date, business_unit string, region_1 string")
    rows = [(1, None, old, D(10), D(0), None), (1, None, new, D(15), None, None), (2, None, new, D(4), None, None), (9, None, new, D(99), None, None),
            (2, 10, old, None, None, D(7)), (2, 10, new, None, None, D(7))]
    found = {(r.owner_id, r.measure): (r.prev_value, r.cur_value, r.change, r.change_pct)
             for r in rc.forecast_movement(_calls(spark, rows), targets, accounts, owners, SCOPE).collect()}
    assert found == {
        (1, "call"): (10, 15, 5, 0.5), (1, "directs_call"): (0, None, 0, 0), (2, "call"): (None, 4, 4, 0), (1, "target"): (None, 50, 50, 0),
        (1, "model_forecast"): (7, 7, 0, 0), (2, "model_forecast"): (7, 7, 0, 0)}
    single = rc.forecast_movement(_calls(spark, [r for r in rows if r[2] == new]), targets, accounts, owners, SCOPE)
    assert single.count() == 5 and single.where("prev_value is not null").isEmpty()


def test_records_that_reach_nobody(spark):
    people = spark.createDataFrame([("Ann@x",), ("lead@x",)], "email string")
    facts = spark.createDataFrame([(1, "ann@x, lead@x"), (2, "joann@x"), (3, None), (4, "gone@x,LEAD@x"), (5, ""), (1, "ann@x, lead@x")], "id int, path string")
    assert sorted((r.id, r.reached) for r in with_reached(facts, people).collect()) == [
        (1, True), (1, True), (2, False), (3, False), (4, True), (5, False)]


def test_unreached_records_are_stored_and_add_up(spark, sf001):
    totals = jobs.forecast_reconciliation(spark, sf001).groupBy("source").agg(F.sum("unreached_records").alias("n"), F.sum("unreached_amount").alias("a"))
    stored = read_published(spark, jobs.store_root(spark), "forecast_unreached").groupBy("source").agg(F.count("*").alias("n"), F.sum("amount").alias("a"))
    assert sorted(map(tuple, totals.where("n > 0").collect())) == sorted(map(tuple, stored.collect()))


def test_substring_match_of_paths(spark):
    people = spark.createDataFrame([(1, "ann@x"), (2, "JoAnn@x"), (3, "n@x.org"), (4, ""), (5, None), (6, "x")], "owner_id long, email string")
    facts = spark.createDataFrame([(1, "joann@x,ann@x"), (2, "joann@x.org"), (3, None), (4, " ANN@x "), (5, "bob@y,")], "id int, path string")
    pairs = hierarchy_join(facts, people, match="like")
    assert sorted((r.id, r.owner_id) for r in pairs.collect()) == [(1, 1), (1, 2), (1, 6), (2, 1), (2, 2), (2, 3), (2, 6), (4, 1), (4, 6)]
    assert "NestedLoop" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_path_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    rounds = []
    kept = hi.checkpointed
    monkeypatch.setattr(hi, "checkpointed", lambda df: rounds.append(1) or kept(df))
    rows = [(k, k - 1 if k else None, f"p{k}@x") for k in range(60)]
    found = {r.owner_id: r.chain for r in hi.rebuild_paths(spark.createDataFrame(rows, "owner_id long, manager_id long, email string")).collect()}
    assert all(found[k] == [f"p{j}@x" for j in range(k, -1, -1)] for k in range(60)) and len(rounds) <= 8


def test_viewer_sees_own_and_lower_forecasts(spark, sf001):
    whole, seen = jobs.forecast_waterfall(spark, sf001), jobs.viewer_forecast(spark, sf001)
    own = seen.where("view = 'Individual Forecast'")
    assert own.select("owner_id", "account_id").distinct().count() == 1
    keys = ["owner_id", "account_id", "fiscal_year", "quarter"]
    amounts = [*keys, "actuals", "best", "label_call"]
    assert seen.select(*amounts).exceptAll(whole.select(*amounts)).isEmpty()
    assert seen.where("abs(green_weighted + yellow_weighted + red_weighted + unknown_weighted - weighted_open) > 0").isEmpty()
    everyone = jobs.viewer_forecast(spark, sf001, viewer="")
    assert everyone.count() == whole.count() and everyone.where("view = 'Individual Forecast'").isEmpty()
