"""General operators against brute-force results on built rows with odd cases."""

from __future__ import annotations

import itertools
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.relational import first_per_key, hierarchy_join, newest_version


def test_newest_version_matches_brute_force(spark):
    rows = [
        (1, "2026-09-01", datetime(2026, 9, 2, 1), 10.0, 5.0),
        (1, "2026-09-01", datetime(2026, 9, 2, 1), 10.0, 5.0),   # exact repeat
        (1, "2026-09-01", datetime(2026, 9, 3, 1), 7.0, 1.0),    # restated later
        (2, "2026-09-01", datetime(2026, 9, 2, 1), 3.0, 1.0),
        (2, "2026-09-01", datetime(2026, 9, 2, 1), 4.0, 0.5),    # tie on load: larger amount
        (3, "2026-09-02", datetime(2026, 9, 4, 1), 2.0, 1.0),
        (3, "2026-09-02", datetime(2026, 9, 4, 1), 2.0, 3.0),    # tie: larger t28d
    ]
    df = spark.createDataFrame(rows, "account_id long, usage_date string, loaded_at timestamp, amount double, t28d double")
    got = sorted(tuple(r) for r in newest_version(df, ["account_id", "usage_date"],
                                                  ["loaded_at", "amount", "t28d"]).collect())
    want = []
    for _, grp in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: (r[0], r[1])):
        want.append(max(grp, key=lambda r: (r[2], r[3], r[4])))
    assert got == sorted(want)


def test_hierarchy_join_whole_tokens(spark):
    facts = spark.createDataFrame([
        (1, "joann@example.com, lead@example.com"),
        (2, "ANN@example.com,lead@example.com,ann@example.com"),   # repeated token, upper case
        (3, None),
        (4, "a_b@example.com"),
    ], "id int, path string")
    people = spark.createDataFrame([("ann@example.com",), ("lead@example.com",), ("a_b@example.com",),
                                    ("axb@example.com",)], "email string")
    token = sorted((r.id, r.email) for r in hierarchy_join(facts, people).collect())
    assert token == [(1, "lead@example.com"), (2, "ann@example.com"), (2, "lead@example.com"),
                     (4, "a_b@example.com")]


def test_first_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("g", "2026-01-02", None, 1), ("g", "2026-01-02", "p", 2),
                                ("g", "2026-01-01", None, 3), (None, "2026-01-01", "x", 4)],
                               "k string, d string, p string, v int")
    got = first_per_key(df, ["k"], [F.col("d").desc(), F.col("p").asc_nulls_first()])
    assert sorted((r.k or "", r.v) for r in got.collect()) == [("", 4), ("g", 1)]


def test_pivot_measures_and_carry_current(spark):
    from tidemark.operators.relational import carry_current, pivot_measures
    df = spark.createDataFrame([("a", "Q1", 1, 10, False), ("a", "Q2", 2, 20, True), ("b", "Q1", 3, 30, False)],
                               "k string, q string, x int, y int, cur boolean")
    wide = {r.k: r for r in pivot_measures(df, ["k"], "q", [("Q1", "q1"), ("Q2", "q2")], ["x", "y"]).collect()}
    assert (wide["a"].q1_x, wide["a"].q2_y, wide["b"].q2_x) == (1, 20, None)
    carried = {(r.k, r.q): r.cur_x for r in carry_current(df, ["k"], "cur", ["x"]).collect()}
    assert carried == {("a", "Q1"): 2, ("a", "Q2"): 2, ("b", "Q1"): None}
