"""Fiscal calendar, quarter labels, display strings and notes on built rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark.functions import fiscal as fc
from tidemark.functions import notes as nt
from tidemark.functions.text import money_text, percent_text


def test_fiscal_year_and_quarter_edges(spark):
    df = spark.createDataFrame([(date(2025, 1, 31),), (date(2025, 2, 1),), (date(2026, 1, 31),),
                                (date(2026, 8, 1),), (date(2026, 10, 31),)], "d date")
    got = df.select(fc.fiscal_year(F.col("d")).alias("y"), fc.fiscal_quarter(F.col("d")).alias("q"),
                    fc.quarter_label_of(F.col("d")).alias("l")).collect()
    assert [(r.y, r.q, r.l) for r in got] == [
        (2025, 4, "FY25-Q4"), (2026, 1, "FY26-Q1"), (2026, 4, "FY26-Q4"),
        (2027, 3, "FY27-Q3"), (2027, 3, "FY27-Q3")]


def test_quarter_label_spellings(spark):
    labels = ["FY'26 Q1", "FY26-Q1", " fy26 q1 ", "2026 Q1", "FY26 Q5", "Q1 2026", None]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    y, q = fc.parse_quarter_label(F.col("l"))
    got = [(r.y, r.q) for r in df.select(y.alias("y"), q.alias("q")).collect()]
    assert got == [(2026, 1)] * 4 + [(None, None)] * 3


def test_percent_and_money_text(spark):
    df = spark.createDataFrame([(D("0.125"), D("-100000")), (D("0.9"), D("0.25")),
                                (D("1.5"), D("1234.56")), (D("-0.05"), D("-0.04"))],
                               "r decimal(20,6), m decimal(20,4)")
    got = df.select(percent_text(F.col("r")).alias("p"), money_text(F.col("m")).alias("m")).collect()
    assert [(x.p, x.m) for x in got] == [("12.5%", "-$100,000"), ("90%", "$0.2"),
                                          ("150%", "$1,234.6"), ("-5%", "-$0")]


# Notes below are made up for the test.
NOTES = [
    (1, "[Risk Mitigation]  add a second owner \nkeep weekly calls\n\nother text", "add a second owner \nkeep weekly calls"),
    (2, "x\r\n[Risk Mitigation]   \r\n  \r\nrest", None),
    (3, "no headings at all", None),
    (4, None, None),
    (5, "[Risk Mitigation]last line ", "last line"),
]


def test_note_sections(spark):
    df = spark.createDataFrame([(i, n) for i, n, _ in NOTES], "id int, notes string")
    got = {r.id: r.s for r in df.select("id", nt.note_section(F.col("notes"), "[Risk Mitigation]").alias("s")).collect()}
    assert got == {i: want for i, _, want in NOTES}


def test_tagged_date_and_flag(spark):
    rows = [(1, "#keytechwin #planned_tech_win_date 3-MAR-2026"), (2, "#planned_tech_win_date 31-FEB-2026"),
            (3, "#planned_tech_win_date 03-XYZ-2026"), (4, None), (5, "plain")]
    df = spark.createDataFrame(rows, "id int, notes string")
    got = {r.id: (r.f, r.d) for r in df.select(
        "id", nt.has_tag(F.col("notes"), "#keytechwin").alias("f"), nt.tagged_date(F.col("notes")).alias("d")).collect()}
    assert got == {1: (True, date(2026, 3, 3)), 2: (False, None), 3: (False, None), 4: (None, None), 5: (False, None)}


# Update lines are made up for the test; each exercises one date rule.
UPDATE_LINES = [
    ("[FG - 12 March 2026] status", date(2026, 3, 12), 1),
    ("note [3 Mar 2026]", date(2026, 3, 3), 2),
    ("[03-Mar-2026] call", date(2026, 3, 3), 3),
    ("2026-3-4 kickoff", date(2026, 3, 4), 4),
    ("2026/03/05 kickoff", date(2026, 3, 5), 5),
    ("2026_03_06 kickoff", date(2026, 3, 6), 6),
    ("03/04/2026 call", date(2026, 4, 3), 7),
    ("04/13/2026 call", date(2026, 4, 13), 8),
    ("3/4/26 call", date(2026, 4, 3), 9),
    ("4/13/26 call", date(2026, 4, 13), 10),
    ("13-03-2026 call", date(2026, 3, 13), 11),
    ("20260307 sync", date(2026, 3, 7), 12),
    ("260308_sync", date(2026, 3, 8), 13),
    ("03.14.2026 sync", date(2026, 3, 14), 14),
    ("14.03.26 sync", date(2026, 3, 14), 15),
    ("13 March 2026 sync", date(2026, 3, 13), 16),
    ("13 Mar 2026 sync", date(2026, 3, 13), 17),
    ("Mar-4 sync", date(2026, 3, 4), 18),
    ("4-Mar sync", date(2026, 3, 4), 19),
    ("14/03: sync", date(2026, 3, 14), 20),
    ("3/04 sync", date(2026, 4, 3), 21),
    ("4/13: sync", date(2026, 4, 13), 22),
    ("3-4-26 sync", date(2026, 4, 3), 23),
    ("Jun 11 sync", date(2026, 6, 11), 24),
    ("August 3 sync", date(2026, 8, 3), 25),
    ("#header line\n3rd March 2026 call", date(2026, 3, 3), 16),
    ("31/02/2026 impossible", None, None),
    ("nothing dated here", None, None),
    ("", None, None),
    (None, None, None),
]


def test_update_date_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(UPDATE_LINES)], "id int, notes string")
    found = nt.last_update(F.col("notes"), nt.leading_runs(F.col("notes")), date(2026, 9, 15))
    got = df.select("id", found["date"].alias("d"), found["rule"].alias("r")).orderBy("id").collect()
    assert [(r.d, r.r) for r in got] == [(d, rule) for _, d, rule in UPDATE_LINES]
