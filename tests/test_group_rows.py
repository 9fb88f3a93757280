"""The waterfall per account group on small rows made up for the tests: missing groups, missing calls, and the total's overrides."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from tidemark.config import DEFAULT
from tidemark.plans import forecast as fx
from tidemark.sources.schemas import schema_of

START, END, SNAPSHOT = date(2026, 8, 1), date(2026, 10, 31), date(2026, 9, 14)


def _rows(spark, table, *rows):
    """Rows of a table with NULL in all columns that aren't given."""
    schema = schema_of(table)
    assert all(set(r) <= set(schema.names) for r in rows)
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def inputs(spark):
    scope = {"business_unit": DEFAULT.scope.unit, "region_1": DEFAULT.scope.region_1}
    path = "lead@x.com, seller@x.com"
    accounts = _rows(spark, "accounts", *({"account_id": k, "path": path, "account_group": g} for k, g in ((1, None), (2, "G"), (3, None))))
    usage = _rows(spark, "quarter_usage", *({"path": path, "account_group": g, "quarter_start": START, "amount_qtd": D(n), "t7d": D(7), "t28d": D(28), **scope}
                                            for g, n in ((None, 10), ("G", 5), (None, 1))))
    target = {"snapshot_date": SNAPSHOT, "target_type": "Consumption", "fiscal_year": 2027, "quarter": 3}
    targets = _rows(spark, "targets", {"account_id": 1, "target": D(100), **target}, {"account_id": 3, "target": D(20), **target},
                    {"account_id": 2, "target": D(999), **target, "snapshot_date": SNAPSHOT - timedelta(7)})
    calls = _rows(spark, "forecast_calls", {"account_id": 2, "quarter_end": END, "call": D(40), "adjustment": D(3), "snapshot_date": SNAPSHOT})
    owners = spark.createDataFrame([(7, "seller@x.com"), (8, "lead@x.com"), (9, "nobody@x.com")], "owner_id long, email string")
    plan = spark.createDataFrame([(7, 3, 2027, 3, D(4), D(4), D(0), D(0), D(0))], "owner_id long, account_id long, fiscal_year int, quarter int, "
                                 "increment decimal(18,2), green decimal(18,2), yellow decimal(18,2), red decimal(18,2), unknown decimal(18,2)")
    quarters = spark.createDataFrame([(START, END, 2027, 3, 7, False, True, 47, 6)], "start_date date, end_date date, fiscal_year int, quarter int, "
                                     "quarter_index int, is_closed boolean, is_current boolean, days_left int, last_closed_q int")
    return usage, accounts, owners, targets, calls, plan, quarters


def test_missing_groups_are_one_group(inputs):
    rows = {(r["owner_id"], r["account_group"]): r for r in fx.group_forecast(*inputs, DEFAULT.scenario, DEFAULT.scope).collect()}
    assert set(rows) == {(o, g) for o in (7, 8) for g in (None, "G")}
    for owner in (7, 8):
        assert [(rows[owner, g]["actuals"], rows[owner, g]["target"], rows[owner, g]["_call"], rows[owner, g]["_directs"]) for g in (None, "G")] == [
            (11, 120, None, None), (5, 0, 40, 3)]
    assert [rows[o, None]["increment"] for o in (7, 8)] == [4, 0]


def test_total_takes_the_owners_own_figures_where_there_are_any(spark, inputs):
    own_targets = spark.createDataFrame([(7, 2027, 3, D(500))], "owner_id long, fiscal_year int, quarter int, target decimal(18,2)")
    own_calls = spark.createDataFrame([(7, END, None, D(2)), (8, END, D(60), None)],
                                      "owner_id long, quarter_end date, _submitted_call decimal(18,2), _submitted_directs decimal(18,2)")
    found = fx.total_with_override(*inputs, own_targets, own_calls, DEFAULT.scenario, DEFAULT.scope).collect()
    total = {r["owner_id"]: (r["actuals"], r["target"], r["_call"], r["_directs"]) for r in found if r["account_group"] == "All"}
    assert total == {7: (16, 500, 40, 2), 8: (16, 120, 60, 3)}
