"""Every job runs over the small copy of the tables with NULLs, repeated rows
and repeated keys, and keeps its declared key unique where it has one."""

from __future__ import annotations

import inspect
import os

import pytest

from tidemark import jobs

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == "tidemark.jobs" and not n.startswith("_"))
KEYS = {
    "owner_projection": ["owner_id", "fiscal_year", "quarter"],
    "account_projection": ["owner_id", "account_id", "fiscal_year", "quarter"],
    "open_use_cases": ["owner_id", "use_case_id"],
    "forecast_base": ["view", "owner_id", "account_id", "fiscal_year", "quarter"],
    "ramp_projection": ["use_case_id", "month_start"],
    "monthly_account_usage": ["account_id", "month_start"],
    "daily_usage_ingest": ["account_id", "usage_date"],
    "usage_stream_upsert": ["account_id", "usage_date"],
    "blocker_summary": ["use_case_id"],
    "note_freshness": ["use_case_id"],
}


@pytest.mark.skipif(not os.path.isdir(ODD), reason="odd tables not present")
@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    rows = df.collect()
    if name in KEYS:
        keys = [tuple(r[k] for k in KEYS[name]) for r in rows]
        assert len(keys) == len(set(keys))
