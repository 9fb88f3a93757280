"""Plan checks over every job: built-in expressions only, no Cartesian products,
and no exchange into a single partition except for global aggregates (which
aggregate partially first) and ordered limits."""

from __future__ import annotations

import inspect
import re

import pytest

from tidemark import jobs

STORING = {"forecast_slices", "kpi_clustered_write", "daily_usage_ingest", "usage_stream_upsert",
           "reference_data_refresh", "use_case_refresh", "projection_refresh", "forecast_refresh",
           "use_case_report_refresh", "kpi_refresh", "full_refresh", "org_path_rebuild",
           "forecast_reconciliation", "usage_restatements"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == "tidemark.jobs" and not n.startswith("_") and n not in STORING)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)
    assert "CartesianProduct" not in plan
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "keys=[]" in below or "Limit" in below, f"{name}: {line.strip()} over {below.strip()}"
