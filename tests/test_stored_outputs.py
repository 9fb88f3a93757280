"""Stored outputs read back exactly as their inputs, and rewriting replaces them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.config import DEFAULT
from tidemark.plans.refresh import run_key, run_root
from tidemark.session import store_root
from tidemark.sources.store import read_published


def test_kpi_clustered_write_round_trip(spark, sf001):
    counts = jobs.kpi_clustered_write(spark, sf001)
    source = jobs.product_penetration(spark, sf001)
    stored = read_published(spark, store_root(spark), "product_penetration")
    assert source.exceptAll(stored).isEmpty() and stored.exceptAll(source).isEmpty()
    again = jobs.kpi_clustered_write(spark, sf001)
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sum(r.rows for r in again.collect()) == source.count()


def test_forecast_slices_partition_the_waterfall(spark, sf001):
    slices = {r.slice: r.rows for r in jobs.forecast_slices(spark, sf001).collect()}
    base = jobs.forecast_base(spark, sf001)
    assert slices["org_forecast"] == base.where(F.col("view") == "Org Forecast").count()
    assert slices["org_forecast"] + slices["account_forecast"] == base.count()
    jobs.forecast_slices(spark, sf001)
    stored = read_published(spark, store_root(spark), "org_forecast")
    assert stored.count() == slices["org_forecast"]


@pytest.fixture
def empty_store(spark):
    """A store of its own, so that nothing stored by other jobs can be read by mistake."""
    before = spark.conf.get("spark.tidemark.store.dir")
    spark.conf.set("spark.tidemark.store.dir", tempfile.mkdtemp(prefix="tidemark-store-"))
    yield
    spark.conf.set("spark.tidemark.store.dir", before)


def test_full_refresh_counts_match_jobs(spark, sf001, empty_store):
    out = {r.output: r.rows for r in jobs.full_refresh(spark, sf001).collect()}
    for name in ("open_use_cases", "owner_projection", "product_penetration", "blocker_detail",
                 "use_case_quarter_pivot", "reference_data_refresh"):
        assert out[name] == getattr(jobs, name)(spark, sf001).count(), name
    assert out["forecast_slices"] == 2


def test_forecast_refresh_counts_its_own_tables(spark, sf001, sf0001, empty_store):
    jobs.forecast_refresh(spark, sf0001)  # nothing else is stored yet
    jobs.forecast_slices(spark, sf001)    # other data in the common store
    jobs.forecast_refresh(spark, sf0001)
    root = run_root(store_root(spark), run_key("forecast_refresh", sf0001, DEFAULT))
    slices = {r.slice: r.rows for r in read_published(spark, root, "forecast_slices").collect()}
    base = {r.view: r["count"] for r in jobs.forecast_base(spark, sf0001).groupBy("view").count().collect()}
    assert slices == {"org_forecast": base["Org Forecast"], "account_forecast": base["Account Forecast"]}
