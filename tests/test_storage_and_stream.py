"""Stored outputs, the streaming upsert and resumable refresh steps."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark.operators.relational import newest_version
from tidemark.plans.refresh import Step, run_root, run_steps
from tidemark.sources.schemas import schema_of
from tidemark.sources.store import current_version, publish, read_published
from tidemark.streaming.usage_upsert import TABLE, merge_usage, read_serving, upsert_query


def _usage_rows(spark, rows):
    schema = schema_of("daily_usage")
    full = []
    for account, day, loaded, amount, t28d in rows:
        r = {f.name: None for f in schema.fields}
        r.update(account_id=account, usage_date=day, loaded_at=loaded, amount=amount, t7d=amount,
                 t28d=t28d, business_unit="U", region_1="R1", region_2="R2", region_3="R3",
                 fiscal_year=2027, quarter_label="FY'27 Q3")
        full.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_publish_replaces_in_one_step(spark):
    root = tempfile.mkdtemp(prefix="store-")
    a = spark.range(5).withColumn("k", F.col("id") % 2)
    publish(a, root, "t", cluster_by=["k"])
    first = current_version(spark, root, "t")
    publish(spark.range(3).withColumn("k", F.lit(1)), root, "t")
    assert current_version(spark, root, "t") != first
    assert read_published(spark, root, "t").count() == 3
    # the earlier copy stays intact for readers that resolved it before the switch
    assert spark.read.parquet(os.path.join(root, "t", first)).count() == 5


def test_refresh_after_a_completed_run_reads_changed_input(spark):
    root = tempfile.mkdtemp(prefix="store-")
    rows = {"A": 2, "B": 5}

    def refresh(key):
        steps = [Step("a", lambda: spark.range(rows[key])), Step("b", lambda: spark.range(3))]
        return sorted(tuple(r) for r in run_steps(spark, root, key, steps).collect())

    assert refresh("A") == [("a", 2), ("b", 3)]
    assert refresh("B") == [("a", 5), ("b", 3)]
    assert refresh("A") == [("a", 2), ("b", 3)]
    rows["A"] = 4
    assert refresh("A") == [("a", 4), ("b", 3)]


def test_stream_upsert_restart_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="usage-src-")
    place = tempfile.mkdtemp(prefix="usage-serving-")
    batches = [
        [(1, date(2026, 9, 1), datetime(2026, 9, 2), D("10"), D("1")),
         (1, date(2026, 9, 1), datetime(2026, 9, 2), D("10"), D("1")),      # exact repeat
         (2, date(2026, 9, 1), datetime(2026, 9, 2), D("5"), D("1"))],
        [(1, date(2026, 9, 1), datetime(2026, 9, 5), D("8"), D("2")),       # restated later
         (2, date(2026, 9, 1), datetime(2026, 9, 2), D("6"), D("0")),       # same load, larger amount
         (None, date(2026, 9, 1), datetime(2026, 9, 5), D("1"), D("1"))],   # no account: dropped
        [(3, date(2025, 2, 3), datetime(2026, 9, 9), D("4"), D("4")),       # very late row
         (1, date(2026, 9, 1), datetime(2026, 9, 4), D("99"), D("9"))],     # older than stored
    ]
    all_rows = []
    schema = schema_of("daily_usage")

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        upsert_query(stream, place, f"{place}/ckpt").awaitTermination()

    for i, rows in enumerate(batches):
        all_rows += rows
        _usage_rows(spark, rows).coalesce(1).write.parquet(f"{src}/part-{i}")
        run()   # each run stops after what is available and restarts from the checkpoint
    got = sorted(tuple(r) for r in read_serving(spark, place)
                 .select("account_id", "usage_date", "amount", "t28d", "loaded_at").collect())
    batch = _usage_rows(spark, all_rows).where(F.col("account_id").isNotNull())
    want = sorted(tuple(r) for r in newest_version(batch, ["account_id", "usage_date"], ["loaded_at", "amount", "t28d"])
                  .select("account_id", "usage_date", "amount", "t28d", "loaded_at").collect())
    assert got == want
    assert len(got) == 3
    untouched = set(current_version(spark, place, TABLE).splitlines())
    merge_usage(_usage_rows(spark, batches[0]), place)   # a batch that arrives again changes no row
    assert sorted(tuple(r) for r in read_serving(spark, place).select("account_id", "usage_date", "amount", "t28d", "loaded_at").collect()) == want
    kept = untouched & set(current_version(spark, place, TABLE).splitlines())
    assert [line.rsplit("=", 1)[1] for line in kept] == ["2025-02-01"]   # only the batch's month was written anew


def test_serving_table_before_any_batch(spark):
    place = tempfile.mkdtemp(prefix="usage-serving-")
    merge_usage(_usage_rows(spark, [(None, date(2026, 9, 1), datetime(2026, 9, 5), D("1"), D("1"))]), place)
    assert read_serving(spark, place).count() == 0


def test_run_steps_resume_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="store-")
    calls = []
    state = {"fail": True}

    def ok(n):
        def f():
            calls.append(n)
            return spark.range(n)
        return f

    def flaky():
        calls.append("flaky")
        if state["fail"]:
            raise RuntimeError("stopped")   # made up: a stop in the middle of the refresh
        return spark.range(7)

    steps = [Step("a", ok(2)), Step("b", flaky), Step("c", ok(3))]
    try:
        run_steps(spark, root, "key", steps)
    except RuntimeError:
        pass
    stored = run_root(root, "key")
    assert current_version(spark, stored, "a") is not None and current_version(spark, stored, "c") is None
    state["fail"] = False
    out = sorted(tuple(r) for r in run_steps(spark, root, "key", steps).collect())
    assert out == [("a", 2), ("b", 7), ("c", 3)]
    assert calls == [2, "flaky", "flaky", 3]
