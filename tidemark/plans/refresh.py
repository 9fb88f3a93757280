"""Running a refresh: publish outputs in dependency order, resumably.

Each step either publishes one output (see ``tidemark.sources.store``) or
stages an intermediate result that later steps read back instead of
recomputing it. Each parameter set stores its outputs in a folder of its own. A
run that was stopped resumes after its completed outputs; once a run is complete,
the next one builds everything anew. The returned frame counts the rows of every
stored output from the stored copies themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import (
    current_version, done_version, mark_done, output_path, publish,
)


@dataclass
class Step:
    name: str
    build: Callable[[], DataFrame]
    cluster_by: Sequence[str] | None = None
    partition_by: Sequence[str] | None = None
    reuse: Callable[[DataFrame], None] | None = None  # hands the stored copy to later steps


def run_key(*parts: object) -> str:
    """Identity of a parameter set (and of the library version that ran it)."""
    from tidemark import __version__
    return hashlib.sha1(repr((__version__, *parts)).encode("utf-8")).hexdigest()[:16]


def run_root(root: str, key: str) -> str:
    """Folder of the outputs of one parameter set."""
    return f"{root.rstrip('/')}/{key}"


def run_steps(spark: SparkSession, root: str, key: str, steps: Sequence[Step],
              resume: bool = True) -> DataFrame:
    """Publish the steps' outputs below ``run_root(root, key)`` and count their rows."""
    root = run_root(root, key)
    completed = int(done_version(spark, root, "completed", "runs") or 0)
    key = f"run-{completed + 1}"
    counts = []
    for step in steps:
        version = done_version(spark, root, key, step.name) if resume else None
        if version is None or current_version(spark, root, step.name) is None:
            path = publish(step.build(), root, step.name, cluster_by=step.cluster_by,
                           partition_by=step.partition_by)
            version = path.rsplit("/", 1)[1]
            mark_done(spark, root, key, step.name, version)
        stored = spark.read.parquet(f"{output_path(root, step.name)}/{version}")
        if step.reuse is not None:
            step.reuse(stored)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(step.name).alias("output"), "rows"))
    mark_done(spark, root, "completed", "runs", str(completed + 1))
    return reduce(DataFrame.unionByName, counts)
