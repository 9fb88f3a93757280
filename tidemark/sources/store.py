"""Stored outputs that readers can trust.

``publish`` writes a new copy of an output into a fresh version folder and then
switches the output's ``_CURRENT`` pointer file to it with one atomic rename,
so a reader sees the old or the new copy, never a mix, and a job stopped in
the middle of a write leaves the previous copy in place. Readers go through
``read_published``. Version folders of earlier runs are left for the
operator's retention policy.

``replace_partitions`` writes only the partitions that changed. Its pointer file
then lists the current folder of each partition, one a line, so that all changed
partitions are switched in the same single step.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"
PARTITION = "_partition"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm, conf, p, fs = _hadoop(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm, conf, p, fs = _hadoop(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _atomic_replace(spark: SparkSession, src: str, dst: str) -> None:
    jvm, conf, p_src, _ = _hadoop(spark, src)
    p_dst = jvm.org.apache.hadoop.fs.Path(dst)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p_dst.toUri(), conf)
    rename_opt = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    ctx.rename(p_src, p_dst, opts)


def output_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    text = _read_text(spark, f"{output_path(root, name)}/{POINTER}")
    return text.strip() if text else None


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lay rows out by ``keys``: range-partitioned so each file covers a narrow
    key range (data skipping from Parquet min/max statistics), sorted within."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell multisets of rows apart, whatever their order: count, sum and exclusive or of row hashes."""
    row = F.xxhash64(F.struct(*columns))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("total"),
            F.coalesce(F.bit_xor(row), F.lit(0)).alias("mixed")]


def check_copy(stored: DataFrame, expected: dict, name: str) -> None:
    """Raise unless the stored rows have the ``expected`` fingerprint."""
    found = stored.agg(*fingerprint(stored.columns)).first().asDict()
    if found != expected:
        raise RuntimeError(f"the stored copy of {name} differs from its input: {found} instead of {expected}")


def _switch(spark: SparkSession, base: str, text: str) -> None:
    """Make readers of the output see what ``text`` names."""
    tmp = f"{base}/.{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, tmp, text)
    _atomic_replace(spark, tmp, f"{base}/{POINTER}")


def publish(df: DataFrame, root: str, name: str, cluster_by: Sequence[str] | None = None,
            partition_by: Sequence[str] | None = None, verify: bool = False) -> str:
    """Write ``df`` as the new copy of output ``name`` and switch readers to it.

    With ``verify``, the rows' fingerprint is gathered while they are written and
    compared with that of the files; a copy that differs is never switched to."""
    spark = df.sparkSession
    base = output_path(root, name)
    version = f"v-{uuid.uuid4().hex}"
    columns = df.columns
    if cluster_by:
        df = clustered(df, cluster_by)
    written = Observation()
    if verify:
        df = df.observe(written, *fingerprint(columns))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/{version}")
    if verify:
        check_copy(spark.read.parquet(f"{base}/{version}").select(*columns), written.get, name)
    _switch(spark, base, version)
    return f"{base}/{version}"


def replace_partitions(df: DataFrame, root: str, name: str, by: str, anew: bool = False) -> list[str]:
    """Store the partitions of ``df`` (by the values of ``by``) in place of those of the same value, in one step.

    Other partitions stay as they are, unless ``anew`` starts the table over.
    Returns the names of the partitions written."""
    spark, base, version = df.sparkSession, output_path(root, name), f"v-{uuid.uuid4().hex}"
    keyed = df.withColumn(PARTITION, F.col(by).cast("string"))
    keyed.repartitionByRange(PARTITION, *[c for c in df.columns if c != by][:1]).write.partitionBy(PARTITION).parquet(f"{base}/{version}")
    _, _, folder, fs = _hadoop(spark, f"{base}/{version}")
    written = {s.getPath().getName(): f"{version}/{s.getPath().getName()}" for s in fs.listStatus(folder) if s.isDirectory()}
    before = {} if anew else {line.rsplit("/", 1)[-1]: line for line in (current_version(spark, root, name) or "").splitlines()}
    if written or anew:
        _switch(spark, base, "\n".join((before | written).values()) or version)
    return sorted(written)


def stored_partitions(spark: SparkSession, root: str, name: str, values: Collection[str], schema: str) -> DataFrame:
    """The current rows of some partitions of an output kept by ``replace_partitions``; other files aren't opened."""
    wanted = {f"{PARTITION}={v}" for v in values}
    lines = [line for line in (current_version(spark, root, name) or "").splitlines() if line.rsplit("/", 1)[-1] in wanted]
    if not lines:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{output_path(root, name)}/{line}" for line in lines])


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The current copy of a published output."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no published copy of {name} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{output_path(root, name)}/{line}" for line in version.splitlines()])


def row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def mark_done(spark: SparkSession, root: str, run_key: str, name: str, version: str) -> None:
    """Record that output ``name`` was completed for a parameter set."""
    _write_text(spark, f"{root.rstrip('/')}/_runs/{run_key}/{name}.done", version)


def done_version(spark: SparkSession, root: str, run_key: str, name: str) -> str | None:
    text = _read_text(spark, f"{root.rstrip('/')}/_runs/{run_key}/{name}.done")
    return text.strip() if text else None
