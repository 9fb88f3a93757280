"""Shared helpers: reading tables, reliable checkpoints, size-checked joins, text bytes."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder; on a
    cluster a missing setting is an error, since executors share no local disk.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        context.setCheckpointDir(configured)
        folder = context.getCheckpointDir()
    return folder


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def with_unique_ids(df: DataFrame, column: str, into: str = "id") -> tuple[DataFrame, bool]:
    """Add a long column that tells rows apart, and say whether it is ``column`` itself.

    Where ids are null, repeat or aren't whole numbers, each row gets a number of
    its own, checkpointed so that it stays the same when tasks are run again.
    """
    if df.schema[column].dataType.typeName() in ("byte", "short", "integer", "long"):
        rows, ids = df.agg(F.count(F.lit(1)), F.count_distinct(column)).first()
        if rows == ids:
            return df.withColumn(into, F.col(column).cast("long")), True
    return materialized(df.withColumn(into, F.monotonically_increasing_id())), False


def small_enough(df: DataFrame, row_bytes: int, limit_bytes: int = 64 << 20) -> bool:
    """Whether a materialized table, at ``row_bytes`` a row, fits in a broadcast."""
    return df.count() * row_bytes <= limit_bytes


def join_sized(left: DataFrame, right: DataFrame, on: list[str], how: str, row_bytes: int) -> DataFrame:
    """Join with ``right`` broadcast if its counted rows fit, else by shuffling both sides."""
    if small_enough(right, row_bytes):
        right = F.broadcast(right)
    return left.join(right, on, how)


def text_bytes(column: pa.Array):
    """Yield each text of an Arrow string column as UTF-8 bytes; null gives b''."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def ragged(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose consecutive rows take ``lengths`` entries of ``values`` each."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length`` of all pairs."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
