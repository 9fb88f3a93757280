"""Sending numpy records to tasks by key: many records a row, one row per task and bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= MIX_A
    x ^= x >> np.uint64(27)
    x *= MIX_B
    x ^= x >> np.uint64(31)
    return x


def bucket_count(df: DataFrame) -> int:
    """Buckets for one exchange: the session's shuffle partitions, which grow with the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(records: list[tuple[np.ndarray, list[np.ndarray]]], buckets: int) -> pa.RecordBatch | None:
    """Rows of a bucket number and, as bytes, the values of its records.

    Each kind of record is (keys, columns); a row holds one kind's records of one
    bucket and leaves the columns of the others empty.
    """
    width, before, rows = sum(len(columns) for _, columns in records), 0, []
    for keys, columns in records:
        if len(keys):
            bucket = (mixed(keys) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            ends = np.append(starts[1:], len(bucket))
            packed = [pa.array([b""] * len(starts), pa.binary())] * width
            for k, column in enumerate(columns):
                column = column[order]
                packed[before + k] = pa.array([column[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
            rows.append([pa.array(bucket[starts]), *packed])
        before += len(columns)
    if not rows:
        return None
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*rows, strict=True)],
                                      ["bucket", *(f"c{k}" for k in range(width))])


def by_bytes(batch: pa.RecordBatch, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes each."""
    rows = max(1, batch.num_rows * limit // max(1, batch.nbytes))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def exchanged(df: DataFrame, emit: Callable[[pa.RecordBatch], pa.RecordBatch | None], kinds: list[str],
              receive: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Run ``emit`` on slices of each batch, then ``receive`` on each bucket's arrays (of dtypes ``kinds``).

    A worker's memory follows the bytes of a slice, not those of Spark's batches, which are cut by rows.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in by_bytes(batch)):
            out = emit(part)
            if out is not None:
                yield out

    def take(table: pa.Table) -> pa.Table:
        return receive(*(np.frombuffer(b"".join(table.column(k + 1).to_pylist()), kind) for k, kind in enumerate(kinds)))

    layout = ", ".join(["bucket int", *(f"c{k} binary" for k in range(len(kinds)))])
    return df.mapInArrow(send, layout).groupBy("bucket").applyInArrow(take, schema)
