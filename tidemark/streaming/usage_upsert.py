"""Streaming upsert of daily usage into a serving table.

The stored table holds one row for each (account, day): its greatest version by
(loaded_at, amount, t28d). Each micro-batch is merged into it. Only the
partitions that the batch touches are read, merged and written, and readers see all of
them switch in one step. The greatest version doesn't depend on the order of arrival, so rows of
any age apply, a replayed batch changes nothing, and the query needs no state but its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.relational import newest_version
from tidemark.sources.store import current_version, read_published, replace_partitions, stored_partitions

TABLE = "usage_serving"
KEYS = ["account_id", "usage_date"]
VERSION = ["loaded_at", "amount", "t28d"]
STORED = "account_id bigint, usage_date date, loaded_at timestamp, amount decimal(18,2), t28d decimal(18,2), t7d decimal(18,2)"


def merge_usage(rows: DataFrame, root: str, span: str = "month") -> None:
    """Bring the serving table below ``root`` up to date with ``rows``; those without account, day or load time are dropped.

    A partition spans a month, a week or a day. Shorter ones suit tables with many rows
    a day, as less is written again. A table keeps the span that it began with.
    """
    spark = rows.sparkSession
    rows = rows.where(" and ".join(f"{c} is not null" for c in [*KEYS, "loaded_at"]))
    rows = rows.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in STORED.split(", ")])
    start = F.date_trunc(span, "usage_date").cast("date")
    touched = [str(r["start"]) for r in rows.select(start.alias("start")).distinct().collect()]  # no more than the calendar has
    stored = stored_partitions(spark, root, TABLE, touched, STORED)
    merged = newest_version(stored.unionByName(rows), KEYS, VERSION)
    replace_partitions(merged.withColumn("span_start", start), root, TABLE, "span_start")


def upsert_query(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True, span: str = "month") -> StreamingQuery:
    """Start the upsert of a streaming usage DataFrame into the serving table below ``root``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, _: merge_usage(batch, root, span)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    """The serving table as stored: one row for each account and day; empty before the first batch."""
    if current_version(spark, root, TABLE) is None:
        return spark.createDataFrame([], STORED)
    return read_published(spark, root, TABLE, STORED)
