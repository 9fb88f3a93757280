"""Spark session settings suited to these jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time from measured sizes, and splits skewed join
# partitions; UTC keeps date arithmetic on timestamps stable across hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored outputs and stream checkpoints.

    Taken from ``spark.tidemark.store.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir``, else from the SQL warehouse folder.
    """
    conf = spark.conf
    root = conf.get("spark.tidemark.store.dir", None)
    if not root:
        root = conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.sparkContext.getCheckpointDir()
        if root:
            root = root.rstrip("/") + "/tidemark"
    if not root:
        root = conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidemark"
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage, in the checkpoint folder that all
    executors share or, if there is none, in one below the store."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{store_root(spark)}/checkpoints")
    return df.checkpoint()
