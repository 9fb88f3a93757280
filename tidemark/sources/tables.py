"""Loading the input tables of one data folder under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import SCHEMAS, schema_of


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schema_of(name)).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scoped_scan(df: DataFrame, scope, cols: list[str] | None = None) -> DataFrame:
    """One scope's rows of a table with only the needed columns; both the filter
    and the projection reach the Parquet scan."""
    from tidemark.operators.relational import scoped
    rows = scoped(df, scope)
    return rows.select(*cols) if cols else rows


class Tables:
    """Lazily loaded input tables of one folder; each is read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.base_dir, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return sorted(SCHEMAS)
