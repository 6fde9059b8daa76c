"""Keeping derived tables in a relational database that BI tools query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH = 10_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = DEFAULT_BATCH) -> None:
    """Write a table over JDBC in batched inserts, one connection per task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
