"""Published refreshes of the derived tables.

A refresh writes every table into a new folder ``<root>/refresh-<stamp>/``
and writes its summary table last; the summary is the commit marker. Readers
resolve the newest folder that has a summary, so they see either the previous
complete refresh or the new complete one, never a half-replaced table.
Nothing is overwritten in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

SUMMARY = "_summary"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """The folders under ``root`` whose name starts with ``prefix`` and that Spark
    has written to the end, by name."""
    fs, path = file_system(spark, root)
    found = [x.getPath() for x in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(x.toString() for x in found
                  if x.getName().startswith(prefix) and fs.exists(x.suffix("/_SUCCESS")))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_refresh(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/refresh-{stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, refresh: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{refresh}/{name}"
        # Ids are half of each table, and only this codec makes them smaller.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, refresh: str, summary: DataFrame) -> DataFrame:
        """Publish a refresh by writing its summary, then point the session's
        views at its tables."""
        stored = self.write(refresh, SUMMARY, summary.coalesce(1))
        for name in self.tables(refresh):
            self.spark.read.parquet(f"{refresh}/{name}").createOrReplaceTempView(name)
        return stored

    def tables(self, refresh: str) -> list[str]:
        fs, path = file_system(self.spark, refresh)
        return sorted(
            s.getPath().getName() for s in fs.listStatus(path)
            if s.isDirectory() and not s.getPath().getName().startswith("_")
        )

    def latest(self) -> str | None:
        """The newest committed refresh folder, or None."""
        fs, path = file_system(self.spark, self.root)
        if not fs.exists(path):
            return None
        done = [
            s.getPath().toString() for s in fs.listStatus(path)
            if s.isDirectory() and s.getPath().getName().startswith("refresh-")
            and fs.exists(s.getPath().suffix("/" + SUMMARY))
        ]
        return max(done) if done else None

    def read(self, name: str, refresh: str | None = None) -> DataFrame:
        where = refresh or self.latest()
        if where is None:
            raise FileNotFoundError(f"no committed refresh under {self.root}")
        return self.spark.read.parquet(f"{where}/{name}")
