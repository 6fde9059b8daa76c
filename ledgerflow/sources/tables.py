"""Reading the stored tables and writing derived ones.

Tables are Parquet folders (or single Parquet files) named after the table
under one root. Derived tables are written to a fresh folder per run and read
back, which cuts the lineage (a lost executor recomputes from the written
files, not from the raw input) and lets readers switch to a finished table at
once instead of watching one being replaced in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.session import new_run_dir

SOURCE_SCHEMAS = {
    "wallet_raw": schemas.RAW,
    "ingestion_log": schemas.INGESTION_LOG,
    "landing_files": schemas.LANDING_FILES,
    "topic_records": schemas.TOPIC_RECORDS,
    "blocked_event_ids": schemas.BLOCKED_EVENT_IDS,
    "account_registry": schemas.ACCOUNT_REGISTRY,
    "wallet_requests": schemas.WALLET_REQUESTS,
}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<name>.parquet`` when that
    exists, else the folder ``<name>``. Spark's file system is asked, so remote
    roots work as well."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return f"{root.rstrip('/')}/{name}" + ".parquet" * there


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of a stored table with its declared column order and types."""
    df = spark.read.parquet(table_path(spark, root, name))
    ddl = SOURCE_SCHEMAS.get(name)
    if ddl is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType) for f in StructType.fromDDL(ddl)])


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must be new) and read it back."""
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in a fresh run folder and return the stored copy."""
    return write_table(df, f"{new_run_dir(spark, name)}/{name}")


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream: every file of it is one input of a
    streaming query, and files added later arrive in later micro-batches."""
    ddl = SOURCE_SCHEMAS[name]
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and "://" not in path and os.path.isfile(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
