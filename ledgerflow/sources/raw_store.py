"""The append-only raw table and its ingestion log, committed together.

A load writes its raw rows, its log rows (one per file taken) and its
quarantined lines in one Spark write to a folder of its own, partitioned by
``record_kind``. Spark adds the marker ``_SUCCESS`` when all of it is in place,
and readers pass over folders without it, so a load counts as a whole or not
at all. A rerun compares against the committed log and adds nothing already
loaded. Streamed loads lie in the folder ``stream`` beside the others.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.clock import wall_clock
from ledgerflow.sources.landing import TOPIC, SUFFIX, is_complete_json, is_data_key, tagged_lines
from ledgerflow.sources.warehouse import committed_folders, file_system

RAW = "raw"
LOG = "log"
QUARANTINE = "quarantine"
STREAM = "stream"

STORE_COLUMNS = ["file_name", "line_no", "raw_payload", "loaded_at", "record_kind"]


class MalformedInput(RuntimeError):
    """A landing line is not a complete JSON value and the load is strict."""


class RawStore:
    """Raw rows, log entries and quarantined lines under one folder."""

    def __init__(self, spark: SparkSession, path: str, seed_log: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed_log = seed_log

    def _folders(self) -> list[str]:
        """The folders of committed loads, and that of streamed ones."""
        fs, stream = file_system(self.spark, f"{self.path}/{STREAM}")
        return self.loads() + [stream.toString()] * fs.exists(stream)

    def loads(self) -> list[str]:
        """The folders of committed loads."""
        return committed_folders(self.spark, self.path, "load-")

    def _kind(self, kind: str, folders: list[str] | None = None) -> DataFrame:
        schema = schemas.RAW + ", record_kind STRING"
        # One read for each folder: a stream's own log of its files is heeded only so.
        parts = [self.spark.read.schema(schema).parquet(x) for x in folders or self._folders()]
        rows = reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], schema))
        return rows.where(F.col("record_kind") == kind)

    def raw(self, folders: list[str] | None = None) -> DataFrame:
        """Raw rows of all loads, or of those in ``folders``."""
        return self._kind(RAW, folders).select(*schemas.columns(schemas.RAW))

    def quarantined(self) -> DataFrame:
        return self._kind(QUARANTINE).select(
            "file_name", "line_no", F.col("raw_payload").alias("line"), "loaded_at"
        )

    def log(self) -> DataFrame:
        """Files already loaded: the seed log plus every committed load."""
        mine = self._kind(LOG).select("file_name", F.col("loaded_at").alias("processed_at"))
        if self.seed_log is None:
            return mine
        return self.seed_log.select("file_name", "processed_at").unionByName(mine)

    def eligible(self, landing: DataFrame, name_contains: str = TOPIC,
                 suffix: str = SUFFIX) -> DataFrame:
        """Data files of the listing whose whole key is not in the log,
        whatever their modification time."""
        files = landing.where(is_data_key(F.col("object_key"), name_contains, suffix))
        logged = self.log().select(F.col("file_name").alias("object_key")).distinct()
        return files.join(logged, "object_key", "left_anti")

    def load(self, landing: DataFrame, loaded_at: datetime, on_error: str = "quarantine",
             name_contains: str = TOPIC, suffix: str = SUFFIX) -> DataFrame:
        """Append new files as :meth:`append` does, and return the raw rows of this load."""
        return self.raw([self.append(landing, loaded_at, on_error, name_contains, suffix)])

    def adopt(self, raw: DataFrame, log: DataFrame) -> None:
        """Take in raw rows and log entries from elsewhere, as a load of their own."""
        kept = raw.select(*schemas.columns(schemas.RAW), F.lit(RAW).alias("record_kind"))
        entries = log.select("file_name", F.col("processed_at").alias("loaded_at"), F.lit(LOG).alias("record_kind"))
        self._write(kept.unionByName(entries, allowMissingColumns=True))

    def _write(self, rows: DataFrame) -> str:
        folder = f"{self.path}/load-{uuid.uuid4().hex}"
        rows.select(*STORE_COLUMNS).write.partitionBy("record_kind").option("compression", "zstd").parquet(folder)
        return folder

    def count(self, kind: str, folders: list[str] | None = None) -> int:
        """How many raw rows, log entries or quarantined lines there are."""
        return self._kind(kind, folders).count()

    def append(self, landing: DataFrame, loaded_at: datetime, on_error: str = "quarantine",
               name_contains: str = TOPIC, suffix: str = SUFFIX) -> str:
        """Append the lines of every eligible file, log each file once, and
        quarantine (or, with ``on_error="fail"``, refuse) malformed lines.
        Returns the folder of this load.
        """
        if on_error not in ("quarantine", "fail"):
            raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
        stamp = wall_clock(loaded_at)
        files = self.eligible(landing, name_contains, suffix)
        lines = tagged_lines(files).withColumn("_ok", is_complete_json(F.col("line")))
        if on_error == "fail":
            bad = lines.where(~F.col("_ok")).select("file_name", "line_no").first()
            if bad is not None:
                raise MalformedInput(f"malformed line {bad[1]} in {bad[0]}")
        rows = lines.select(
            "file_name", "line_no", F.col("line").alias("raw_payload"),
            stamp.alias("loaded_at"),
            F.when(F.col("_ok"), F.lit(RAW)).otherwise(F.lit(QUARANTINE)).alias("record_kind"),
        )
        log_rows = files.select(
            F.col("object_key").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("string").alias("raw_payload"), stamp.alias("loaded_at"),
            F.lit(LOG).alias("record_kind"),
        )
        return self._write(rows.unionByName(log_rows))
