"""Streaming topic records straight into the append-only raw table.

Each micro-batch stamps its rows with one load time, appends the records
whose value is one complete JSON value to the raw table and sends the others
to a quarantine table; tombstones are skipped. Both writes of a batch go to
folders named by the batch id and replace what an earlier attempt of the
same batch left there, so a restart after a stop repeats nothing and, with
the source offsets in the checkpoint, loses nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.clock import wall_clock
from ledgerflow.sources.landing import TOPIC, is_complete_json


def record_file_name(topic: str = TOPIC):
    """Raw file name of a topic record: ``<topic>+<partition>+<offset>``."""
    return F.concat(
        F.lit(topic + "+"), F.col("kafka_partition").cast("string"), F.lit("+"),
        F.col("kafka_offset").cast("string"),
    )


def as_raw(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Topic records as raw rows, loaded when they arrived."""
    return records.select(
        record_file_name(topic).alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
        F.col("record_value").alias("raw_payload"), F.col("record_ts").alias("loaded_at"))


def _write_batch(raw_path: str, quarantine_path: str, topic: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
        # Two writes read the batch; keep it (spilling to disk if need be)
        # rather than reading the source twice.
        values = batch.where(F.col("record_value").isNotNull()).withColumn(
            "_ok", is_complete_json(F.col("record_value"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        values.where(F.col("_ok")).select(
            record_file_name(topic).alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
            F.col("record_value").alias("raw_payload"),
            wall_clock(loaded_at).alias("loaded_at"),
        ).write.mode("overwrite").parquet(f"{raw_path}/batch_id={batch_id}")
        values.where(~F.col("_ok")).select(
            "kafka_partition", "kafka_offset", F.col("record_value").alias("value"),
            wall_clock(loaded_at).alias("loaded_at"),
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        values.unpersist()

    return write


def stream_to_raw(records: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
                  topic: str = TOPIC, available_now: bool = True,
                  interval: str = "60 seconds") -> StreamingQuery:
    """Start the topic-to-raw query."""
    writer = records.writeStream.foreachBatch(_write_batch(raw_path, quarantine_path, topic)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_raw(spark, raw_path: str) -> DataFrame:
    """The raw table written by :func:`stream_to_raw`."""
    return spark.read.schema(
        "file_name STRING, line_no BIGINT, raw_payload STRING, loaded_at TIMESTAMP_NTZ"
    ).parquet(raw_path).select("file_name", "line_no", "raw_payload", "loaded_at")
