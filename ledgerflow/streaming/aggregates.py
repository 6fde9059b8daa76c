"""Streaming counts over the topic that keep every late record.

A windowed streaming aggregation with a watermark would drop records that
arrive after the watermark, and without one its state grows forever inside
the query. Instead each micro-batch is reduced to partial aggregates keyed by
(window, id) and appended, under a folder named by its batch id, to a
partials table; a restart that replays a batch replaces that batch's
partials. The report is a batch roll-up of the partials, so a record that
arrives days late still lands in its window, and the exact distinct counts
come from the (window, id) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.parse import with_typed_fields
from ledgerflow.schemas import TOTAL


def _partials_query(records: DataFrame, reduce_batch, partials_path: str, checkpoint: str,
                    available_now: bool, interval: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def _hourly_partials(batch: DataFrame) -> DataFrame:
    raw_like = batch.where(F.col("record_value").isNotNull()).select(
        F.lit("").alias("file_name"), F.col("kafka_offset").alias("line_no"),
        F.col("record_value").alias("raw_payload"), F.col("record_ts").alias("loaded_at"),
    )
    typed = with_typed_fields(raw_like).where(F.col("reject_reason").isNull())
    return typed.groupBy(
        F.date_trunc("hour", "transaction_at").cast("timestamp_ntz").alias("event_hour"),
        "transaction_type", "transaction_id",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("amount").cast(TOTAL).alias("volume"),
    )


def hourly_volume_stream(records: DataFrame, partials_path: str, checkpoint: str,
                         available_now: bool = True, interval: str = "60 seconds"
                         ) -> StreamingQuery:
    """Start the query that keeps hourly partials of typed topic records."""
    return _partials_query(records, _hourly_partials, partials_path, checkpoint,
                           available_now, interval)


def hourly_volume_report(spark: SparkSession, partials_path: str) -> DataFrame:
    """Events, unsigned volume and distinct ids per event hour and type."""
    partials = spark.read.schema(
        "event_hour TIMESTAMP_NTZ, transaction_type STRING, transaction_id STRING, "
        "events BIGINT, volume DECIMAL(38,2)"
    ).parquet(partials_path)
    return partials.groupBy("event_hour", "transaction_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("volume").cast(TOTAL).alias("volume"),
        F.count_distinct("transaction_id").cast("bigint").alias("distinct_ids"),
    )


def _arrival_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy(
        F.date_trunc("hour", "record_ts").cast("timestamp_ntz").alias("window_start"),
        "record_key",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.max("kafka_offset").alias("max_offset"),
    )


def arrival_counts_stream(records: DataFrame, partials_path: str, checkpoint: str,
                          available_now: bool = True, interval: str = "60 seconds"
                          ) -> StreamingQuery:
    """Start the query that keeps per-arrival-hour partials of topic records."""
    return _partials_query(records, _arrival_partials, partials_path, checkpoint,
                           available_now, interval)


def arrival_counts_report(spark: SparkSession, partials_path: str) -> DataFrame:
    """Records (tombstones included), distinct keys and the highest offset per
    whole arrival hour."""
    partials = spark.read.schema(
        "window_start TIMESTAMP_NTZ, record_key STRING, records BIGINT, max_offset BIGINT"
    ).parquet(partials_path)
    return partials.groupBy("window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count_distinct("record_key").cast("bigint").alias("distinct_keys"),
        F.max("max_offset").cast("bigint").alias("max_offset"),
    )
