"""The event topic: keyed JSON messages.

Records are (key, value) pairs of text. ``read_topic`` and ``write_topic``
use Spark's Kafka connector when it is on the classpath; the retained-records
table (``topic_records``) has the same shape and feeds the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.requests import assign_direction, expand_transfers

ADJUSTMENT = "ADJUSTMENT"


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records as text key and payload, unparsed and unchanged;
    tombstones (NULL values) and malformed text are kept."""
    return records.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.col("record_key").cast("string").alias("key"),
        F.col("record_value").cast("string").alias("payload"),
        F.col("record_ts").cast("timestamp_ntz").alias("record_ts"),
    )


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a UTC wall-clock time with a trailing Z; fractions of
    a second appear, as six digits, only when they are non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
                 F.lit("Z"))
    )


def encode_events(requests: DataFrame) -> DataFrame:
    """Transaction requests as topic messages (record_key, record_value).

    Directions are filled from the type where missing; a transfer becomes a
    debit and a credit leg. Every payload key is written, NULLs included; the
    two audit keys appear only on adjustments.
    """
    directed = assign_direction(requests, keep_all=True)
    transfers = expand_transfers(directed).select(
        "event_id", "account_id", "customer_id", F.lit("TRANSFER").alias("txn_type"),
        "amount", "direction", F.lit(None).cast("string").alias("ref_txn_id"), "transfer_id",
        "requested_at", F.lit(None).cast("string").alias("admin_id"),
        F.lit(None).cast("string").alias("audit_reason"),
    )
    singles = directed.where(~F.coalesce(F.col("txn_type") == "TRANSFER", F.lit(False))).select(
        F.col("request_id").alias("event_id"), "account_id", "customer_id", "txn_type",
        "amount", "direction", "ref_txn_id", "transfer_id", "requested_at", "admin_id",
        "audit_reason",
    )
    messages = singles.unionByName(transfers)
    common = [
        F.col("event_id"), F.col("account_id"), F.col("customer_id"), F.col("txn_type"),
        F.col("amount"), F.col("direction"), F.col("ref_txn_id"), F.col("transfer_id"),
        iso_utc(F.col("requested_at")).alias("event_time"),
    ]
    keep_nulls = {"ignoreNullFields": "false"}
    plain = F.to_json(F.struct(*common), keep_nulls)
    audited = F.to_json(F.struct(*common, F.col("admin_id"), F.col("audit_reason")), keep_nulls)
    return messages.select(
        F.col("event_id").alias("record_key"),
        F.when(F.col("txn_type") == ADJUSTMENT, audited).otherwise(plain).alias("record_value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Records of a Kafka topic as ``topic_records`` columns (needs the
    Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic).option("startingOffsets", "earliest").load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("record_ts"),
    )


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (record_key, record_value) messages to a Kafka topic."""
    (
        messages.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
        .write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).save()
    )
