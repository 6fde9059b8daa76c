"""Jobs over the landing area, the ingestion log and the topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import delivery
from ledgerflow.operators.requests import assign_direction as fill_direction
from ledgerflow.operators.requests import expand_transfers as split_transfers
from ledgerflow.session import configure, new_run_dir
from ledgerflow.sources import landing as LND
from ledgerflow.sources.raw_store import RawStore
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topic import decode_records, encode_events


def _tables(spark: SparkSession, root: str):
    configure(spark)
    return lambda name: read_table(spark, root, name)


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Tagged non-empty lines of the topic's data files in the landing listing."""
    return LND.scan_landing_table(_tables(spark, root)("landing_files"))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that are not one complete JSON value."""
    lines = LND.scan_landing_table(_tables(spark, root)("landing_files"))
    return lines.where(~LND.is_complete_json(F.col("line")))


def ingestion_log_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files and their first load time, derived from the raw table."""
    raw = _tables(spark, root)("wallet_raw")
    return raw.groupBy("file_name").agg(F.min("loaded_at").alias("processed_at"))


def unseen_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the landing listing whose exact key is not logged."""
    table = _tables(spark, root)
    store = RawStore(spark, new_run_dir(spark, "unseen"), seed_log=table("ingestion_log"))
    return store.eligible(table("landing_files")).select(
        "object_key", "last_modified",
        F.size(LND.non_empty_lines(F.col("body"))).cast("bigint").alias("line_count"),
    )


def landing_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Objects, data files, lines and bytes per landing day folder."""
    return LND.file_stats(_tables(spark, root)("landing_files"))


def default_load_time(landing: DataFrame) -> datetime:
    """Load time of a run when none is given: the newest object's modification
    time, so that a rerun over unchanged input is reproducible."""
    latest = landing.agg(F.max("last_modified")).first()[0]
    return latest if latest is not None else datetime(1970, 1, 1)


DRILL = "load stopped by the restart drill"


def incremental_ingest(spark: SparkSession, root: str, loaded_at: datetime | None = None,
                       on_error: str = "quarantine", store_path: str | None = None) -> DataFrame:
    """Load the unseen landing files into a raw store once each, logging
    every file and quarantining malformed lines; returns the appended rows.

    Runs that share a ``store_path`` load each file once between them; without
    one, the store is new."""
    table = _tables(spark, root)
    landing = table("landing_files")
    at = loaded_at or default_load_time(landing)
    path = store_path or new_run_dir(spark, "raw_store")
    store = RawStore(spark, path, seed_log=table("ingestion_log"))
    return store.load(landing, at, on_error=on_error)


def ingest_restart(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """Restart drill: a load is stopped while writing, restarted, then run once
    more with nothing new. Returns every raw row added across the attempts,
    which must equal one uninterrupted load."""
    table = _tables(spark, root)
    landing = table("landing_files")
    at = loaded_at or default_load_time(landing)
    store = RawStore(spark, new_run_dir(spark, "raw_store"), seed_log=table("ingestion_log"))
    victim = store.eligible(landing).agg(F.max("object_key")).first()[0]
    if victim is not None:
        stop = F.raise_error(F.lit(DRILL)).cast("string")
        broken = landing.withColumn("body", F.when(F.col("object_key") == victim, stop).otherwise(F.col("body")))
        try:
            store.load(broken, at)
        except Exception as error:
            if DRILL not in str(error):
                raise
    store.load(landing, at)
    store.load(landing, at)
    return store.raw().select("file_name", "line_no", "raw_payload")


def event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Topic records as text keys and unparsed payloads."""
    return decode_records(_tables(spark, root)("topic_records"))


def event_encode(spark: SparkSession, root: str) -> DataFrame:
    """Transaction requests serialised as keyed JSON messages."""
    return encode_events(_tables(spark, root)("wallet_requests"))


def assign_direction(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a missing direction filled from their type."""
    return fill_direction(_tables(spark, root)("wallet_requests"))


def expand_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfer requests as a debit leg and a credit leg."""
    return split_transfers(_tables(spark, root)("wallet_requests"))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: counts, tombstones, keyless records, offsets and gaps."""
    records = _tables(spark, root)("topic_records")
    stats = records.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("record_value").isNull()).cast("bigint").alias("tombstones"),
        F.count_if(F.col("record_key").isNull()).cast("bigint").alias("null_keys"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    return stats.select(
        "kafka_partition", "records", "tombstones", "null_keys", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("bigint")
        .alias("offset_gaps"),
        "first_ts", "last_ts",
    )


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each event of the topic has come: landing files, raw table."""
    table = _tables(spark, root)
    lines = LND.scan_landing_table(table("landing_files"))
    return delivery.delivery_audit(table("topic_records"), lines, table("wallet_raw"))
