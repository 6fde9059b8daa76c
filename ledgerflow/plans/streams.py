"""Streaming jobs over the topic, run to completion over the retained records.

Each job starts an ``availableNow`` streaming query reading the topic-records
table as a stream, waits for it to drain, restarts it from its checkpoint
(which must add nothing) and returns the result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.context import Tables
from ledgerflow.session import configure, new_run_dir
from ledgerflow.sources.landing import all_lines, scan_landing_dir
from ledgerflow.sources.raw_store import RawStore
from ledgerflow.sources.tables import materialize, read_table, stream_table
from ledgerflow.streaming import aggregates, transfer_alerts
from ledgerflow.streaming import live_balances as live
from ledgerflow.streaming.file_ingest import ingest_landing
from ledgerflow.streaming.topic_landing import land_records, landing_folder
from ledgerflow.streaming.topic_raw import read_raw, stream_to_raw

FILES_PER_TRIGGER = 100


def _records(spark: SparkSession, root: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    configure(spark)
    return stream_table(spark, root, "topic_records", files_per_trigger)


def run_twice(start) -> None:
    """Run a query to the end, then once more from its checkpoint."""
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def land_topic_to_files(spark: SparkSession, root: str) -> DataFrame:
    """Topic values landed as JSON-lines files in arrival-day folders."""
    run = new_run_dir(spark, "landing")
    run_twice(lambda: land_records(_records(spark, root), f"{run}/bucket", f"{run}/checkpoint"))
    return scan_landing_dir(
        spark, f"{run}/bucket", suffix=".txt", folder=landing_folder(f"{run}/bucket"), lines=all_lines
    ).select(
        F.col("file_name").alias("object_key"), "line_no", "line"
    )


def stream_landing_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Topic records landed as files, then loaded from the landing folder by
    the file-stream ingest (each file once; raw, log and quarantine in one
    commit per micro-batch). Returns the raw rows, after a second ingest run
    that must add nothing."""
    run = new_run_dir(spark, "landing_to_raw")
    bucket = f"{run}/bucket"
    run_twice(lambda: land_records(_records(spark, root), bucket, f"{run}/land_checkpoint"))
    run_twice(lambda: ingest_landing(
        spark, bucket, f"{run}/store", f"{run}/ingest_checkpoint", suffix=".txt"))
    return RawStore(spark, f"{run}/store").raw()


def stream_topic_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after streaming every retained topic record into it."""
    run = new_run_dir(spark, "topic_raw")
    run_twice(lambda: stream_to_raw(
        _records(spark, root), f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint"))
    return read_raw(spark, f"{run}/raw")


def streaming_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events, volume and distinct ids per type, by event time."""
    run = new_run_dir(spark, "hourly_volume")
    run_twice(lambda: aggregates.hourly_volume_stream(
        _records(spark, root), f"{run}/partials", f"{run}/checkpoint"))
    return aggregates.hourly_volume_report(spark, f"{run}/partials")


def streaming_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct keys and highest offset per arrival hour."""
    run = new_run_dir(spark, "arrival_counts")
    run_twice(lambda: aggregates.arrival_counts_stream(
        _records(spark, root), f"{run}/partials", f"{run}/checkpoint"))
    return aggregates.arrival_counts_report(spark, f"{run}/partials")


def stream_transfer_alerts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How each transfer stands once the watch has read all retained records; the
    alerts that it raised on the way are under ``path``."""
    run = new_run_dir(spark, "transfer_alerts")
    path = path or f"{run}/watch"
    blocked = read_table(spark, root, "blocked_event_ids")
    run_twice(lambda: transfer_alerts.watch_transfers(_records(spark, root), blocked, path, f"{run}/checkpoint"))
    return transfer_alerts.transfer_status(spark, path)


def live_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account's balance from the raw table, and with the topic's records."""
    run = new_run_dir(spark, "live_balances")
    t = Tables(spark, root)
    history = materialize(spark, live.accepted(live.copies(t.typed(), t.blocked)), "accepted-copies")
    # Each micro-batch reads the history, so all retained records come in one.
    run_twice(lambda: live.follow_topic(
        _records(spark, root, None), history, t.blocked, f"{run}/changes", f"{run}/checkpoint"))
    return live.balances(spark, live.totals(history), f"{run}/changes")
