"""Landing topic records as newline-delimited JSON files.

Each record value becomes one line of a text file under
``topics/<topic>/year=YYYY/month=MM/day=dd/``, the folder of its arrival day
in UTC (the broker time, never the event time inside the value). A file
holds at most ``max_records`` lines. The file sink's commit log and the
query checkpoint make a restart resume where it stopped, with no record lost
or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.landing import TOPIC

MAX_RECORDS_PER_FILE = 10


def landing_folder(sink_root: str, topic: str = TOPIC) -> str:
    return f"{sink_root.rstrip('/')}/topics/{topic}"


def land_records(records: DataFrame, sink_root: str, checkpoint: str, topic: str = TOPIC,
                 max_records: int = MAX_RECORDS_PER_FILE, available_now: bool = True,
                 interval: str = "60 seconds") -> StreamingQuery:
    """Start the landing query over a stream of topic records. Tombstones
    (NULL values) land nowhere; malformed values land unchanged."""
    lines = records.where(F.col("record_value").isNotNull()).select(
        F.col("record_value").alias("value"),
        F.date_format("record_ts", "yyyy").alias("year"),
        F.date_format("record_ts", "MM").alias("month"),
        F.date_format("record_ts", "dd").alias("day"),
    )
    writer = (
        lines.writeStream.format("text")
        .partitionBy("year", "month", "day")
        .option("maxRecordsPerFile", str(max_records))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start(landing_folder(sink_root, topic))
