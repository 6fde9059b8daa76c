"""A watch on transfers: an alert when one leg stays alone for too long.

The stream's state holds the first arrival of each side of every transfer. What a
micro-batch changes is written to a table of its own, and so are the transfers that
still wait for their other leg. Such a transfer has a deadline in arrival time; the
first batch that reaches it raises the alert and lets the transfer go.

There is no watermark: it would drop legs that are read late or out of order. Time
is the latest arrival that the stream has seen, so an idle topic raises nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import CREDIT, DEBIT
from ledgerflow.operators.parse import with_typed_fields
from ledgerflow.operators.silver import mark_blocked
from ledgerflow.streaming.topic_raw import as_raw

WAIT = timedelta(minutes=10)

MATCHED = "MATCHED"
LATE = "LATE"
WAITING = "WAITING"
MISSING_CREDIT = "MISSING_CREDIT"
MISSING_DEBIT = "MISSING_DEBIT"

TRANSFERS = "transfer_id STRING, first_debit_at TIMESTAMP_NTZ, first_credit_at TIMESTAMP_NTZ, latest TIMESTAMP_NTZ"
ALERTS = "transfer_id STRING, first_leg_at TIMESTAMP_NTZ, status STRING, raised_at TIMESTAMP_NTZ"


def first_arrivals(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """The first arrival of each side of every transfer; other records count for the
    latest arrival only, under a NULL transfer_id."""
    values = as_raw(records.where(F.col("record_value").isNotNull()))
    typed = mark_blocked(with_typed_fields(values), blocked)
    leg = (
        F.col("reject_reason").isNull() & ~F.col("_blocked") & (F.col("transaction_type") == "TRANSFER")
        & F.col("direction").isin(DEBIT, CREDIT) & (F.col("amount") > 0)
    )
    # Records without a value still move the time on.
    empty = records.where(F.col("record_value").isNull()).select(F.col("record_ts").alias("at"))
    legs = typed.select(
        F.when(leg, F.col("transfer_id")).alias("transfer_id"), "direction", F.col("loaded_at").alias("at")
    ).unionByName(empty, allowMissingColumns=True)
    side = {d: F.when(F.col("transfer_id").isNotNull() & (F.col("direction") == d), F.col("at")) for d in (DEBIT, CREDIT)}
    return legs.groupBy("transfer_id").agg(
        F.min(side[DEBIT]).alias("first_debit_at"), F.min(side[CREDIT]).alias("first_credit_at"),
        F.max("at").alias("latest"))


def _first_leg() -> Column:
    return F.coalesce("first_debit_at", "first_credit_at")


def _missing() -> Column:
    return F.when(F.col("first_debit_at").isNull(), MISSING_DEBIT).otherwise(MISSING_CREDIT)


def watch_transfers(records: DataFrame, blocked: DataFrame, path: str, checkpoint: str, wait: timedelta = WAIT,
                    available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Start the watch. Under ``path`` it keeps a folder for each micro-batch in
    ``transfers`` (what changed), ``waiting`` (with the time reached) and ``alerts``;
    a batch that is repeated after a stop replaces its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{path}/transfers/batch_id={batch_id}")
        changed = spark.read.schema(TRANSFERS).parquet(f"{path}/transfers/batch_id={batch_id}")
        before = f"{path}/waiting/batch_id={batch_id - 1}"
        waiting = spark.read.schema(TRANSFERS).parquet(before) if batch_id else spark.createDataFrame([], TRANSFERS)
        now = changed.select("latest").unionByName(waiting.select("latest")).agg(F.max("latest")).first()[0]
        one_leg = changed.where("transfer_id IS NOT NULL AND (first_debit_at IS NULL OR first_credit_at IS NULL)")
        still = waiting.join(changed.select("transfer_id"), "transfer_id", "left_anti").where("transfer_id IS NOT NULL")
        time = F.lit(None if now is None else now.isoformat(sep=" ")).cast("timestamp_ntz")
        due = F.coalesce(time - _first_leg() > F.lit(wait), F.lit(False))
        alone = still.unionByName(one_leg)
        alone.where(due).select(
            "transfer_id", _first_leg().alias("first_leg_at"), _missing().alias("status"), time.alias("raised_at")
        ).write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")
        clock = spark.range(1).select(time.alias("latest"))
        alone.where(~due).unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(
            f"{path}/waiting/batch_id={batch_id}")

    writer = first_arrivals(records, blocked).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every alert raised so far. A leg that arrives after its alert, or is read
    after it, shows in :func:`transfer_status`."""
    return spark.read.schema(ALERTS).parquet(f"{path}/alerts")


def transfer_status(spark: SparkSession, path: str, wait: timedelta = WAIT) -> DataFrame:
    """Each transfer seen so far: the first arrival of both sides and how it stands."""
    changes = spark.read.schema(TRANSFERS).parquet(f"{path}/transfers")
    now = changes.agg(F.max("latest").alias("now"))
    first = changes.where(F.col("transfer_id").isNotNull()).groupBy("transfer_id").agg(
        F.min("first_debit_at").alias("first_debit_at"), F.min("first_credit_at").alias("first_credit_at"))
    debit, credit, limit = F.col("first_debit_at"), F.col("first_credit_at"), F.lit(wait)
    status = (
        F.when((debit - credit <= limit) & (credit - debit <= limit), MATCHED)
        .when(debit.isNotNull() & credit.isNotNull(), LATE)
        .when(F.col("now") - _first_leg() <= limit, WAITING)
        .otherwise(_missing())
    )
    return first.join(F.broadcast(now), F.lit(True)).select(
        "transfer_id", "first_debit_at", "first_credit_at", status.alias("status"))
