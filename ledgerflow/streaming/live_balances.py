"""Current balances from loaded history and the topic, each event posted once.

For every transaction id the stream keeps the copy that the ledger accepts: the
earliest one, whichever order the copies are read in. An id that is new to the
stream starts from its copy in the loaded history, which is joined to the records;
so the state grows with the records, not with the history. When an earlier copy
arrives, the old one's posting is taken back. Each micro-batch adds what it changes,
summed by account, to a table of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerflow.functions.money import signed
from ledgerflow.operators.parse import with_typed_fields
from ledgerflow.operators.silver import CLEAN, classify, mark_blocked
from ledgerflow.schemas import TOTAL
from ledgerflow.streaming.topic_raw import as_raw

COPY = "place STRING, account_id STRING, cents BIGINT"
CHANGES = "account_id STRING, cents BIGINT, amounts BIGINT, entries BIGINT"
TOTALS = "account_id STRING, cents DECIMAL(38,0), amounts BIGINT, entries BIGINT"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _sortable(number: Column) -> Column:
    """Text that sorts as the number does."""
    return F.lpad((number + F.lit(10**18)).cast("string"), 19, "0")


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp_ltz"))


def copies(typed: DataFrame, blocked: DataFrame) -> DataFrame:
    """The place of each typed row among the copies of its id, and what it would post.

    A row that would not be valid has no account_id. Blocked ids are left out.
    """
    rows = mark_blocked(typed, blocked).where(~F.col("_blocked"))
    judged = classify(rows.withColumn("occurrence_rank", F.lit(1)))
    at = F.col("transaction_at")
    place = F.concat(
        F.when(at.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), _sortable(_micros(at)))),
        _sortable(_micros(F.col("loaded_at"))), "file_name", F.lit("\0"), _sortable(F.col("line_no")))
    clean = F.col("error_code") == CLEAN
    return judged.select(
        F.coalesce(F.concat(F.lit("="), "transaction_id"), F.lit("")).alias("id"), place.alias("place"),
        F.when(clean, F.col("account_id")).alias("account_id"),
        F.when(clean, signed(F.col("amount"), F.col("direction")) * 100).cast("bigint").alias("cents"))


def accepted(rows: DataFrame) -> DataFrame:
    """The copy of each id that the ledger takes: one row an id."""
    return rows.groupBy("id").agg(F.min(F.struct("place", "account_id", "cents")).alias("c")).select("id", "c.*")


def totals(posted: DataFrame) -> DataFrame:
    """Accepted copies as sums by account: cents, how many amounts, how many entries."""
    return posted.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum(F.col("cents").cast("decimal(20,0)")).cast("decimal(38,0)").alias("cents"),
        F.count("cents").alias("amounts"), F.count(F.lit(1)).alias("entries"))


class AcceptedCopy(StatefulProcessor):
    """Keeps the earliest copy of an id, and tells how a new one changes the balances."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.copy = handle.getValueState("copy", COPY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = stored = None
        for row in rows:
            if new is None or row["place"] < new[0]:
                new = row["place"], row["account_id"], row["cents"]
                stored = row["stored_place"], row["stored_account_id"], row["stored_cents"]
        old = self.copy.get() or (stored if stored[0] is not None else None)
        if old is not None and old[0] <= new[0]:
            return
        self.copy.update(new)
        for copy, sign in ((old, -1), (new, 1)):
            if copy is not None and copy[1] is not None:
                amount = copy[2]
                yield Row(account_id=copy[1], cents=sign * (amount or 0), amounts=sign * (amount is not None), entries=sign)

    def close(self) -> None:
        pass


def follow_topic(records: DataFrame, history: DataFrame, blocked: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Start adding topic records to the balances of ``history`` (accepted copies).

    Changes go to a folder under ``path`` for each micro-batch, which a repeated
    batch replaces. They are changes of ``history``, so it stays the same as long as
    the checkpoint. Each micro-batch reads it once.
    """
    typed = with_typed_fields(as_raw(records.where(F.col("record_value").isNotNull())))
    new = copies(typed.where(F.col("reject_reason").isNull()), blocked)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("account_id").agg(
            F.sum(F.col("cents").cast("decimal(20,0)")).cast("decimal(38,0)").alias("cents"),
            F.sum("amounts").alias("amounts"), F.sum("entries").alias("entries"),
        ).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    stored = history.select("id", *[F.col(name).alias(f"stored_{name}") for name in ("place", "account_id", "cents")])
    changes = new.join(stored, "id", "left").groupBy("id").transformWithState(
        statefulProcessor=AcceptedCopy(), outputStructType=CHANGES, outputMode="Update", timeMode="None")
    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    # The state outgrows memory, and only this store keeps values by name.
    conf = records.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, before)


def balances(spark: SparkSession, stored: DataFrame, path: str) -> DataFrame:
    """Each account's balance from history alone (``stored``, see :func:`totals`) and
    with everything the stream has read."""
    def money(cents: Column, amounts: Column) -> Column:
        return F.when(amounts > 0, (cents / 100).cast(TOTAL))

    changes = spark.read.schema(TOTALS).parquet(path).drop("batch_id")
    marked = stored.withColumn("history", F.lit(True)).unionByName(changes.withColumn("history", F.lit(False)))
    both = marked.groupBy("account_id").agg(*[
        F.sum(F.when(F.col("history") | F.lit(live), F.col(name))).alias(f"{prefix}_{name}")
        for prefix, live in (("stored", False), ("live", True)) for name in ("cents", "amounts", "entries")])
    return both.where("stored_entries > 0 OR live_entries > 0").select(
        "account_id", money(F.col("stored_cents"), F.col("stored_amounts")).alias("stored_balance"),
        money(F.col("live_cents"), F.col("live_amounts")).alias("live_balance"))
