"""The signed ledger and the balances derived from it.

Balances are the sum of signed amounts up to a time. Daily balances are built
from per-(account, day) sums first, so the running-sum window sees at most one
row per account and day, never the raw entries of a busy account.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.clock import wall_clock
from ledgerflow.functions.money import signed, total
from ledgerflow.operators.running import accumulate, hours
from ledgerflow.schemas import TOTAL


def ledger_entries(valid: DataFrame) -> DataFrame:
    """One signed entry per valid transaction; ``entry_id`` is the transaction id."""
    return valid.select(
        F.col("transaction_id").alias("entry_id"),
        "transaction_id",
        "account_id",
        signed(F.col("amount"), F.col("direction")).alias("amount"),
        "direction",
        "transfer_id",
        F.col("transaction_at").alias("event_time"),
    )


def daily_net_change(ledger: DataFrame) -> DataFrame:
    """Net signed change per account and calendar day of event time."""
    return ledger.groupBy("account_id", F.to_date("event_time").alias("snapshot_date")).agg(
        total(F.col("amount")).alias("daily_net_change")
    )


def balance_snapshots(ledger: DataFrame, computed_at: datetime | str | Column) -> DataFrame:
    """Sparse end-of-day balance per account, for each day with entries.

    The running sum orders days ascending with the NULL day last, so the row of
    entries without a time holds the account's final balance.
    """
    daily = daily_net_change(ledger)
    running = (
        Window.partitionBy("account_id")
        .orderBy(F.col("snapshot_date").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balances = daily.withColumn("end_of_day_balance", F.sum("daily_net_change").over(running).cast(TOTAL))
    # The ids are made after the rows are shuffled.
    return balances.select(
        F.concat(
            F.col("account_id"), F.lit("_"),
            F.coalesce(F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit("")),
        ).alias("snapshot_id"),
        "account_id",
        "snapshot_date",
        "end_of_day_balance",
        wall_clock(computed_at).alias("computed_at"),
    )


def balance_as_of(ledger: DataFrame, at: datetime | str | Column) -> DataFrame:
    """Each account's balance from its entries with ``event_time <= at``."""
    return (
        ledger.where(F.col("event_time") <= wall_clock(at))
        .groupBy("account_id")
        .agg(total(F.col("amount")).alias("current_balance"))
    )


def unsigned_ledger(ledger: DataFrame) -> DataFrame:
    """The documented form: a positive amount beside the signed one."""
    return ledger.select(
        "entry_id", "account_id", "direction",
        F.abs("amount").cast(schemas.MONEY).alias("amount"),
        F.col("amount").alias("signed_amount"),
        "event_time",
    )


def balance_audit_trail(valid: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Every ledger entry in its account's order, with the balance after it and
    the file and line it came from.

    Entries are ordered by event time (NULL last), then transaction id in
    code-point order. ``heavy`` names the accounts with too many entries for
    one task (see :func:`ledgerflow.operators.running.heavy_keys`).
    """
    entries = valid.select(
        "account_id", "transaction_id", "transaction_type", F.col("transaction_at").alias("event_time"),
        signed(F.col("amount"), F.col("direction")).alias("amount"), "file_name", "line_no", "loaded_at",
    )
    order = [F.col("event_time").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    numbered = accumulate(
        entries, ["account_id"], order, hours(F.col("event_time")),
        {"entry_no": F.lit(1).cast("bigint"), "balance_after": F.col("amount")}, heavy=heavy)
    return numbered.select(
        "account_id", "entry_no", "transaction_id", "transaction_type", "event_time", "amount",
        F.col("balance_after").cast(TOTAL), "file_name", "line_no", "loaded_at",
    )
