"""The append-only journal: each change of the ledger as rows of its own.

A later load can bring an earlier copy of an id, which then takes the accepted
one's place. The ledger shows only the result; the journal books the change, as a
counter-entry for the old posting and a new posting.

No ledger is built for each day. An id's accepted copy is the smallest one in copy
order, so a running minimum over its load days tells on which days it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT, signed
from ledgerflow.operators.silver import CLEAN, classify, mark_blocked
from ledgerflow.schemas import MONEY

POSTING = "POSTING"
REVERSAL = "REVERSAL"

VALUES = ["account_id", "amount", "direction", "transfer_id", "event_time"]
COLUMNS = ["booked_on", "transaction_id", "entry_kind", *VALUES]


def _row(kind: str, entry: Column, amount: Column, direction: Column) -> Column:
    own = {"amount": amount, "direction": direction}
    return F.struct(F.lit(kind).alias("entry_kind"), *[own.get(c, entry[c]).alias(c) for c in VALUES])


def journal(typed: DataFrame, blocked_ids: DataFrame | None = None) -> DataFrame:
    """Postings and reversals by the day of the load that brought them.

    Up to any day, they add up to the ledger of the rows loaded until then.
    NULL ids are one id. A blocked id never has entries. The copies of an id that
    one day brings are reduced to the earliest before they are shuffled, so an id has
    at most one row a day.
    """
    rows = mark_blocked(typed, blocked_ids).where(~F.col("_blocked"))
    judged = classify(rows.withColumn("occurrence_rank", F.lit(1)))
    entry = F.when(F.col("error_code") == CLEAN, F.struct(
        "account_id", signed(F.col("amount"), F.col("direction")).alias("amount"), "direction", "transfer_id",
        F.col("transaction_at").alias("event_time")))
    copy = F.struct(F.col("transaction_at").isNull(), "transaction_at", "loaded_at", "file_name", "line_no", entry.alias("entry"))
    first = judged.groupBy("transaction_id", F.to_date("loaded_at").alias("booked_on")).agg(F.min(copy).alias("copy"))
    days = Window.partitionBy("transaction_id").orderBy("booked_on")
    accepted = first.withColumn("new", F.min("copy").over(days)["entry"]).withColumn("old", F.lag("new").over(days))
    changed = accepted.where(~F.col("new").eqNullSafe(F.col("old")))
    new, old = F.col("new"), F.col("old")
    swapped = F.when(old["direction"] == CREDIT, DEBIT).when(old["direction"] == DEBIT, CREDIT).otherwise(old["direction"])
    booked = F.array(
        F.when(old.isNotNull(), _row(REVERSAL, old, (-old["amount"]).cast(MONEY), swapped)),
        F.when(new.isNotNull(), _row(POSTING, new, new["amount"], new["direction"])),
    )
    return changed.select(
        "booked_on", "transaction_id", F.inline(F.filter(booked, lambda x: x.isNotNull()))).select(*COLUMNS)
