"""Transaction requests before they become topic events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT

CREDIT_TYPES = ["TOPUP", "REFUND"]
# Suffix of the event id of a transfer's credit leg; the debit leg keeps the
# request id.
CREDIT_LEG_SUFFIX = "_CR"


def assign_direction(requests: DataFrame, keep_all: bool = False) -> DataFrame:
    """Fill a missing direction from the type: TOPUP and REFUND credit, any
    other type (lower-case and unknown ones included) debit. A given
    direction is kept exactly."""
    derived = F.when(F.col("txn_type").isin(*CREDIT_TYPES), F.lit(CREDIT)).otherwise(F.lit(DEBIT))
    filled = requests.withColumn("direction", F.coalesce(F.col("direction"), derived))
    if keep_all:
        return filled
    return filled.select("request_id", "txn_type", "direction")


def expand_transfers(requests: DataFrame) -> DataFrame:
    """Each TRANSFER request as a sender debit leg and a receiver credit leg
    with the same amount, time and transfer id (no reference id)."""
    transfers = requests.where(F.col("txn_type") == "TRANSFER")
    debit = F.struct(
        F.lit("debit").alias("leg"), F.col("request_id").alias("event_id"),
        F.col("account_id").alias("account_id"), F.col("customer_id").alias("customer_id"),
        F.lit(DEBIT).alias("direction"),
    )
    credit = F.struct(
        F.lit("credit").alias("leg"),
        F.concat(F.col("request_id"), F.lit(CREDIT_LEG_SUFFIX)).alias("event_id"),
        F.col("receiver_account_id").alias("account_id"),
        F.col("receiver_customer_id").alias("customer_id"),
        F.lit(CREDIT).alias("direction"),
    )
    legs = transfers.select(
        "request_id", "amount", "transfer_id", "requested_at",
        F.inline(F.array(debit, credit)),
    )
    return legs.select(
        "request_id", "leg", "event_id", "account_id", "customer_id", "direction",
        "amount", "transfer_id", "requested_at",
    )
