"""The nightly audit of all rules, and the correction of broken transfers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.clock import wall_clock
from ledgerflow.operators import audit
from ledgerflow.operators.parse import parse_events
from ledgerflow.operators.silver import silver_transactions, valid_only
from ledgerflow.plans.context import Tables
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import materialize, write_table
from ledgerflow.sources.topic import encode_events

AUDIT_KEYS = ["admin_id", "audit_reason"]


def invariant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of a documented rule, as a stored table of findings. All rules
    see the same typed rows, which are parsed and ranked once."""
    t = Tables(spark, root)
    typed = materialize(t.spark, parse_events(t.raw, extra_keys=AUDIT_KEYS)[0], "parsed")
    silver = materialize(t.spark, silver_transactions(typed, t.blocked, carry=AUDIT_KEYS), "silver_transactions")
    return materialize(t.spark, audit.breaches(silver, t.table("account_registry")), "findings")


def counter_transactions(spark: SparkSession, root: str, run_time: datetime | None = None,
                         messages_path: str | None = None) -> DataFrame:
    """Adjustments that bring broken transfers back to zero without editing history.

    They are written as topic messages under ``messages_path`` (a new folder); once
    these are loaded, no later run writes them again.
    """
    t = Tables(spark, root)
    latest = t.default_computed_at()
    valid = materialize(t.spark, valid_only(t.silver()), "valid_transactions")
    run = new_run_dir(t.spark, "counter_transactions")
    rows = write_table(audit.counter_transactions(valid, t.typed(), wall_clock(latest)), f"{run}/adjustments")
    requests = rows.select(
        F.col("event_id").alias("request_id"), "account_id", "customer_id", "txn_type", "amount", "direction",
        F.lit(None).cast("string").alias("ref_txn_id"), F.lit(None).cast("string").alias("transfer_id"),
        F.lit(None).cast("string").alias("receiver_account_id"), F.lit(None).cast("string").alias("receiver_customer_id"),
        wall_clock(run_time or latest).alias("requested_at"), F.lit("ledgerflow").alias("admin_id"),
        F.concat(F.lit("transfer does not balance: "), "transfer_id").alias("audit_reason"),
    )
    write_table(encode_events(requests), messages_path or f"{run}/messages")
    return rows.drop("transfer_id").select("countered_id", "event_id", "account_id", "customer_id", "txn_type", "amount", "direction")
