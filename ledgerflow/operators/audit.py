"""All documented rules held against one state of the data, and the correction of
transfers that break theirs."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT, signed
from ledgerflow.operators import checks
from ledgerflow.operators.ledger import ledger_entries
from ledgerflow.operators.reconcile import FAILED, transfer_integrity
from ledgerflow.operators.silver import quarantine
from ledgerflow.schemas import MONEY

ADJUSTMENT = "ADJUSTMENT"

#: How long a transfer's last leg must have been loaded before the transfer is corrected.
SETTLED = timedelta(days=7)


def breaches(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """One row for each breach of a rule: rule, severity, subject and detail.

    A transaction that breaks several rules appears under each. ``silver`` is the
    typed table with the adjustments' ``admin_id`` and ``audit_reason``; it is read
    once for each rule, so pass a stored one.
    """
    valid = silver.where("is_valid")
    ledger = ledger_entries(valid)
    found = [
        ("INVALID", "CRITICAL", quarantine(silver), "transaction_id", "error_code"),
        ("BALANCE", "HIGH", checks.negative_intraday_balances(ledger), "account_id", "error_code"),
        ("TIME", None, checks.timeliness(valid).where("violation IS NOT NULL"), "transaction_id", "violation"),
        ("ACCOUNT", None, checks.unknown_accounts(valid, registry), "transaction_id", "reason"),
        ("LIFECYCLE", None, checks.account_lifecycle(valid, registry), "transaction_id", "violation"),
        ("OWNERSHIP", None, checks.shared_customers(valid), "customer_id", None),
        ("DIRECTION", None, checks.direction_rules(silver), "transaction_id", "violation"),
        ("FIELD", None, checks.required_fields(silver), "transaction_id", "field"),
        ("REFUND", None, checks.refund_linkage(valid).where("refund_status <> 'OK'"), "transaction_id", "refund_status"),
        ("TRANSFER", None, transfer_integrity(ledger).where(F.col("status") == FAILED), "transfer_id", None),
        ("ADJUSTMENT", None, checks.adjustment_audit(valid).where("violation"), "transaction_id", None),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(
            F.lit(rule).alias("rule"), F.lit(severity).cast("string").alias("severity"), F.col(subject).alias("subject"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"))
        for rule, severity, rows, subject, detail in found
    ])


def counter_id(transaction_id: Column) -> Column:
    """The event id of a transaction's counter-transaction, the same in every run."""
    return F.concat(F.lit("CTR_"), F.substring(F.sha2(F.coalesce(F.concat(F.lit("="), transaction_id), F.lit("")), 256), 1, 40))


def counter_transactions(valid: DataFrame, typed: DataFrame, latest_load: Column, settled: timedelta = SETTLED) -> DataFrame:
    """An adjustment against each entry of the transfers that do not net to zero.

    Only transfers whose rows were all loaded at least ``settled`` before
    ``latest_load`` count, as a missing leg may still come. Entries without an
    amount or direction move no money and need none. Adjustments that ``typed``
    holds already are not written again.
    """
    entries = valid.where("transfer_id IS NOT NULL").withColumn("_signed", signed(F.col("amount"), F.col("direction")))
    broken = entries.groupBy("transfer_id").agg(F.sum("_signed").alias("_net"), F.max("loaded_at").alias("_last")).where(
        (F.col("_net") != 0) & (F.col("_last") <= latest_load - F.lit(settled)))
    known = typed.select(F.col("transaction_id").alias("event_id"))
    return (
        entries.where("_signed <> 0").join(broken, "transfer_id", "left_semi")
        .select(
            F.col("transaction_id").alias("countered_id"), counter_id(F.col("transaction_id")).alias("event_id"),
            "account_id", "customer_id", F.lit(ADJUSTMENT).alias("txn_type"), F.abs("_signed").cast(MONEY).alias("amount"),
            F.when(F.col("_signed") < 0, CREDIT).otherwise(DEBIT).alias("direction"), "transfer_id")
        .join(known, "event_id", "left_anti")
    )
