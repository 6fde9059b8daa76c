"""Data-quality and business-rule check jobs over the stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import checks as C
from ledgerflow.operators import ledger as L
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import profile
from ledgerflow.operators.parse import parse_events
from ledgerflow.operators.silver import CLEAN, DUP_TXN, NEG_AMOUNT, ORPHANED_TXN
from ledgerflow.operators.silver import silver_transactions
from ledgerflow.plans.context import DEFAULT_AS_OF, Tables
from ledgerflow.sources.tables import materialize


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids that occur more than once in the typed table."""
    return C.check_unique(Tables(spark, root).silver(), "transaction_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared not-NULL columns."""
    silver, _ = Tables(spark, root).stored_silver("check_not_null")
    recon = R.reconcile_transfers(R.transfer_legs(silver.where("is_valid")))
    return C.count_nulls(silver, "silver_transactions", ["transaction_id", "amount"]).unionByName(
        C.count_nulls(recon, "transfer_reconciliation", ["transfer_id"])
    )


def data_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """The four declared column tests with failure counts and PASS/FAIL."""
    silver, _ = Tables(spark, root).stored_silver("data_quality_tests")
    recon = R.reconcile_transfers(R.transfer_legs(silver.where("is_valid")))
    return C.column_tests(silver, recon)


def balance_as_of(spark: SparkSession, root: str, at: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each account's balance at a point in time."""
    return L.balance_as_of(Tables(spark, root).ledger(), at)


def daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: credits minus debits, invalid rows and PASS/FAILED."""
    return R.daily_reconciliation(Tables(spark, root).silver())


def negative_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balances below zero."""
    t = Tables(spark, root)
    return C.negative_daily_balances(L.balance_snapshots(t.ledger(), t.default_computed_at()))


def negative_balance_intraday(spark: SparkSession, root: str) -> DataFrame:
    """Event times at which an account's running balance is below zero."""
    return C.negative_intraday_balances(Tables(spark, root).ledger())


def refund_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Valid refunds checked against the purchases they name."""
    t = Tables(spark, root)
    # Refunds and purchases are both read from the stored rows.
    return C.refund_linkage(materialize(t.spark, t.valid(), "valid_transactions"))


def transfer_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per transfer id: exactly one debit and one credit netting to zero."""
    return R.transfer_integrity(Tables(spark, root).ledger())


def temporal_check(spark: SparkSession, root: str) -> DataFrame:
    """Event and load times present, and the load not before the event."""
    return C.timeliness(Tables(spark, root).valid())


def account_reference(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows whose account is unknown or owned by another customer."""
    t = Tables(spark, root)
    return C.unknown_accounts(t.valid(), t.table("account_registry"))


def account_lifecycle_check(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows dated before their account opened or after it closed."""
    t = Tables(spark, root)
    return C.account_lifecycle(t.valid(), t.table("account_registry"))


def account_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Customers seen with more than one account."""
    return C.shared_customers(Tables(spark, root).valid())


def adjustment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Valid adjustments with their admin id and audit reason checked."""
    t = Tables(spark, root)
    audit_keys = ["admin_id", "audit_reason"]
    typed = materialize(t.spark, parse_events(t.raw, extra_keys=audit_keys)[0], "parsed")
    silver = silver_transactions(typed, t.blocked, carry=audit_keys)
    return C.adjustment_audit(silver.where("is_valid"))


def direction_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an unknown type or direction, or a direction unsuited to the type."""
    return C.direction_rules(Tables(spark, root).silver())


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per missing required field."""
    return C.required_fields(Tables(spark, root).silver())


def status_normalization(spark: SparkSession, root: str) -> DataFrame:
    """The optional status key of each typed raw row, normalised."""
    typed = parse_events(Tables(spark, root).raw, extra_keys=["status"])[0]
    return C.normalize_status(typed)


def replay_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids received more than once and whether the copies disagree."""
    t = Tables(spark, root)
    return C.replay_conflicts(t.typed(), t.blocked)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load delay per event day."""
    return C.late_arrival_profile(Tables(spark, root).valid())


def file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows, untypable rows, and rows per error code. Every
    raw row is either typed or rejected, so the parse output alone is counted."""
    silver, rejects = Tables(spark, root).stored_silver("file_quality")
    codes = silver.groupBy("file_name").agg(*[
        F.count_if(F.col("error_code") == code).cast("bigint").alias(code.lower())
        for code in (CLEAN, DUP_TXN, NEG_AMOUNT, ORPHANED_TXN)
    ])
    rejected = rejects.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("quarantined"))
    files = codes.join(rejected, "file_name", "full")
    zero = F.lit(0).cast("bigint")
    counts = [F.coalesce(F.col(c), zero).alias(c) for c in
              ("quarantined", "clean", "dup_txn", "neg_amount", "orphaned_txn")]
    out = files.select("file_name", *counts)
    return out.select(
        "file_name",
        reduce(lambda a, b: a + b, [F.col(c) for c in out.columns[1:]]).cast("bigint").alias("rows"),
        *out.columns[1:],
    )


def payload_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Keys and value types of the raw payloads, and since when they occur."""
    return profile.payload_schema_profile(Tables(spark, root).raw)
