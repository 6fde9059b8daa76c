"""Transfer legs and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT, total, total_or_zero
from ledgerflow.schemas import TOTAL

TRANSFER = "TRANSFER"
BALANCED = "BALANCED"
DISCREPANCY = "DISCREPANCY"
MISSING_CREDIT_SIDE = "MISSING_CREDIT_SIDE"
PASS = "PASS"
FAILED = "FAILED"

LEG_COLUMNS = ["leg", "transfer_id", "transaction_id", "account_id", "customer_id",
               "amount", "transaction_at"]


def transfer_legs(valid: DataFrame) -> DataFrame:
    """Valid TRANSFER rows as 'debit' (sender) and 'credit' (receiver) legs."""
    leg = (
        F.when(F.col("direction") == DEBIT, F.lit("debit"))
        .when(F.col("direction") == CREDIT, F.lit("credit"))
    )
    return (
        valid.where(F.col("transaction_type") == TRANSFER)
        .select(leg.alias("leg"), *LEG_COLUMNS[1:])
        .where(F.col("leg").isNotNull())
    )


def reconcile_transfers(legs: DataFrame) -> DataFrame:
    """Each debit leg matched to the credit legs of its transfer id.

    A left outer equi-join from debits: m debits and n credits of one id give
    m x n rows, a debit with no credit gives one row, a NULL id never matches
    and credits without a debit do not appear. Both sides grow with the data,
    so the join is left to the planner (sort-merge, split by adaptive
    execution when one transfer id is skewed).
    """
    debits = legs.where(F.col("leg") == "debit").select(
        "transfer_id",
        F.col("account_id").alias("sender_account"),
        F.col("customer_id").alias("sender_customer"),
        F.col("amount").alias("debit_amount"),
        F.col("transaction_at").alias("transfer_at"),
    )
    credits = legs.where((F.col("leg") == "credit") & F.col("transfer_id").isNotNull()).select(
        F.col("transfer_id").alias("_credit_transfer_id"),
        F.col("account_id").alias("receiver_account"),
        F.col("customer_id").alias("receiver_customer"),
        F.col("amount").alias("credit_amount"),
    )
    # A NULL transfer id never matches; such debits skip the join rather than
    # all hashing to one partition of it.
    keyed = debits.where(F.col("transfer_id").isNotNull())
    unkeyed = debits.where(F.col("transfer_id").isNull()).select(
        *debits.columns, *[F.lit(None).cast(t).alias(c) for c, t in credits.dtypes]
    )
    joined = keyed.join(
        credits, keyed["transfer_id"] == credits["_credit_transfer_id"], "left"
    ).unionByName(unkeyed)
    difference = (F.col("debit_amount") - F.col("credit_amount")).cast("decimal(19,2)")
    status = (
        F.when(F.col("_credit_transfer_id").isNull(), F.lit(MISSING_CREDIT_SIDE))
        .when(
            F.col("debit_amount").isNotNull() & F.col("credit_amount").isNotNull()
            & (F.col("debit_amount") == F.col("credit_amount")),
            F.lit(BALANCED),
        )
        .otherwise(F.lit(DISCREPANCY))
    )
    return joined.select(
        "transfer_id", "sender_account", "sender_customer", "receiver_account",
        "receiver_customer", "debit_amount", "credit_amount",
        difference.alias("balance_difference"), status.alias("audit_status"), "transfer_at",
    )


def daily_reconciliation(silver: DataFrame) -> DataFrame:
    """Per event day: valid credits minus debits, the invalid row count and a
    PASS/FAILED status, also over transfers only. A day with only invalid rows
    still appears, with zero totals."""
    valid = F.col("is_valid")
    is_transfer = F.col("transaction_type") == TRANSFER

    def amount_where(cond):
        return F.when(valid & cond, F.col("amount"))

    out = silver.groupBy(F.to_date("transaction_at").alias("recon_date")).agg(
        total_or_zero(amount_where(F.col("direction") == DEBIT)).alias("total_debit"),
        total_or_zero(amount_where(F.col("direction") == CREDIT)).alias("total_credit"),
        F.count_if(~valid).cast("bigint").alias("invalid_txns_count"),
        total_or_zero(amount_where(is_transfer & (F.col("direction") == DEBIT))).alias("_t_debit"),
        total_or_zero(amount_where(is_transfer & (F.col("direction") == CREDIT))).alias("_t_credit"),
    )
    diff = (F.col("total_credit") - F.col("total_debit")).cast(TOTAL)
    tdiff = (F.col("_t_credit") - F.col("_t_debit")).cast(TOTAL)
    return out.select(
        "recon_date", "total_debit", "total_credit", diff.alias("unresolved_difference"),
        "invalid_txns_count",
        F.when(diff == 0, F.lit(PASS)).otherwise(F.lit(FAILED)).alias("recon_status"),
        tdiff.alias("transfer_difference"),
        F.when(tdiff == 0, F.lit(PASS)).otherwise(F.lit(FAILED)).alias("transfer_status"),
    )


def transfer_integrity(ledger: DataFrame) -> DataFrame:
    """Per transfer id: one debit and one credit entry netting to zero, or FAILED."""
    out = ledger.where(F.col("transfer_id").isNotNull()).groupBy("transfer_id").agg(
        F.count_if(F.col("direction") == DEBIT).cast("bigint").alias("debit_legs"),
        F.count_if(F.col("direction") == CREDIT).cast("bigint").alias("credit_legs"),
        F.count_if(~F.coalesce(F.col("direction").isin(DEBIT, CREDIT), F.lit(False)))
        .cast("bigint").alias("other_legs"),
        total(F.col("amount")).alias("net"),
    )
    ok = (
        (F.col("debit_legs") == 1) & (F.col("credit_legs") == 1) & (F.col("other_legs") == 0)
        & F.coalesce(F.col("net") == 0, F.lit(False))
    )
    return out.withColumn("status", F.when(ok, F.lit(PASS)).otherwise(F.lit(FAILED)))
