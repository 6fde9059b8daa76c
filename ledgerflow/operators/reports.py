"""Financial summaries and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT, cents, rounded_mean, total, total_or_zero
from ledgerflow.schemas import TOTAL


def daily_summary(valid: DataFrame) -> DataFrame:
    """Valid rows by event day, type and direction (as stored): count of ids,
    unsigned volume, exact mean rounded to cents and distinct customers.
    Ordered newest day first, then largest volume, NULLs first in both."""
    agg = valid.groupBy(
        F.to_date("transaction_at").alias("report_date"), "transaction_type", "direction"
    ).agg(
        F.count("transaction_id").alias("total_transactions"),
        total(F.col("amount")).alias("total_financial_volume"),
        cents(F.col("amount")).alias("_cents"),
        F.count("amount").alias("_n"),
        F.count_distinct("customer_id").alias("unique_active_customers"),
    )
    return agg.select(
        "report_date", "transaction_type", "direction",
        F.col("total_transactions").cast("bigint"),
        "total_financial_volume",
        rounded_mean("_cents", "_n").alias("avg_transaction_value"),
        F.col("unique_active_customers").cast("bigint"),
    ).orderBy(F.desc_nulls_first("report_date"), F.desc_nulls_first("total_financial_volume"))


def overview_cube(valid: DataFrame) -> DataFrame:
    """Transactions and volume by event day and type, with day, type and grand
    subtotals. ``grouping_level`` tells a subtotal from a NULL in the data."""
    return valid.cube(
        F.to_date("transaction_at").alias("report_date"), "transaction_type"
    ).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        total(F.col("amount")).alias("volume"),
    ).select("grouping_level", "report_date", "transaction_type", "transactions", "volume")


def quality_mix(silver: DataFrame) -> DataFrame:
    """Rows per event day and error code, and each code's share of the day."""
    counts = silver.groupBy(
        F.to_date("transaction_at").alias("report_date"), "error_code"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    day = Window.partitionBy("report_date")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def ledger_movement(ledger: DataFrame) -> DataFrame:
    """Daily debits, credits, net movement and the total balance held across
    all accounts (a running sum over one row per day, the NULL day last)."""
    daily = ledger.groupBy(F.to_date("event_time").alias("day")).agg(
        total_or_zero(F.when(F.col("direction") == DEBIT, F.abs("amount"))).alias("debits"),
        total_or_zero(F.when(F.col("direction") == CREDIT, F.col("amount"))).alias("credits"),
        total(F.col("amount")).alias("net"),
    )
    # One row per day: the whole-table window runs over a few hundred rows.
    running = Window.orderBy(F.col("day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("total_balance", F.sum("net").over(running).cast(TOTAL))


def reconciliation_report(reconciliation: DataFrame) -> DataFrame:
    """Transfer reconciliation rows and differences per day and audit status."""
    return reconciliation.groupBy(F.to_date("transfer_at").alias("day"), "audit_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        total(F.col("balance_difference")).alias("difference"),
    )
