"""Per-account and per-customer views of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import signed, total, total_or_zero
from ledgerflow.schemas import TOTAL


def account_activity(ledger: DataFrame) -> DataFrame:
    """First and last event, entry count, credits, debits and balance per account."""
    return ledger.groupBy("account_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        total_or_zero(F.when(F.col("amount") > 0, F.col("amount"))).alias("credits"),
        total_or_zero(F.when(F.col("amount") < 0, -F.col("amount"))).alias("debits"),
        total(F.col("amount")).alias("balance"),
    )


def daily_turnover(valid: DataFrame) -> DataFrame:
    """Per account and event day: valid transactions, unsigned volume, and the
    credited and debited amounts (exact direction values)."""
    return (
        valid.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.to_date("transaction_at").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            total(F.col("amount")).alias("volume"),
            total_or_zero(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("credited"),
            total_or_zero(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("debited"),
        )
    )


def customer_balances(valid: DataFrame) -> DataFrame:
    """Balance per customer across all their accounts, signed as in the ledger."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("account_id").cast("bigint").alias("accounts"),
            total(signed(F.col("amount"), F.col("direction"))).alias("balance"),
        )
    )


def dense_daily_balances(snapshots: DataFrame) -> DataFrame:
    """Every account on every day from its first snapshot to the latest
    snapshot date overall, carrying the last balance over days without one.

    Each account's days are generated next to its own rows (one row per
    account and day, so a window per account holds at most one row per day);
    the latest date overall is a scalar subquery.
    """
    dated = snapshots.where(F.col("snapshot_date").isNotNull())
    last_day = dated.select(F.max("snapshot_date")).scalar()
    firsts = dated.groupBy("account_id").agg(F.min("snapshot_date").alias("_first_day"))
    days = firsts.select(
        "account_id",
        F.explode(F.sequence("_first_day", last_day)).alias("balance_date"),
    )
    present = dated.select(
        "account_id", F.col("snapshot_date").alias("balance_date"),
        F.col("end_of_day_balance").alias("_balance"), F.lit(True).alias("_present"),
    )
    filled = days.join(present, ["account_id", "balance_date"], "left")
    carry = Window.partitionBy("account_id").orderBy("balance_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.select(
        "account_id", "balance_date",
        F.last("_balance", ignorenulls=True).over(carry).cast(TOTAL).alias("balance"),
        F.col("_present").isNotNull().alias("is_active"),
    )


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and
    calendar month with entries. The opening balance is a running sum over
    one row per account and month."""
    timed = ledger.where(F.col("event_time").isNotNull())
    months = timed.groupBy(
        "account_id", F.trunc(F.to_date("event_time"), "month").alias("month")
    ).agg(
        total_or_zero(F.when(F.col("amount") > 0, F.col("amount"))).alias("credits"),
        total_or_zero(F.when(F.col("amount") < 0, -F.col("amount"))).alias("debits"),
    )
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    net = F.col("credits") - F.col("debits")
    with_open = months.withColumn(
        "opening_balance", F.coalesce(F.sum(net).over(earlier), F.lit(0)).cast(TOTAL)
    )
    return with_open.select(
        "account_id", "month", "opening_balance", "credits", "debits",
        (F.col("opening_balance") + F.col("credits") - F.col("debits")).cast(TOTAL)
        .alias("closing_balance"),
    )


def top_accounts_by_volume(valid: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest unsigned volume, ranked 1..k.

    Per-account totals are one row per account; the top k are taken with a
    global sort whose output is cut at k rows (Spark plans this as a
    per-partition top-k and a final merge, not a full sort).
    """
    per_account = (
        valid.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(total(F.col("amount")).alias("volume"),
             F.count(F.lit(1)).cast("bigint").alias("transactions"))
    )
    top = per_account.orderBy(
        F.desc_nulls_last("volume"), F.asc("account_id")
    ).limit(k)
    order = Window.orderBy(F.desc_nulls_last("volume"), F.asc("account_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "account_id", "volume",
        "transactions",
    )
