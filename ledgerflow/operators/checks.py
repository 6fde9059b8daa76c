"""Data tests and business-rule checks, each a DataFrame of findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import CREDIT, DEBIT
from ledgerflow.functions.payload import non_blank, trim_space
from ledgerflow.operators.running import running_sum

TYPES = ["TOPUP", "PURCHASE", "REFUND", "TRANSFER", "ADJUSTMENT"]
CREDIT_ONLY_TYPES = ["TOPUP", "REFUND"]
DEBIT_ONLY_TYPES = ["PURCHASE"]
REQUIRED_FIELDS = ["transaction_id", "account_id", "customer_id", "amount", "direction",
                   "transaction_at"]
BAL_NEGATIVE = "BAL_NEGATIVE"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") > 1)
    )


def count_nulls(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, failures = NULL count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures").select(
        F.lit(table_name).alias("table_name"), "column_name", "failures"
    )


def negative_daily_balances(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose end-of-day balance is below zero."""
    return snapshots.where(F.col("end_of_day_balance") < 0).select(
        "account_id", "snapshot_date", F.col("end_of_day_balance").alias("balance"),
        F.lit(BAL_NEGATIVE).alias("error_code"),
    )


def negative_intraday_balances(ledger: DataFrame) -> DataFrame:
    """Points in event time at which an account's running balance is below zero.

    Entries at equal times settle together: they are summed into one point
    first. The running balance over the points is computed in hour buckets
    (see ``running.running_sum``), so a busy account never becomes one window.
    """
    points = (
        ledger.where(F.col("event_time").isNotNull())
        .groupBy("account_id", "event_time")
        .agg(F.sum("amount").alias("_net"))
    )
    balances = running_sum(points, ["account_id"], "event_time", [], "_net", "balance")
    return balances.select(
        "account_id", "event_time", F.col("balance").cast("decimal(38,2)").alias("balance"),
    ).where(F.col("balance") < 0).withColumn("error_code", F.lit(BAL_NEGATIVE))


def refund_linkage(valid: DataFrame) -> DataFrame:
    """Each valid refund against the valid purchase it names.

    First match of NO_REFERENCE, NOT_FOUND, NOT_PURCHASE, BEFORE_PURCHASE,
    EXCEEDS_PURCHASE, else OK. ``refunded_to_date`` is the running total of the
    refunds of one purchase, in refund time order, for refunds that name an
    existing valid purchase.
    """
    refunds = valid.where(F.col("transaction_type") == "REFUND").select(
        "transaction_id", "reference_transaction_id",
        F.col("amount").alias("_refund_amount"), F.col("transaction_at").alias("_refund_at"),
    )
    targets = valid.where(F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id").alias("_target_id"),
        F.col("transaction_type").alias("_target_type"),
        F.col("amount").alias("_target_amount"),
        F.col("transaction_at").alias("_target_at"),
    )
    # Refunds without a reference skip the join (a NULL key never matches)
    # instead of all hashing to one partition of it.
    keyed = refunds.where(F.col("reference_transaction_id").isNotNull())
    unkeyed = refunds.where(F.col("reference_transaction_id").isNull()).select(
        *refunds.columns, *[F.lit(None).cast(t).alias(c) for c, t in targets.dtypes]
    )
    joined = keyed.join(
        targets, keyed["reference_transaction_id"] == targets["_target_id"], "left"
    ).unionByName(unkeyed)
    status = (
        F.when(F.col("reference_transaction_id").isNull(), F.lit("NO_REFERENCE"))
        .when(F.col("_target_id").isNull(), F.lit("NOT_FOUND"))
        .when(~F.coalesce(F.col("_target_type") == "PURCHASE", F.lit(False)), F.lit("NOT_PURCHASE"))
        .when(F.coalesce(F.col("_refund_at") < F.col("_target_at"), F.lit(False)),
              F.lit("BEFORE_PURCHASE"))
        .when(F.coalesce(F.col("_refund_amount") > F.col("_target_amount"), F.lit(False)),
              F.lit("EXCEEDS_PURCHASE"))
        .otherwise(F.lit("OK"))
    )
    # Only refunds that name an existing valid purchase take part in a running
    # total, so refunds without one never pile up in a single NULL-keyed window.
    is_found = F.col("_target_id").isNotNull() & (F.col("_target_type") == "PURCHASE")
    found = running_sum(
        joined.where(is_found), ["_target_id"], "_refund_at",
        [F.col("transaction_id").asc_nulls_last()], "_refund_amount", "refunded_to_date",
    ).withColumn("refunded_to_date", F.col("refunded_to_date").cast("decimal(38,2)"))
    lost = joined.where(~F.coalesce(is_found, F.lit(False))).withColumn(
        "refunded_to_date", F.lit(None).cast("decimal(38,2)")
    )
    return found.unionByName(lost).select(
        "transaction_id", "reference_transaction_id", status.alias("refund_status"),
        "refunded_to_date",
    )


def timeliness(valid: DataFrame) -> DataFrame:
    """Lag from event to load in whole seconds, and the timing violation if any."""
    seconds = F.timestamp_diff("SECOND", F.col("transaction_at"), F.col("loaded_at"))
    violation = (
        F.when(F.col("transaction_at").isNull() | F.col("loaded_at").isNull(), F.lit("MISSING_TIME"))
        .when(F.col("loaded_at") < F.col("transaction_at"), F.lit("LOADED_BEFORE_EVENT"))
    )
    return valid.select(
        "transaction_id", "transaction_at", "loaded_at",
        seconds.cast("bigint").alias("lag_seconds"), violation.alias("violation"),
    )


def unknown_accounts(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid rows whose (account, customer) pair is not in the registry."""
    pairs = registry.select(
        F.col("account_id").alias("_r_account"), F.col("customer_id").alias("_r_customer")
    )
    known = registry.select(F.col("account_id").alias("_k_account")).distinct()
    unmatched = valid.join(
        pairs,
        (valid["account_id"] == pairs["_r_account"]) & (valid["customer_id"] == pairs["_r_customer"]),
        "left_anti",
    )
    flagged = unmatched.join(known, unmatched["account_id"] == known["_k_account"], "left")
    return flagged.select(
        "transaction_id", "account_id", "customer_id",
        F.when(F.col("_k_account").isNull(), F.lit("UNKNOWN_ACCOUNT"))
        .otherwise(F.lit("CUSTOMER_MISMATCH")).alias("reason"),
    )


def account_lifecycle(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid rows dated before their account opened or after it closed."""
    reg = registry.select(
        F.col("account_id").alias("_r_account"), "opened_at", "closed_at"
    )
    timed = valid.where(F.col("transaction_at").isNotNull())
    joined = timed.join(reg, timed["account_id"] == reg["_r_account"], "inner")
    violation = (
        F.when(F.col("transaction_at") < F.col("opened_at"), F.lit("BEFORE_OPEN"))
        .when(F.col("closed_at").isNotNull() & (F.col("transaction_at") > F.col("closed_at")),
              F.lit("AFTER_CLOSE"))
    )
    return joined.select(
        "transaction_id", "account_id", "transaction_at", "opened_at", "closed_at",
        violation.alias("violation"),
    ).where(F.col("violation").isNotNull())


def shared_customers(valid: DataFrame) -> DataFrame:
    """Customers seen with more than one account among valid rows."""
    return (
        valid.where(F.col("customer_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("account_id").cast("bigint").alias("accounts"))
        .where(F.col("accounts") > 1)
    )


def adjustment_audit(valid: DataFrame) -> DataFrame:
    """Valid adjustments with flags for a non-blank admin id and audit reason.

    ``valid`` carries ``admin_id`` and ``audit_reason`` read from each row's
    own payload (see ``parse_events(extra_keys=...)``).
    """
    has_admin = non_blank(F.col("admin_id"))
    has_reason = non_blank(F.col("audit_reason"))
    return valid.where(F.col("transaction_type") == "ADJUSTMENT").select(
        "transaction_id", "file_name", "line_no",
        has_admin.alias("has_admin"), has_reason.alias("has_reason"),
        (~has_admin | ~has_reason).alias("violation"),
    )


def direction_rules(silver: DataFrame) -> DataFrame:
    """Rows whose type is not one of the five, whose direction is not CREDIT or
    DEBIT, or whose direction does not suit the type (judged as stored)."""
    t, d = F.col("transaction_type"), F.col("direction")
    violation = (
        F.when(~F.coalesce(t.isin(*TYPES), F.lit(False)), F.lit("UNKNOWN_TYPE"))
        .when(~F.coalesce(d.isin(CREDIT, DEBIT), F.lit(False)), F.lit("UNKNOWN_DIRECTION"))
        .when(t.isin(*CREDIT_ONLY_TYPES) & (d != CREDIT), F.lit("WRONG_DIRECTION"))
        .when(t.isin(*DEBIT_ONLY_TYPES) & (d != DEBIT), F.lit("WRONG_DIRECTION"))
    )
    return silver.select(
        "transaction_id", "file_name", "line_no", "transaction_type", "direction",
        violation.alias("violation"),
    ).where(F.col("violation").isNotNull())


def required_fields(silver: DataFrame) -> DataFrame:
    """One row per NULL required field of each row; empty text is not missing."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS
    ]))
    return silver.select(
        "file_name", "line_no", "transaction_id", F.explode(missing).alias("field")
    )


def normalize_status(typed: DataFrame) -> DataFrame:
    """SUCCESS or FAILED from the optional status key; absent or NULL is
    SUCCESS, other values are trimmed and upper-cased, anything else is NULL.
    ``typed`` carries ``status``, read from each row's own payload."""
    cleaned = F.upper(trim_space(F.col("status")))
    return typed.select(
        "file_name", "line_no", F.col("status").alias("raw_status"),
        F.when(F.col("status").isNull(), F.lit("SUCCESS"))
        .when(cleaned.isin("SUCCESS", "FAILED"), cleaned)
        .alias("status"),
    )


def replay_conflicts(typed: DataFrame, blocked_ids: DataFrame | None = None) -> DataFrame:
    """Ids received more than once (blocked ids aside) and whether the copies
    disagree on account, customer, type, amount, direction or event time."""
    from ledgerflow.operators.silver import mark_blocked

    rows = mark_blocked(typed.where(F.col("transaction_id").isNotNull()), blocked_ids)
    rows = rows.where(~F.col("_blocked"))
    # A struct of NULL fields is itself not NULL, so NULLs compare as values.
    content = F.struct(
        "account_id", "customer_id", "transaction_type", "amount", "direction", "transaction_at"
    )
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct(content).cast("bigint").alias("distinct_versions"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
    )
    return per_id.where(F.col("copies") > 1).withColumn(
        "conflicting", F.col("distinct_versions") > 1
    )


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """Per event day: rows, rows loaded before the event, rows loaded over a
    day late and the largest delay in whole seconds."""
    timed = valid.where(F.col("transaction_at").isNotNull() & F.col("loaded_at").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("transaction_at"), F.col("loaded_at"))
    late = F.col("loaded_at") > F.col("transaction_at") + F.expr("INTERVAL 24 HOURS")
    return timed.groupBy(F.to_date("transaction_at").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("loaded_at") < F.col("transaction_at")).cast("bigint")
        .alias("loaded_before_event"),
        F.count_if(late).cast("bigint").alias("late_over_day"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def column_tests(silver: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """The four declared column tests, with failure counts and PASS/FAIL."""
    dupes = check_unique(silver, "transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    ).select(F.lit("unique_silver_transaction_id").alias("test_name"), "failures")
    silver_nulls = silver.agg(
        F.count_if(F.col("transaction_id").isNull()).cast("bigint").alias("t"),
        F.count_if(F.col("amount").isNull()).cast("bigint").alias("a"),
    ).select(F.stack(
        F.lit(2), F.lit("not_null_silver_transaction_id"), F.col("t"),
        F.lit("not_null_silver_amount"), F.col("a"),
    ).alias("test_name", "failures"))
    recon_nulls = reconciliation.agg(
        F.count_if(F.col("transfer_id").isNull()).cast("bigint").alias("failures")
    ).select(F.lit("not_null_reconciliation_transfer_id").alias("test_name"), "failures")
    tests = reduce(DataFrame.unionByName, [dupes, silver_nulls, recon_nulls])
    return tests.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )
