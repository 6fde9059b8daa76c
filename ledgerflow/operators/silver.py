"""The typed transaction table: every raw row, flagged and never removed.

Validation order, first match wins:

* ``DUP_TXN``: the id is blocked (even its first copy) or it is not the
  earliest copy of its id. Ranking runs before validation, so a later good
  copy of an id whose first copy is bad is still a duplicate.
* ``NEG_AMOUNT``: the amount, after rounding to cents, is zero or negative. A
  NULL amount is not negative and passes.
* ``ORPHANED_TXN``: the account or the customer is NULL.
* ``CLEAN`` otherwise. Type, direction and time are not judged here; the
  separate checks report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.ranking import rank_occurrences

DUP_TXN = "DUP_TXN"
NEG_AMOUNT = "NEG_AMOUNT"
ORPHANED_TXN = "ORPHANED_TXN"
CLEAN = "CLEAN"

# Severity and follow-up action of each invalid code.
QUARANTINE_ACTIONS = {
    DUP_TXN: ("CRITICAL", "EXCLUDE_FROM_LEDGER"),
    NEG_AMOUNT: ("CRITICAL", "FLAG_INVALID_AMOUNT"),
    ORPHANED_TXN: ("CRITICAL", "ALERT_ORPHAN"),
}


def mark_blocked(typed: DataFrame, blocked_ids: DataFrame | None) -> DataFrame:
    """``typed`` plus ``_blocked``: the transaction id is in ``blocked_ids``.

    Spark broadcasts the list while it is small and joins it by shuffle otherwise.
    """
    if blocked_ids is None:
        return typed.withColumn("_blocked", F.lit(False))
    ids = blocked_ids.select(F.col("event_id").alias("_blocked_id")).where(
        F.col("_blocked_id").isNotNull()
    ).distinct()
    return (
        typed.join(ids, typed["transaction_id"] == ids["_blocked_id"], "left")
        .withColumn("_blocked", F.col("_blocked_id").isNotNull())
        .drop("_blocked_id")
    )


def classify(ranked: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``is_valid`` to ranked rows marked with ``_blocked``."""
    code = (
        F.when(F.col("_blocked") | (F.col("occurrence_rank") > 1), F.lit(DUP_TXN))
        .when(F.col("amount") <= 0, F.lit(NEG_AMOUNT))
        .when(F.col("account_id").isNull() | F.col("customer_id").isNull(), F.lit(ORPHANED_TXN))
        .otherwise(F.lit(CLEAN))
    )
    return ranked.withColumn("error_code", code).withColumn(
        "is_valid", F.col("error_code") == F.lit(CLEAN)
    )


def silver_transactions(typed: DataFrame, blocked_ids: DataFrame | None = None,
                        carry: list[str] | None = None) -> DataFrame:
    """One row per typed row with ``is_valid`` and ``error_code``; ``carry``
    names extra columns of ``typed`` kept after the silver columns.

    Blocked ids are duplicates whatever their rank, so their rows, which can be
    very many, are not ranked."""
    marked = mark_blocked(typed, blocked_ids)
    ranked = rank_occurrences(marked.where(~F.col("_blocked")))
    rows = ranked.unionByName(marked.where(F.col("_blocked")), allowMissingColumns=True)
    return classify(rows).select(*schemas.columns(schemas.SILVER), *(carry or []))


def valid_only(silver: DataFrame) -> DataFrame:
    """Valid rows only, with the typed columns: the input of every ledger mart."""
    return silver.where(F.col("is_valid")).select(*schemas.columns(schemas.TYPED))


def quarantine(silver: DataFrame) -> DataFrame:
    """Invalid rows with severity, follow-up action and source file."""
    severity = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for code, (sev, act) in QUARANTINE_ACTIONS.items():
        severity = F.when(F.col("error_code") == code, F.lit(sev)).otherwise(severity)
        action = F.when(F.col("error_code") == code, F.lit(act)).otherwise(action)
    return silver.where(~F.col("is_valid")).select(
        "transaction_id", "error_code", severity.alias("severity"), action.alias("action"),
        "file_name", "line_no", "loaded_at",
    )
