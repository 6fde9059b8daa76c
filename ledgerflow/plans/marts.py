"""Jobs that build the typed table and the four ledger marts from the raw table.

Each job takes a session and the folder holding the stored tables, and
returns a DataFrame. Jobs whose output is a table of record write it to a
fresh folder under the session's checkpoint root and return the stored copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import reports
from ledgerflow.operators.ranking import rank_occurrences
from ledgerflow.operators.silver import quarantine as quarantine_rows
from ledgerflow.plans.context import Tables
from ledgerflow.sources.tables import materialize


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction fields of every raw row that can be typed; the rows
    that cannot are stored beside them (``outcome=rejected``) with their
    payload and reason, in the same write."""
    typed, _ = Tables(spark, root).stored_parse("parse_events")
    return typed


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cannot be typed, with file, line, payload and reason:
    not a JSON object, an amount that is not a number or does not fit, or a
    time that is not a valid date-time."""
    _, rejects = Tables(spark, root).stored_parse("parse_rejects")
    return rejects


def occurrence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each transaction id numbered earliest first, with the copy count."""
    t = Tables(spark, root)
    return rank_occurrences(t.typed()).select(
        "transaction_id", "file_name", "line_no", "transaction_at", "loaded_at",
        "occurrence_rank", "total_occurrences",
    )


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed table with is_valid and error_code on every row, written out.
    The payloads are parsed once into a stored typed table (rejects beside
    it), which the ranking then scans."""
    silver, _ = Tables(spark, root).stored_silver("silver_transactions")
    return silver


def valid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed transactions only."""
    return Tables(spark, root).valid()


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """The signed ledger, written out."""
    t = Tables(spark, root)
    return materialize(t.spark, t.ledger(), "ledger_entries")


def daily_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Net signed change per account and event day."""
    return L.daily_net_change(Tables(spark, root).ledger())


def balance_snapshots(
    spark: SparkSession, root: str, computed_at: datetime | None = None
) -> DataFrame:
    """Sparse end-of-day balances per account, written out."""
    t = Tables(spark, root)
    at = computed_at or t.default_computed_at()
    return materialize(t.spark, L.balance_snapshots(t.ledger(), at), "balance_snapshots")


def transfer_legs(spark: SparkSession, root: str) -> DataFrame:
    """Valid transfer rows split into debit and credit legs."""
    return R.transfer_legs(Tables(spark, root).valid())


def transfer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer debit matched to its credits and audited, written out."""
    t = Tables(spark, root)
    recon = R.reconcile_transfers(R.transfer_legs(t.valid()))
    return materialize(t.spark, recon, "transfer_reconciliation")


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily financial summary by type and direction, written out, newest first."""
    t = Tables(spark, root)
    stored = materialize(t.spark, reports.daily_summary(t.valid()), "daily_summary")
    return stored.orderBy(
        F.desc_nulls_first("report_date"), F.desc_nulls_first("total_financial_volume")
    )


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid typed rows with severity, action and source file, written out."""
    t = Tables(spark, root)
    return materialize(t.spark, quarantine_rows(t.silver()), "quarantine")
