"""Dashboard, account-profile and analytics jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accounts as A
from ledgerflow.operators import approx
from ledgerflow.operators import ledger as L
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import reports
from ledgerflow.operators.network import account_clusters, transfer_edges
from ledgerflow.operators.running import heavy_keys
from ledgerflow.plans.context import Tables


def unsigned_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with a positive amount beside the signed one."""
    return L.unsigned_ledger(Tables(spark, root).ledger())


def bi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and volume by day and type, with all subtotals."""
    return reports.overview_cube(Tables(spark, root).valid())


def bi_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day and error code, with each code's share of the day."""
    return reports.quality_mix(Tables(spark, root).silver())


def bi_ledger_movement(spark: SparkSession, root: str) -> DataFrame:
    """Daily debits, credits, net movement and total balance held."""
    return reports.ledger_movement(Tables(spark, root).ledger())


def bi_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Transfer reconciliation rows and differences per day and status."""
    t = Tables(spark, root)
    return reports.reconciliation_report(R.reconcile_transfers(R.transfer_legs(t.valid())))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-account activity profile from the ledger."""
    return A.account_activity(Tables(spark, root).ledger())


def balance_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Each account's ledger entries in order, with running balance and source line."""
    t = Tables(spark, root)
    return L.balance_audit_trail(t.valid(), heavy_keys(t.typed(), ["account_id"]))


def account_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions, volume, credits and debits per account and day."""
    return A.daily_turnover(Tables(spark, root).valid())


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current balance per customer across their accounts."""
    return A.customer_balances(Tables(spark, root).valid())


def dense_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every account's balance on every day from its first active day."""
    t = Tables(spark, root)
    return A.dense_daily_balances(L.balance_snapshots(t.ledger(), t.default_computed_at()))


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and month."""
    return A.monthly_statements(Tables(spark, root).ledger())


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts with the largest unsigned volume."""
    return A.top_accounts_by_volume(Tables(spark, root).valid(), 100)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active customers per event day."""
    return approx.approx_daily_active_customers(Tables(spark, root).valid())


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate balance percentiles per day."""
    t = Tables(spark, root)
    return approx.approx_balance_quantiles(L.balance_snapshots(t.ledger(), t.default_computed_at()))


def approx_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding a large share of valid transactions."""
    return approx.heavy_accounts(Tables(spark, root).valid())


def transfer_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into clusters linked by matched transfers."""
    return account_clusters(transfer_edges(R.transfer_legs(Tables(spark, root).valid())))
