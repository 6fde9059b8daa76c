"""Declared schemas of the stored tables, as Spark DDL strings in column order."""

from __future__ import annotations

from pyspark.sql import types as T

RAW = "file_name STRING, line_no BIGINT, raw_payload STRING, loaded_at TIMESTAMP_NTZ"
INGESTION_LOG = "file_name STRING, processed_at TIMESTAMP_NTZ"
LANDING_FILES = "object_key STRING, body STRING, size_bytes BIGINT, last_modified TIMESTAMP_NTZ"
TOPIC_RECORDS = (
    "kafka_partition INT, kafka_offset BIGINT, record_key STRING, record_value STRING, "
    "record_ts TIMESTAMP_NTZ"
)
BLOCKED_EVENT_IDS = "event_id STRING, reason STRING, added_at TIMESTAMP_NTZ"
ACCOUNT_REGISTRY = (
    "account_id STRING, customer_id STRING, opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ"
)
WALLET_REQUESTS = (
    "request_id STRING, account_id STRING, customer_id STRING, txn_type STRING, "
    "amount DECIMAL(18,2), direction STRING, receiver_account_id STRING, "
    "receiver_customer_id STRING, transfer_id STRING, ref_txn_id STRING, admin_id STRING, "
    "audit_reason STRING, requested_at TIMESTAMP_NTZ"
)

TYPED = (
    "transaction_id STRING, account_id STRING, customer_id STRING, transaction_type STRING, "
    "amount DECIMAL(18,2), direction STRING, reference_transaction_id STRING, "
    "transfer_id STRING, transaction_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "file_name STRING, line_no BIGINT"
)
SILVER = (
    "transaction_id STRING, account_id STRING, customer_id STRING, transaction_type STRING, "
    "amount DECIMAL(18,2), direction STRING, reference_transaction_id STRING, "
    "transfer_id STRING, transaction_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "is_valid BOOLEAN, error_code STRING, file_name STRING, line_no BIGINT"
)
LEDGER = (
    "entry_id STRING, transaction_id STRING, account_id STRING, amount DECIMAL(18,2), "
    "direction STRING, transfer_id STRING, event_time TIMESTAMP_NTZ"
)
SNAPSHOTS = (
    "snapshot_id STRING, account_id STRING, snapshot_date DATE, "
    "end_of_day_balance DECIMAL(38,2), computed_at TIMESTAMP_NTZ"
)
RECONCILIATION = (
    "transfer_id STRING, sender_account STRING, sender_customer STRING, "
    "receiver_account STRING, receiver_customer STRING, debit_amount DECIMAL(18,2), "
    "credit_amount DECIMAL(18,2), balance_difference DECIMAL(19,2), audit_status STRING, "
    "transfer_at TIMESTAMP_NTZ"
)
DAILY_SUMMARY = (
    "report_date DATE, transaction_type STRING, direction STRING, total_transactions BIGINT, "
    "total_financial_volume DECIMAL(38,2), avg_transaction_value DECIMAL(18,2), "
    "unique_active_customers BIGINT"
)

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
