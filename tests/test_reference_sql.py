"""Every job with reference SQL agrees with it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import ingestion, lasting, marts, quality, refresh, reporting, streams
from ledgerflow.plans import reference_sql as sql

from compare import assert_same, data_root

LASTING_CASES = [
    (reporting.balance_audit_trail, sql.BALANCE_AUDIT_TRAIL),
    (quality.payload_schema_profile, sql.PAYLOAD_SCHEMA_PROFILE),
    (ingestion.delivery_audit, sql.DELIVERY_AUDIT),
    (lasting.append_only_journal, sql.APPEND_ONLY_JOURNAL),
    (lasting.requests_to_balances, sql.REQUESTS_TO_BALANCES),
    (streams.live_balances, sql.LIVE_BALANCES),
    (streams.stream_transfer_alerts, sql.STREAM_TRANSFER_ALERTS),
]
CASES = [
    (marts.parse_events, sql.PARSE_EVENTS),
    (marts.occurrence_rank, sql.OCCURRENCE_RANK),
    (marts.silver_transactions, sql.SILVER_TRANSACTIONS),
    (marts.valid_transactions, sql.VALID_TRANSACTIONS),
    (marts.ledger_entries, sql.LEDGER_ENTRIES),
    (marts.daily_net_change, sql.DAILY_NET_CHANGE),
    (marts.balance_snapshots, sql.BALANCE_SNAPSHOTS),
    (marts.transfer_legs, sql.TRANSFER_LEGS),
    (marts.transfer_reconciliation, sql.TRANSFER_RECONCILIATION),
    (marts.daily_summary, sql.DAILY_SUMMARY),
    (marts.quarantine, sql.QUARANTINE),
    (quality.check_unique, sql.CHECK_UNIQUE),
    (quality.check_not_null, sql.CHECK_NOT_NULL),
    (quality.data_quality_tests, sql.DATA_QUALITY_TESTS),
    (quality.balance_as_of, sql.BALANCE_AS_OF),
    (quality.daily_reconciliation, sql.DAILY_RECONCILIATION),
    (quality.negative_balance_daily, sql.NEGATIVE_BALANCE_DAILY),
    (quality.negative_balance_intraday, sql.NEGATIVE_BALANCE_INTRADAY),
    (quality.refund_linkage, sql.REFUND_LINKAGE),
    (quality.transfer_integrity, sql.TRANSFER_INTEGRITY),
    (quality.temporal_check, sql.TEMPORAL_CHECK),
    (quality.account_reference, sql.ACCOUNT_REFERENCE),
    (quality.account_lifecycle_check, sql.ACCOUNT_LIFECYCLE_CHECK),
    (quality.account_ownership, sql.ACCOUNT_OWNERSHIP),
    (quality.adjustment_audit, sql.ADJUSTMENT_AUDIT),
    (quality.direction_rules, sql.DIRECTION_RULES),
    (quality.required_fields, sql.REQUIRED_FIELDS),
    (quality.replay_conflicts, sql.REPLAY_CONFLICTS),
    (quality.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE),
    (quality.file_quality, sql.FILE_QUALITY),
    (reporting.unsigned_ledger, sql.UNSIGNED_LEDGER),
    (reporting.bi_overview, sql.BI_OVERVIEW),
    (reporting.bi_quality, sql.BI_QUALITY),
    (reporting.bi_ledger_movement, sql.BI_LEDGER_MOVEMENT),
    (reporting.bi_reconciliation, sql.BI_RECONCILIATION),
    (reporting.account_activity, sql.ACCOUNT_ACTIVITY),
    (reporting.customer_balances, sql.CUSTOMER_BALANCES),
    (reporting.dense_daily_balances, sql.DENSE_DAILY_BALANCES),
    (reporting.monthly_statements, sql.MONTHLY_STATEMENTS),
    (reporting.top_accounts_by_volume, sql.TOP_ACCOUNTS_BY_VOLUME),
    (ingestion.landing_scan, sql.LANDING_SCAN),
    (ingestion.malformed_lines, sql.MALFORMED_LINES),
    (ingestion.ingestion_log_rebuild, sql.INGESTION_LOG_REBUILD),
    (ingestion.unseen_files, sql.UNSEEN_FILES),
    (ingestion.landing_file_stats, sql.LANDING_FILE_STATS),
    (ingestion.event_decode, sql.EVENT_DECODE),
    (ingestion.assign_direction, sql.ASSIGN_DIRECTION),
    (ingestion.expand_transfers, sql.EXPAND_TRANSFERS),
    (ingestion.topic_partition_stats, sql.TOPIC_PARTITION_STATS),
    (streams.streaming_arrival_counts, sql.STREAMING_ARRIVAL_COUNTS),
    (refresh.late_event_restatement, sql.LATE_EVENT_RESTATEMENT),
    (refresh.snapshot_replay, sql.SNAPSHOT_REPLAY),
    (refresh.ledger_immutability, sql.LEDGER_IMMUTABILITY),
    (refresh.incremental_snapshots, sql.INCREMENTAL_SNAPSHOTS),
    (refresh.full_refresh, sql.FULL_REFRESH),
    (ingestion.incremental_ingest, sql.INCREMENTAL_INGEST),
    (ingestion.ingest_restart, sql.INGEST_RESTART),
    (quality.status_normalization, sql.STATUS_NORMALIZATION),
    (refresh.daily_batch_run, sql.DAILY_BATCH_RUN),
    (marts.parse_rejects, sql.PARSE_REJECTS),
    (reporting.account_daily_turnover, sql.ACCOUNT_DAILY_TURNOVER),
    *LASTING_CASES,
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, query):
    assert_same(job(spark, sf01), sf01, query)


ODD_CASES = [*CASES[:12], *LASTING_CASES]


@pytest.mark.parametrize("job,query", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, job, query):
    root = f"{data_root()}/odd"
    assert_same(job(spark, root), root, query)
