"""A small hand-worked feed through every core rule, with expected rows.

All rows come from one file loaded at 2026-03-04 00:00:00. Accounts An belong
to customers Cn; the blocked id list is ["BLOCKED"]. The feed is made up for
the test.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerflow.operators import checks as C
from ledgerflow.operators import ledger as L
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import reports
from ledgerflow.operators.parse import parse_events
from ledgerflow.operators.silver import silver_transactions, valid_only

LOADED = datetime(2026, 3, 4)
D = Decimal

# line, id, account, customer, type, amount, direction, reference, transfer, event time
FEED = [
    (1, "t1", "A1", "C1", "TOPUP", 100.00, "CREDIT", None, None, "2026-03-01T09:00:00Z"),
    (2, "t2", "A1", "C1", "PURCHASE", 30.00, "DEBIT", None, None, "2026-03-01T10:00:00Z"),
    (3, "t2", "A1", "C1", "PURCHASE", 31.00, "DEBIT", None, None, "2026-03-01T11:00:00Z"),
    (4, "t3", "A1", "C1", "REFUND", 40.00, "CREDIT", "t2", None, "2026-03-03T08:00:00Z"),
    (5, "t4", "A1", "C1", "TRANSFER", 25.00, "DEBIT", None, "x1", "2026-03-01T12:00:00Z"),
    (6, "t5", "A2", "C2", "TRANSFER", 25.00, "CREDIT", None, "x1", "2026-03-01T12:00:00Z"),
    (7, "t6", "A2", "C2", "TRANSFER", 50.00, "DEBIT", None, "x2", "2026-03-02T09:00:00Z"),
    (8, "t7", "A1", "C1", "TRANSFER", 10.00, "DEBIT", None, "x3", "2026-03-03T09:00:00Z"),
    (9, "t8", "A2", "C2", "TRANSFER", 9.99, "CREDIT", None, "x3", "2026-03-03T09:00:00Z"),
    (10, "t9", "A3", "C3", "TRANSFER", 5.00, "CREDIT", None, "x4", "2026-03-03T10:00:00Z"),
    (11, "t10", "A1", "C1", "TOPUP", -7.00, "CREDIT", None, None, "2026-03-02T10:00:00Z"),
    (12, "t10", "A1", "C1", "TOPUP", 7.00, "CREDIT", None, None, "2026-03-02T11:00:00Z"),
    (13, "BLOCKED", "A1", "C1", "TOPUP", 8.00, "CREDIT", None, None, "2026-03-02T12:00:00Z"),
    (14, "t11", None, "C1", "TOPUP", 9.00, "CREDIT", None, None, "2026-03-02T13:00:00Z"),
    (15, "t12", "A3", "C3", "TOPUP", 0.004, "CREDIT", None, None, "2026-03-02T14:00:00Z"),
    (16, "t13", "A3", "C3", "TOPUP", 1.005, "CREDIT", None, None, "2026-03-01T23:30:00-05:00"),
    (17, "t14", "A3", "C3", "ADJUSTMENT", 3.00, "HOLD", None, None, "2026-03-03T11:00:00Z"),
    (18, "t15", "A3", "C3", "TOPUP", None, "CREDIT", None, None, "2026-03-01T15:00:00Z"),
]


def payload(row) -> str:
    _, eid, acc, cust, typ, amt, direction, ref, trf, at = row
    # Amounts are written as the literal number text, so 1.005 stays 1.005.
    obj = {"event_id": eid, "account_id": acc, "customer_id": cust, "txn_type": typ,
           "amount": "@AMOUNT@", "direction": direction, "ref_txn_id": ref,
           "transfer_id": trf, "event_time": at}
    text = json.dumps(obj)
    return text.replace('"@AMOUNT@"', "null" if amt is None else repr(amt))


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("landing/part-0.json", r[0], payload(r), LOADED) for r in FEED]
    return spark.createDataFrame(
        rows, "file_name STRING, line_no BIGINT, raw_payload STRING, loaded_at TIMESTAMP_NTZ")


@pytest.fixture(scope="module")
def blocked(spark):
    return spark.createDataFrame([("BLOCKED", None, LOADED)],
                                 "event_id STRING, reason STRING, added_at TIMESTAMP_NTZ")


@pytest.fixture(scope="module")
def silver(raw, blocked):
    return silver_transactions(parse_events(raw)[0], blocked).cache()


@pytest.fixture(scope="module")
def ledger(silver):
    return L.ledger_entries(valid_only(silver)).cache()


def test_error_codes(silver):
    got = {r.line_no: r.error_code for r in silver.collect()}
    expected = {1: "CLEAN", 2: "CLEAN", 3: "DUP_TXN", 4: "CLEAN", 5: "CLEAN", 6: "CLEAN",
                7: "CLEAN", 8: "CLEAN", 9: "CLEAN", 10: "CLEAN", 11: "NEG_AMOUNT",
                12: "DUP_TXN", 13: "DUP_TXN", 14: "ORPHANED_TXN", 15: "NEG_AMOUNT",
                16: "CLEAN", 17: "CLEAN", 18: "CLEAN"}
    assert got == expected
    assert all(r.is_valid == (r.error_code == "CLEAN") for r in silver.collect())


def test_ledger_amounts(ledger):
    got = {r.transaction_id: r.amount for r in ledger.collect()}
    assert got == {"t1": D("100.00"), "t2": D("-30.00"), "t3": D("40.00"), "t4": D("-25.00"),
                   "t5": D("25.00"), "t6": D("-50.00"), "t7": D("-10.00"), "t8": D("9.99"),
                   "t9": D("5.00"), "t13": D("1.01"), "t14": D("0.00"), "t15": None}


def test_zone_suffix_keeps_wall_clock(silver):
    row = silver.where("transaction_id = 't13'").first()
    assert row.transaction_at == datetime(2026, 3, 1, 23, 30)


def test_snapshots(ledger):
    snaps = L.balance_snapshots(ledger, datetime(2026, 3, 5)).collect()
    got = {(r.account_id, r.snapshot_date.day): r.end_of_day_balance for r in snaps}
    assert got == {("A1", 1): D("45.00"), ("A1", 3): D("75.00"), ("A2", 1): D("25.00"),
                   ("A2", 2): D("-25.00"), ("A2", 3): D("-15.01"), ("A3", 1): D("1.01"),
                   ("A3", 3): D("6.01")}
    assert {r.snapshot_id for r in snaps} >= {"A1_2026-03-01", "A3_2026-03-03"}
    assert {r.computed_at for r in snaps} == {datetime(2026, 3, 5)}


def test_reconciliation(silver):
    rows = R.reconcile_transfers(R.transfer_legs(valid_only(silver))).collect()
    got = {r.transfer_id: (r.audit_status, r.balance_difference) for r in rows}
    assert got == {"x1": ("BALANCED", D("0.00")), "x2": ("MISSING_CREDIT_SIDE", None),
                   "x3": ("DISCREPANCY", D("0.01"))}


def test_daily_summary_rows_and_order(silver):
    rows = reports.daily_summary(valid_only(silver)).collect()
    got = [(r.report_date.day, r.transaction_type, r.direction, r.total_transactions,
            r.total_financial_volume, r.avg_transaction_value, r.unique_active_customers)
           for r in rows]
    assert got[:5] == [
        (3, "REFUND", "CREDIT", 1, D("40.00"), D("40.00"), 1),
        (3, "TRANSFER", "CREDIT", 2, D("14.99"), D("7.50"), 2),
        (3, "TRANSFER", "DEBIT", 1, D("10.00"), D("10.00"), 1),
        (3, "ADJUSTMENT", "HOLD", 1, D("3.00"), D("3.00"), 1),
        (2, "TRANSFER", "DEBIT", 1, D("50.00"), D("50.00"), 1),
    ]
    assert got[5:7] == [
        (1, "TOPUP", "CREDIT", 3, D("101.01"), D("50.51"), 2),
        (1, "PURCHASE", "DEBIT", 1, D("30.00"), D("30.00"), 1),
    ]
    assert sorted(got[7:]) == [(1, "TRANSFER", "CREDIT", 1, D("25.00"), D("25.00"), 1),
                               (1, "TRANSFER", "DEBIT", 1, D("25.00"), D("25.00"), 1)]


def test_daily_reconciliation(silver):
    rows = {r.recon_date.day: r for r in R.daily_reconciliation(silver).collect()}
    assert [(d, r.total_debit, r.total_credit, r.unresolved_difference, r.invalid_txns_count,
             r.recon_status, r.transfer_difference) for d, r in sorted(rows.items())] == [
        (1, D("55.00"), D("126.01"), D("71.01"), 1, "FAILED", D("0.00")),
        (2, D("50.00"), D("0.00"), D("-50.00"), 5, "FAILED", D("-50.00")),
        (3, D("10.00"), D("54.99"), D("44.99"), 0, "FAILED", D("4.99")),
    ]


def test_checks(raw, silver, ledger):
    valid = valid_only(silver)
    assert {r.value for r in C.check_unique(silver, "transaction_id").collect()} == {"t2", "t10"}
    nulls = {r.column_name: r.failures
             for r in C.count_nulls(silver, "s", ["transaction_id", "amount"]).collect()}
    assert nulls == {"transaction_id": 0, "amount": 1}
    as_of = {r.account_id: r.current_balance
             for r in L.balance_as_of(ledger, "2026-03-02 09:00:00").collect()}
    assert as_of == {"A1": D("45.00"), "A2": D("-25.00"), "A3": D("1.01")}
    snaps = L.balance_snapshots(ledger, datetime(2026, 3, 5))
    negative = {(r.account_id, r.snapshot_date.day)
                for r in C.negative_daily_balances(snaps).collect()}
    assert negative == {("A2", 2), ("A2", 3)}
    refunds = {r.transaction_id: r.refund_status for r in C.refund_linkage(valid).collect()}
    assert refunds == {"t3": "EXCEEDS_PURCHASE"}
    integrity = {r.transfer_id: r.status for r in R.transfer_integrity(ledger).collect()}
    assert [k for k, v in integrity.items() if v == "PASS"] == ["x1"]
    keys = ["admin_id", "audit_reason"]
    carried = silver_transactions(parse_events(raw, extra_keys=keys)[0], None, carry=keys)
    audit = C.adjustment_audit(carried.where("is_valid"))
    assert [(r.transaction_id, r.violation) for r in audit.collect()] == [("t14", True)]
    rules = {r.transaction_id: r.violation for r in C.direction_rules(silver).collect()}
    assert rules == {"t14": "UNKNOWN_DIRECTION"}
    missing = {(r.transaction_id, r.field) for r in C.required_fields(silver).collect()}
    assert missing == {("t11", "account_id"), ("t15", "amount")}


def test_intraday_matches_brute_force(ledger):
    entries = [r for r in ledger.collect() if r.event_time is not None]
    expected = set()
    for acc, at in {(e.account_id, e.event_time) for e in entries}:
        amounts = [e.amount for e in entries
                   if e.account_id == acc and e.event_time <= at and e.amount is not None]
        if amounts and sum(amounts) < 0:
            expected.add((acc, at, sum(amounts)))
    got = {(r.account_id, r.event_time, r.balance)
           for r in C.negative_intraday_balances(ledger).collect()}
    assert got == expected


def test_dates_follow_event_time(ledger):
    days = {r.snapshot_date for r in L.daily_net_change(ledger).collect()}
    assert days == {date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 3)}
