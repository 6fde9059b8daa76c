"""A ledger that lasts between runs. The small feeds are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.silver import silver_transactions
from ledgerflow.plans import lasting, marts, refresh
from ledgerflow.plans.lasting import LedgerStore
from ledgerflow.sources.tables import SOURCE_SCHEMAS, read_table
from ledgerflow.sources.warehouse import Warehouse

BLOCKED = [("bad", None, datetime(2026, 3, 1))]


def event(name, amount=1.0, at="2026-03-01T10:00:00Z", account="A1"):
    return json.dumps({"event_id": name, "account_id": account, "customer_id": "C1", "txn_type": "TOPUP",
                       "amount": amount, "direction": "CREDIT", "event_time": at})


def file(day, name, *lines):
    key = f"topics/wallet-transactions/year=2026/month=03/day={day:02}/wallet-transactions+{name}.json"
    body = "\n".join(lines) + "\n"
    return key, body, len(body), datetime(2026, 3, day)


@pytest.fixture()
def tables(spark, scratch_dir):
    """A function that writes stored tables and returns their folder."""

    def write(**rows):
        for name, ddl in SOURCE_SCHEMAS.items():
            own = rows.get(name, BLOCKED if name == "blocked_event_ids" else [])
            spark.createDataFrame(own, ddl).write.mode("overwrite").parquet(os.path.join(scratch_dir, "tables", name))
        return os.path.join(scratch_dir, "tables")

    return write


RAW = [("old.json", 1, event("e0"), datetime(2026, 3, 1))]
LOG = [("old.json", datetime(2026, 3, 1))]


def test_runs_build_on_each_other(spark, scratch_dir, tables):
    store = f"{scratch_dir}/store"
    first = [file(2, "a", event("e1"), event("e2"), "{cut"), file(4, "b", event("e3", 2.5)), ("old.json", "", 0, datetime(2026, 3, 1))]
    root = tables(wallet_raw=RAW, ingestion_log=LOG, landing_files=first)
    runs = [tuple(r) for r in lasting.successive_daily_runs(spark, root, store).collect()]
    assert [r[:6] for r in runs] == [(date(2026, 3, 2), 1, 2, 3, 3, 3), (date(2026, 3, 4), 1, 1, 4, 4, 4)]
    assert [float(r[6]) for r in runs] == [3.0, 5.5]
    assert lasting.successive_daily_runs(spark, root, store).collect() == []
    # A late file of an old day, and a copy of an id that the store has already.
    root = tables(wallet_raw=RAW, ingestion_log=LOG, landing_files=[*first, file(3, "c", event("e1", 9)), file(5, "d", event("e4"))])
    runs = [tuple(r) for r in lasting.successive_daily_runs(spark, root, store).collect()]
    assert [r[:6] for r in runs] == [(date(2026, 3, 3), 1, 1, 5, 5, 4), (date(2026, 3, 5), 1, 1, 6, 6, 5)]


def test_published_tables_equal_a_full_refresh(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/store"
    assert lasting.successive_daily_runs(spark, sf001, store).count() > 1
    kept = LedgerStore(spark, store)
    at = kept.table("balance_snapshots").first().computed_at
    full = Warehouse(spark, f"{scratch_dir}/full")
    refresh.refresh_tables(spark, kept.raw.raw(), read_table(spark, sf001, "blocked_event_ids"), at, full)
    for name in refresh.MART_NAMES:
        one, other = kept.table(name), full.read(name)
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0, name


def test_failed_run_leaves_the_tables_and_the_next_makes_up_for_it(spark, scratch_dir, tables, monkeypatch):
    store = LedgerStore(spark, f"{scratch_dir}/store")
    root = tables(landing_files=[file(2, "a", event("e1")), file(3, "b", event("e2"))])
    landing, blocked = read_table(spark, root, "landing_files"), read_table(spark, root, "blocked_event_ids")
    store.run(landing.where("last_modified < '2026-03-03'"), blocked, datetime(2026, 3, 3))

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.reports, "daily_summary", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            store.run(landing, blocked, datetime(2026, 3, 4))
    assert [r.transaction_id for r in store.table("silver_transactions").collect()] == ["e1"]
    assert store.run(landing, blocked, datetime(2026, 3, 4))[:5] == (0, 0, 2, 2, 2)


def test_run_ranks_only_the_ids_that_changed(spark, scratch_dir, tables, monkeypatch):
    store, ranked = LedgerStore(spark, f"{scratch_dir}/store"), []
    root = tables(landing_files=[
        file(2, "a", event("e1"), event("e2"), event("e3"), event(None), event("bad")),
        file(3, "b", event("e1", 9, "2026-03-01T09:00:00Z"), event("e4"), event(None, 7)),
    ])
    landing, blocked = read_table(spark, root, "landing_files"), read_table(spark, root, "blocked_event_ids")

    def rank(typed, blocked_ids):
        ranked.append(sorted(str(r.transaction_id) for r in typed.collect()))
        return silver_transactions(typed, blocked_ids)

    def codes():
        return sorted((str(r.transaction_id), float(r.amount), r.error_code) for r in store.table("silver_transactions").collect())

    monkeypatch.setattr(lasting, "silver_transactions", rank)
    store.run(landing.where("last_modified < '2026-03-03'"), blocked, datetime(2026, 3, 3))
    store.run(landing, blocked, datetime(2026, 3, 4))
    assert ranked[1] == ["None", "None", "e1", "e1", "e4"]
    assert codes() == [("None", 1, "CLEAN"), ("None", 7, "DUP_TXN"), ("bad", 1, "DUP_TXN"), ("e1", 1, "DUP_TXN"),
                       ("e1", 9, "CLEAN"), ("e2", 1, "CLEAN"), ("e3", 1, "CLEAN"), ("e4", 1, "CLEAN")]
    # One id is blocked now, and another one no more.
    store.run(landing, blocked.withColumn("event_id", F.lit("e2")), datetime(2026, 3, 5))
    assert ranked[2] == ["bad", "e2"]
    assert {c[0]: c[2] for c in codes() if c[0] in ("bad", "e2")} == {"bad": "CLEAN", "e2": "DUP_TXN"}


def test_journal_grows_by_appending(spark, scratch_dir, tables):
    day = datetime(2026, 3, 2)
    raw = [
        ("f1", 1, event("e1", 5), day), ("f1", 2, event("e2", 7), day), ("f1", 3, event("bad"), day), ("f1", 4, event("e5", -1), day),
        ("f2", 1, event("e1", 6, "2026-03-01T09:00:00Z", "A2"), day + timedelta(1)), ("f2", 2, event("e2", 8, "2026-03-01T11:00:00Z"), day + timedelta(1)),
        ("f3", 1, event("e1", -3, "2026-03-01T08:00:00Z"), day + timedelta(3)), ("f3", 2, event("e3", 1), day + timedelta(3)),
        ("f3", 3, event("e5", 4, "2026-03-01T08:00:00Z"), day + timedelta(3)),
    ]
    path = f"{scratch_dir}/journal"
    assert lasting.append_only_journal(spark, tables(wallet_raw=raw[:4]), path).count() == 2
    before = lasting.read_journal(spark, path).collect()
    rows = lasting.append_only_journal(spark, tables(wallet_raw=raw), path).collect()
    assert all(row in rows for row in before)
    assert sorted((r.booked_on.day, r.transaction_id, r.entry_kind, r.account_id, float(r.amount), r.direction) for r in rows) == [
        (2, "e1", "POSTING", "A1", 5, "CREDIT"), (2, "e2", "POSTING", "A1", 7, "CREDIT"),
        (3, "e1", "POSTING", "A2", 6, "CREDIT"), (3, "e1", "REVERSAL", "A1", -5, "DEBIT"),
        (5, "e1", "REVERSAL", "A2", -6, "DEBIT"), (5, "e3", "POSTING", "A1", 1, "CREDIT"), (5, "e5", "POSTING", "A1", 4, "CREDIT"),
    ]
    ledger = marts.ledger_entries(spark, f"{scratch_dir}/tables")
    assert sum(r.amount for r in rows) == sum(r.amount for r in ledger.collect())
    assert len(lasting.append_only_journal(spark, f"{scratch_dir}/tables", path).collect()) == len(rows)
