"""Late rows on the hand-worked feed: restated balances, changed ledger
entries and the incremental update, through the jobs over stored tables.

The feed and the late rows are made up for the test. The feed is loaded on
03-04; the late rows on 03-10; the cutoff between the versions is 03-05.
"""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import marts, refresh
from ledgerflow.sources.tables import SOURCE_SCHEMAS, read_table
from ledgerflow.sources.warehouse import Warehouse

from test_golden_feed import FEED, LOADED, payload

LATE = datetime(2026, 3, 10)
CUTOFF = datetime(2026, 3, 5)
COMPUTED = datetime(2026, 3, 11)


def late(eid, amount, at):
    return json.dumps({"event_id": eid, "account_id": "A1", "customer_id": "C1",
                       "txn_type": "TOPUP", "amount": amount, "direction": "CREDIT",
                       "ref_txn_id": None, "transfer_id": None, "event_time": at})


def make_root(spark, base, late_payloads):
    root = os.path.join(base, "tables")
    raw = [("landing/part-0.json", r[0], payload(r), LOADED) for r in FEED]
    raw += [("landing/part-9.json", i + 1, p, LATE) for i, p in enumerate(late_payloads)]
    spark.createDataFrame(raw, SOURCE_SCHEMAS["wallet_raw"]).write.parquet(f"{root}/wallet_raw")
    spark.createDataFrame([("BLOCKED", None, LOADED)], SOURCE_SCHEMAS["blocked_event_ids"]) \
        .write.parquet(f"{root}/blocked_event_ids")
    return root


def balances(df, column="end_of_day_balance"):
    return {(r.account_id, r.snapshot_date): r[column] for r in df.collect()}


@pytest.fixture(scope="module")
def late_topup(spark, tmp_path_factory):
    return make_root(spark, str(tmp_path_factory.mktemp("late_topup")),
                     [late("t16", 5.00, "2026-03-02T10:00:00Z")])


@pytest.fixture(scope="module")
def earlier_copy(spark, tmp_path_factory):
    return make_root(spark, str(tmp_path_factory.mktemp("earlier_copy")),
                     [late("t1", 60.00, "2026-03-01T08:00:00Z")])


def test_late_topup_lands_on_its_event_date(spark, late_topup):
    after = balances(marts.balance_snapshots(spark, late_topup, COMPUTED))
    a1 = {d.day: b for (acc, d), b in after.items() if acc == "A1"}
    assert a1 == {1: Decimal("45.00"), 2: Decimal("50.00"), 3: Decimal("80.00")}
    changed = refresh.late_event_restatement(spark, late_topup, CUTOFF).collect()
    assert {(r.account_id, r.snapshot_date.day, r.before_balance, r.after_balance)
            for r in changed} == {("A1", 2, None, Decimal("50.00")),
                                  ("A1", 3, Decimal("75.00"), Decimal("80.00"))}
    assert refresh.ledger_immutability(spark, late_topup, CUTOFF).count() == 0


def test_earlier_copy_displaces_the_accepted_one(spark, earlier_copy):
    silver = {(r.file_name, r.line_no): r.error_code
              for r in marts.silver_transactions(spark, earlier_copy).collect()}
    assert silver[("landing/part-0.json", 1)] == "DUP_TXN"
    assert silver[("landing/part-9.json", 1)] == "CLEAN"
    after = balances(marts.balance_snapshots(spark, earlier_copy, COMPUTED))
    a1 = {d.day: b for (acc, d), b in after.items() if acc == "A1"}
    assert a1 == {1: Decimal("5.00"), 3: Decimal("35.00")}
    changes = refresh.ledger_immutability(spark, earlier_copy, CUTOFF).collect()
    assert [(r.entry_id, r.amount, r.change) for r in changes] == [
        ("t1", Decimal("100.00"), "CHANGED")]


@pytest.mark.parametrize("scenario", ["late_topup", "earlier_copy"])
def test_incremental_equals_full(spark, request, scenario, scratch_dir):
    root = request.getfixturevalue(scenario)
    incremental = refresh.incremental_snapshots(spark, root, CUTOFF, COMPUTED)
    full = marts.balance_snapshots(spark, root, COMPUTED)
    assert sorted(map(tuple, incremental.collect()), key=str) == sorted(
        map(tuple, full.collect()), key=str)
    stored = Warehouse(spark, f"{scratch_dir}/published")
    old = read_table(spark, root, "wallet_raw").where(F.col("loaded_at") < F.lit(CUTOFF.isoformat()).cast("timestamp_ntz"))
    refresh.refresh_tables(spark, old, read_table(spark, root, "blocked_event_ids"), COMPUTED, stored)
    from_stored = refresh.incremental_snapshots(spark, root, CUTOFF, COMPUTED, stored)
    assert from_stored.exceptAll(full).count() == full.exceptAll(from_stored).count() == 0
    replay = refresh.snapshot_replay(spark, root, CUTOFF)
    mismatched = {(r.account_id, r.snapshot_date) for r in replay.collect() if not r.matches}
    restated = {(r.account_id, r.snapshot_date)
                for r in refresh.late_event_restatement(spark, root, CUTOFF).collect()}
    assert mismatched == restated and all(d is None or isinstance(d, date) for _, d in restated)
