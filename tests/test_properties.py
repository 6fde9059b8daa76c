"""Laws of the typed table and the ledger on generated feeds, and the
request round trip: encoded transfer legs reconcile as BALANCED.

The generated feeds are made up for the test: a few accounts, ids drawn from
a small pool (so copies and NULL ids are common), times on a few seconds (so
ties happen), some negative and NULL amounts and unknown directions.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import balance_snapshots, ledger_entries
from ledgerflow.operators.parse import parse_events
from ledgerflow.operators.reconcile import reconcile_transfers, transfer_legs
from ledgerflow.operators.silver import silver_transactions, valid_only
from ledgerflow.plans import ingestion

RAW = "file_name STRING, line_no BIGINT, raw_payload STRING, loaded_at TIMESTAMP_NTZ"
START = datetime(2026, 3, 1)

event = st.fixed_dictionaries({
    "event_id": st.sampled_from([None, "a", "b", "c", "d", "blocked"]),
    "account_id": st.sampled_from([None, "A1", "A2", "A3"]),
    "customer_id": st.sampled_from([None, "C1", "C2"]),
    "txn_type": st.sampled_from(["TOPUP", "PURCHASE", "TRANSFER", "ADJUSTMENT"]),
    "amount": st.one_of(st.none(), st.integers(-300, 5000).map(lambda c: c / 100)),
    "direction": st.sampled_from(["CREDIT", "DEBIT", "HOLD", None]),
    "event_time": st.one_of(st.none(), st.integers(0, 200000).map(
        lambda s: (START + timedelta(seconds=s)).isoformat())),
})
feed = st.lists(st.tuples(event, st.integers(0, 3)), min_size=1, max_size=40)


def raw_frame(spark, rows):
    data = [(f"f{i % 3}.json", i, json.dumps(e), START + timedelta(days=1, seconds=lag))
            for i, (e, lag) in enumerate(rows)]
    return spark.createDataFrame(data, RAW)


def blocked_frame(spark):
    return spark.createDataFrame([("blocked", None, START)],
                                 "event_id STRING, reason STRING, added_at TIMESTAMP_NTZ")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=feed)
def test_typed_table_laws(spark, rows):
    raw = raw_frame(spark, rows)
    silver = silver_transactions(parse_events(raw)[0], blocked_frame(spark))
    got = silver.collect()
    assert len(got) == len(rows)
    valid_ids = [r.transaction_id for r in got if r.is_valid and r.transaction_id is not None]
    assert len(valid_ids) == len(set(valid_ids))
    assert sum(1 for r in got if r.is_valid and r.transaction_id is None) <= 1
    assert "blocked" not in valid_ids

    # The same rows in another order and partitioning get the same flags
    # (positions are unique here, so no two copies tie on every ordering key).
    shuffled = silver_transactions(parse_events(raw.repartition(5, "raw_payload"))[0],
                                   blocked_frame(spark))
    again = {(r.file_name, r.line_no): r.error_code for r in shuffled.collect()}
    first = {(r.file_name, r.line_no): r.error_code for r in got}
    assert again == first

    ledger = ledger_entries(valid_only(silver))
    totals: dict = {}
    for e in ledger.collect():
        if e.amount is not None:
            totals[e.account_id] = totals.get(e.account_id, Decimal(0)) + e.amount
    last = {}
    # Days ascending with the NULL day last: the last row holds the final balance.
    for s in balance_snapshots(ledger, START).orderBy(
            F.col("snapshot_date").asc_nulls_last()).collect():
        last[s.account_id] = s
    for account, snap in last.items():
        if account in totals:
            assert snap.end_of_day_balance == totals[account]
        else:
            assert snap.end_of_day_balance is None


def test_encoded_transfer_legs_reconcile_balanced(spark, sf01):
    requests = spark.read.parquet(f"{sf01}/wallet_requests.parquet")
    messages = ingestion.event_encode(spark, sf01)
    raw = messages.select(
        F.col("record_key").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
        F.col("record_value").alias("raw_payload"), F.lit(START).cast("timestamp_ntz")
        .alias("loaded_at"))
    recon = reconcile_transfers(transfer_legs(valid_only(silver_transactions(
        parse_events(raw)[0]))))
    once = requests.groupBy("transfer_id").count().where("count = 1").select("transfer_id")
    eligible = requests.where(
        (F.col("txn_type") == "TRANSFER") & (F.col("amount") > 0)
        & F.col("receiver_account_id").isNotNull() & F.col("receiver_customer_id").isNotNull()
    ).join(once, "transfer_id").select("transfer_id")
    statuses = recon.join(eligible, "transfer_id").select("audit_status").collect()
    assert statuses and {r.audit_status for r in statuses} == {"BALANCED"}
    assert len(statuses) == eligible.count()
