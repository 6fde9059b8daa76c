"""Physical plans: shuffles where they are expected, no Python evaluation, and
filters and column pruning reaching the scan."""

from __future__ import annotations

import re

from ledgerflow.operators import ledger as L
from ledgerflow.operators import running
from ledgerflow.plans import ingestion
from ledgerflow.plans.context import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_no_python_in_core_marts(spark, sf001):
    t = Tables(spark, sf001)
    for df in (t.silver(), t.ledger(), L.balance_snapshots(t.ledger(), "2026-04-01 00:00:00")):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_typed_table_takes_one_shuffle(spark, sf001):
    text = plan(Tables(spark, sf001).silver())
    assert "BroadcastHashJoin" in text  # the blocked-id list
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", text)) == 1


def test_rows_of_heavy_ids_are_never_shuffled_by_id_alone(spark, sf001, monkeypatch):
    monkeypatch.setattr(running, "SAMPLED", 1)
    monkeypatch.setattr(running, "HEAVY_ROWS", 1)
    text = plan(Tables(spark, sf001).silver())
    assert re.search(r"hashpartitioning\(transaction_id#\d+, _slice_0#\d+, _slice_1#\d+, _slice_2#\d+", text)
    # Only the table of slices is.
    assert not re.search(r"hashpartitioning\(transaction_id#\d+, \d+\)[^\n]*\n[^\n]*file_name", text)


def test_snapshots_add_one_shuffle_to_the_daily_sums(spark, sf001):
    t = Tables(spark, sf001)
    snaps = L.balance_snapshots(t.ledger(), "2026-04-01 00:00:00")
    daily = L.daily_net_change(t.ledger())
    assert exchanges(plan(snaps)) - exchanges(plan(daily)) <= 1


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    stats = plan(ingestion.topic_partition_stats(spark, sf001))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,record_key:string," in stats
    raw = Tables(spark, sf001).table("wallet_raw").where("loaded_at < timestamp_ntz'2026-03-01'")
    scan = plan(raw.select("file_name"))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at" in scan
    assert "ReadSchema: struct<file_name:string,loaded_at:timestamp_ntz>" in scan


def test_ordinary_data_takes_no_global_sort(spark, sf001):
    text = plan(Tables(spark, sf001).silver())
    assert "rangepartitioning" not in text.lower()
