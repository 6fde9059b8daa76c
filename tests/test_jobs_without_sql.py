"""Jobs whose results are checked by laws, brute force or round trips."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import ingestion, marts, refresh, reporting, streams
from ledgerflow.plans import reference_sql as sql

from compare import canonical, duckdb_rows


def test_incremental_snapshots_equal_full_refresh(spark, sf01):
    incremental = refresh.incremental_snapshots(spark, sf01)
    full = marts.balance_snapshots(spark, sf01)
    assert canonical(incremental.collect()) == canonical(full.collect())


def test_components_match_union_find(spark, sf01):
    got = {r.account_id: (r.component_id, r.component_size)
           for r in reporting.transfer_network_components(spark, sf01).collect()}
    _, rows = duckdb_rows(sf01, f"SELECT sender_account, receiver_account FROM "
                                f"({sql.TRANSFER_RECONCILIATION}) WHERE sender_account IS NOT NULL "
                                f"AND receiver_account IS NOT NULL")
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = Counter(find(x) for x in parent)
    want = {x: (min(y for y in parent if find(y) == find(x)), members[find(x)]) for x in parent}
    assert got == want


def test_topic_to_raw_laws(spark, sf01):
    raw = streams.stream_topic_to_raw(spark, sf01)
    records = spark.read.parquet(f"{sf01}/topic_records.parquet")
    valid = [r for r in records.collect() if r.record_value is not None]
    rows = raw.collect()
    assert len({r.file_name for r in rows}) == len(rows)
    assert {r.raw_payload for r in rows} <= {r.record_value for r in valid}
    assert all(r.line_no == 1 and r.loaded_at is not None for r in rows)


def test_landed_lines_equal_record_values(spark, sf01):
    landed = streams.land_topic_to_files(spark, sf01).collect()
    records = spark.read.parquet(f"{sf01}/topic_records.parquet").collect()
    assert Counter(r.line for r in landed) == Counter(
        r.record_value for r in records if r.record_value)
    per_file = Counter(r.object_key for r in landed)
    assert max(per_file.values()) <= 10
    assert all("wallet-transactions" in k and "/year=" in k for k in per_file)


def test_restart_equals_one_uninterrupted_load(spark, sf01):
    once = ingestion.incremental_ingest(spark, sf01).select("file_name", "line_no", "raw_payload")
    restarted = ingestion.ingest_restart(spark, sf01)
    assert canonical(once.collect()) == canonical(restarted.collect())


def test_ingest_skips_logged_and_counts_eligible(spark, sf01):
    rows = ingestion.incremental_ingest(spark, sf01).collect()
    _, unseen = duckdb_rows(sf01, sql.UNSEEN_FILES)
    _, bad = duckdb_rows(sf01, sql.MALFORMED_LINES)
    unseen_keys = {r[0] for r in unseen}
    assert {r.file_name for r in rows} <= unseen_keys
    bad_in_unseen = sum(1 for r in bad if r[0] in unseen_keys)
    assert len(rows) == sum(r[2] for r in unseen) - bad_in_unseen


def test_encode_round_trip(spark, sf01):
    messages = ingestion.event_encode(spark, sf01).collect()
    requests = {r.request_id: r for r in spark.read.parquet(f"{sf01}/wallet_requests.parquet").collect()}
    for m in messages:
        body = json.loads(m.record_value)
        base = {"event_id", "account_id", "customer_id", "txn_type", "amount", "direction",
                "ref_txn_id", "transfer_id", "event_time"}
        extra = {"admin_id", "audit_reason"} if body["txn_type"] == "ADJUSTMENT" else set()
        assert set(body) == base | extra
        req = requests[body["event_id"]] if body["event_id"] in requests else requests[
            body["event_id"][: -len("_CR")]]
        assert Decimal(str(body["amount"])) == req.amount
        assert body["event_time"].endswith("Z")


def test_streaming_hourly_volume_matches_batch(spark, sf01):
    got = streams.streaming_hourly_volume(spark, sf01)
    # The same typing rules in batch over the whole table.
    from ledgerflow.operators.parse import with_typed_fields
    records = spark.read.parquet(f"{sf01}/topic_records.parquet").where("record_value IS NOT NULL")
    typed = with_typed_fields(records.select(
        F.lit("").alias("file_name"), F.col("kafka_offset").alias("line_no"),
        F.col("record_value").alias("raw_payload"), F.col("record_ts").alias("loaded_at")))
    want = typed.where("reject_reason IS NULL").groupBy(
        F.date_trunc("hour", "transaction_at").cast("timestamp_ntz").alias("event_hour"),
        "transaction_type").agg(F.count(F.lit(1)).cast("bigint"), F.sum("amount").cast("decimal(38,2)"),
                                F.count_distinct("transaction_id").cast("bigint"))
    assert canonical(got.collect()) == canonical(want.collect())


def test_approximations_within_bounds(spark, sf01):
    exact = {r.d: r.n for r in reporting.customer_balances(spark, sf01).sparkSession.createDataFrame(
        duckdb_rows(sf01, f"SELECT CAST(transaction_at AS DATE) d, count(DISTINCT customer_id) n "
                          f"FROM ({sql.VALID_TRANSACTIONS}) WHERE customer_id IS NOT NULL "
                          f"GROUP BY 1")[1], "d DATE, n BIGINT").collect()}
    for r in reporting.approx_daily_active_customers(spark, sf01).collect():
        n = exact[r.report_date]
        assert (r.active_customers == n) if n <= 10 else abs(r.active_customers - n) <= 0.05 * n
    _, counts = duckdb_rows(sf01, f"SELECT account_id, count(*) FROM ({sql.VALID_TRANSACTIONS}) "
                                  f"WHERE account_id IS NOT NULL GROUP BY 1")
    total = sum(c for _, c in counts)
    heavy = {r.account_id: r.est_rows for r in reporting.approx_heavy_accounts(spark, sf01).collect()}
    for acc, c in counts:
        if c >= 0.01 * total:
            assert abs(heavy[acc] - c) <= 0.005 * total
        if c < 0.005 * total:
            assert acc not in heavy


def test_balance_quantiles_ranks(spark, sf01):
    snaps = marts.balance_snapshots(spark, sf01).where("snapshot_date IS NOT NULL").collect()
    rows: Counter = Counter(s.snapshot_date for s in snaps)
    by_day: dict = {}
    for s in snaps:
        if s.end_of_day_balance is not None:
            by_day.setdefault(s.snapshot_date, []).append(s.end_of_day_balance)
    import math
    for r in reporting.approx_balance_quantiles(spark, sf01).collect():
        assert r.accounts == rows[r.snapshot_date]
        # Ranks are taken among the balances that exist (NULL balances have none).
        values = sorted(by_day.get(r.snapshot_date, []))
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_full_refresh_counts_and_batch_steps(spark, sf01):
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, sf01).collect()}
    assert counts["silver_transactions"] == marts.silver_transactions(spark, sf01).count()
    steps = {r.step: (r.status, r.rows) for r in refresh.daily_batch_run(spark, sf01).collect()}
    assert [s for s, _ in steps.values()] == ["SUCCESS"] * 3
    assert steps["ingest"][1] == ingestion.incremental_ingest(spark, sf01).count()


def test_restatement_and_replay_agree(spark, sf01):
    changed = refresh.late_event_restatement(spark, sf01).count()
    replay = refresh.snapshot_replay(spark, sf01)
    assert replay.where(~F.col("matches")).count() == changed


def test_landing_then_file_stream_loads_every_complete_value_once(spark, sf01):
    from ledgerflow.sources.landing import is_complete_json

    raw = streams.stream_landing_to_raw(spark, sf01)
    records = spark.read.parquet(f"{sf01}/topic_records.parquet").where(
        "record_value IS NOT NULL").where(is_complete_json(F.col("record_value")))
    assert Counter(r.raw_payload for r in raw.collect()) == Counter(
        r.record_value for r in records.collect())
    keys = Counter((r.file_name, r.line_no) for r in raw.collect())
    assert max(keys.values()) == 1
