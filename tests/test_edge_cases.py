"""Single edge cases of typing, ranking and rounding, each on a few made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import cents, rounded_mean
from ledgerflow.operators.ledger import balance_snapshots, ledger_entries
from ledgerflow.operators.parse import parse_events, write_parsed
from ledgerflow.operators.approx import approx_daily_active_customers
from ledgerflow.operators.network import account_clusters
from ledgerflow.operators.ranking import rank_occurrences
from ledgerflow.operators.reconcile import reconcile_transfers, transfer_legs
from ledgerflow.operators.silver import silver_transactions, valid_only

LOADED = datetime(2026, 3, 4)
RAW = "file_name STRING, line_no BIGINT, raw_payload STRING, loaded_at TIMESTAMP_NTZ"


def event(eid, acc="A1", typ="TOPUP", amount="10.00", direction="CREDIT", at="2026-03-01T09:00:00Z",
          transfer=None):
    obj = {"event_id": eid, "account_id": acc, "customer_id": None if acc is None else "C" + acc[1:],
           "txn_type": typ, "amount": "@A@", "direction": direction, "ref_txn_id": None,
           "transfer_id": transfer, "event_time": at}
    return json.dumps(obj).replace('"@A@"', amount)


def raw_frame(spark, payloads, loaded=LOADED, file_name="f.json"):
    rows = [(file_name, i + 1, p, loaded) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW)


def silver_of(spark, payloads):
    return silver_transactions(parse_events(raw_frame(spark, payloads))[0])


def test_null_ids_share_one_group(spark):
    rows = silver_of(spark, [event(None, at="2026-03-01T09:00:00Z"),
                             event(None, at="2026-03-01T10:00:00Z")]).orderBy("line_no").collect()
    assert [r.error_code for r in rows] == ["CLEAN", "DUP_TXN"]


def test_timed_copy_beats_untimed(spark):
    untimed = json.dumps({"event_id": "a", "account_id": "A1", "customer_id": "C1",
                          "amount": 5, "direction": "CREDIT", "event_time": None})
    rows = silver_of(spark, [untimed, event("a", at="2026-03-02T00:00:00Z")])
    assert [r.error_code for r in rows.orderBy("line_no").collect()] == ["DUP_TXN", "CLEAN"]


def test_ids_equal_after_fifty_characters_are_copies(spark):
    base = "x" * 50
    rows = silver_of(spark, [event(base + "1"), event(base + "2", at="2026-03-01T10:00:00Z")])
    assert sorted(r.error_code for r in rows.collect()) == ["CLEAN", "DUP_TXN"]


def test_exact_sixteen_digit_amount(spark):
    typed = parse_events(raw_frame(spark, [event("a", amount="1234567890123456.78")]))[0]
    assert typed.first().amount == Decimal("1234567890123456.78")


def test_untypable_rows_are_quarantined_not_nulled(spark):
    payloads = [event("a", amount='"abc"'), event("b", amount='"1,000.00"'), "[]", '"text"',
                event("c", at="2026-02-30T00:00:00Z"), event("d", amount="12345678901234567.5"),
                event("e", amount='"12.50"')]
    typed, rejects = parse_events(raw_frame(spark, payloads))
    assert [r.transaction_id for r in typed.collect()] == ["e"]
    assert typed.first().amount == Decimal("12.50")
    assert sorted(r.reject_reason for r in rejects.collect()) == [
        "BAD_AMOUNT", "BAD_AMOUNT", "BAD_AMOUNT", "BAD_TIME", "NOT_AN_OBJECT", "NOT_AN_OBJECT"]


def test_strict_parse_raises(spark):
    typed, _ = parse_events(raw_frame(spark, [event("a", amount='"abc"')]), on_error="fail")
    with pytest.raises(Exception):
        typed.collect()


def test_repeated_key_last_wins(spark):
    text = '{"event_id": "a", "amount": 1, "amount": 2.5, "account_id": "A1", "customer_id": "C1"}'
    typed = parse_events(raw_frame(spark, [text]))[0]
    assert typed.first().amount == Decimal("2.50")


def test_mean_is_rounded_once(spark):
    rows = [(Decimal("1.01"),)] * 10_000 + [(Decimal("1.00"),)] * 10_001
    df = spark.createDataFrame(rows, "amount DECIMAL(18,2)")
    out = df.agg(cents(F.col("amount")).alias("c"), F.count("amount").alias("n")).select(
        rounded_mean("c", "n").alias("m"))
    assert out.first().m == Decimal("1.00")


def test_null_time_snapshot_holds_final_balance(spark):
    payloads = [event("a", amount="10.00"),
                json.dumps({"event_id": "b", "account_id": "A1", "customer_id": "C1",
                            "amount": 5, "direction": "CREDIT", "event_time": None})]
    ledger = ledger_entries(valid_only(silver_of(spark, payloads)))
    snaps = {r.snapshot_id: r.end_of_day_balance
             for r in balance_snapshots(ledger, LOADED).collect()}
    assert snaps == {"A1_2026-03-01": Decimal("10.00"), "A1_": Decimal("15.00")}


def test_repeated_transfer_ids_fan_out(spark):
    payloads = [event(f"d{i}", typ="TRANSFER", direction="DEBIT", transfer="x") for i in range(2)]
    payloads += [event(f"c{i}", typ="TRANSFER", direction="CREDIT", transfer="x") for i in range(2)]
    recon = reconcile_transfers(transfer_legs(valid_only(silver_of(spark, payloads))))
    assert recon.count() == 4


def test_null_transfer_ids_never_match(spark):
    payloads = [event("d", typ="TRANSFER", direction="DEBIT"),
                event("c", typ="TRANSFER", direction="CREDIT")]
    rows = reconcile_transfers(transfer_legs(valid_only(silver_of(spark, payloads)))).collect()
    assert [(r.transfer_id, r.audit_status) for r in rows] == [(None, "MISSING_CREDIT_SIDE")]


def test_bucketed_rank_equals_plain_window(spark):
    rnd = random.Random(7)
    start = datetime(2026, 3, 1)
    payloads = []
    for i in range(600):
        eid = rnd.choice(["hot"] * 5 + [None, f"id{i % 37}", f"u{i}"])
        at = None if rnd.random() < 0.1 else (start + timedelta(seconds=rnd.randrange(200)))
        obj = {"event_id": eid, "account_id": "A1", "customer_id": "C1", "amount": 1,
               "event_time": None if at is None else at.isoformat()}
        payloads.append(json.dumps(obj))
    rows = [("f%d.json" % (i % 3), i, p, LOADED + timedelta(seconds=i % 5))
            for i, p in enumerate(payloads)]
    typed = parse_events(spark.createDataFrame(rows, RAW))[0]
    ranked = rank_occurrences(typed)
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("transaction_at").asc_nulls_last(), F.col("loaded_at").asc_nulls_last(),
        "file_name", "line_no")
    plain = typed.withColumn("r", F.row_number().over(w)).withColumn(
        "t", F.count(F.lit(1)).over(Window.partitionBy("transaction_id")))
    got = {(r.file_name, r.line_no): (r.occurrence_rank, r.total_occurrences)
           for r in ranked.collect()}
    want = {(r.file_name, r.line_no): (r.r, r.t) for r in plain.collect()}
    assert got == want


def test_refund_running_totals(spark):
    from ledgerflow.operators.checks import refund_linkage

    def refund(eid, ref, amount, at):
        obj = {"event_id": eid, "account_id": "A1", "customer_id": "C1", "txn_type": "REFUND",
               "amount": amount, "direction": "CREDIT", "ref_txn_id": ref, "event_time": at}
        return json.dumps(obj)

    payloads = [
        event("p1", typ="PURCHASE", amount="100.00", direction="DEBIT", at="2026-03-01T00:00:00"),
        event("t1", amount="5.00", at="2026-03-01T00:00:00"),
        refund("r1", "p1", 30, "2026-03-02T00:00:00"),
        refund("r2", "p1", 80, "2026-03-03T00:00:00"),
        refund("r3", "t1", 1, "2026-03-03T00:00:00"),
        refund("r4", "p1", 10, "2026-02-28T00:00:00"),
        refund("r5", None, 1, "2026-03-03T00:00:00"),
        refund("r6", "nope", 1, "2026-03-03T00:00:00"),
        refund("r7", "p1", 101, "2026-03-04T00:00:00"),
    ]
    rows = {r.transaction_id: (r.refund_status, r.refunded_to_date)
            for r in refund_linkage(valid_only(silver_of(spark, payloads))).collect()}
    assert rows == {
        "r4": ("BEFORE_PURCHASE", Decimal("10.00")),
        "r1": ("OK", Decimal("40.00")),
        "r2": ("OK", Decimal("120.00")),
        "r7": ("EXCEEDS_PURCHASE", Decimal("221.00")),
        "r3": ("NOT_PURCHASE", None),
        "r5": ("NO_REFERENCE", None),
        "r6": ("NOT_FOUND", None),
    }


def test_an_id_with_most_rows_is_ranked_like_any_other(spark):
    # Many copies of one id within one second, plus ordinary rows.
    payloads = []
    for i in range(400):
        eid = "burst" if i % 4 else f"u{i}"
        at = f"2026-03-01T09:00:00.{i % 97:06d}" if i % 10 else None
        payloads.append(json.dumps({"event_id": eid, "account_id": "A1", "customer_id": "C1",
                                    "amount": 1, "event_time": at}))
    rows = [("f%d.json" % (i % 2), i, p, LOADED) for i, p in enumerate(payloads)]
    typed = parse_events(spark.createDataFrame(rows, RAW))[0].repartition(4)
    got = {(r.file_name, r.line_no): (r.occurrence_rank, r.total_occurrences)
           for r in rank_occurrences(typed).collect()}
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("transaction_at").asc_nulls_last(), F.col("loaded_at").asc_nulls_last(),
        "file_name", "line_no")
    plain = typed.withColumn("r", F.row_number().over(w)).withColumn(
        "t", F.count(F.lit(1)).over(Window.partitionBy("transaction_id")))
    want = {(r.file_name, r.line_no): (r.r, r.t) for r in plain.collect()}
    assert got == want


def test_text_after_the_object_and_short_times_are_rejected(spark):
    # Payloads made up for the test, one for each rule.
    payloads = {
        '{"event_id": "a"} trailing': "NOT_AN_OBJECT", '{"event_id": "a"}, {}': "NOT_AN_OBJECT",
        '{"event_id": "a"}], ["b"': "NOT_AN_OBJECT", '["a"]': "NOT_AN_OBJECT", ' {"event_id": "a"} ': None,
        '{"event_time": "2026"}': "BAD_TIME", '{"event_time": "2026-03"}': "BAD_TIME",
        '{"event_time": "2026-03-05T01:02:03Z"}': None,
    }
    rows = [("f.json", i, p, LOADED) for i, p in enumerate(payloads)]
    rejects = {r.raw_payload: r.reject_reason for r in parse_events(spark.createDataFrame(rows, RAW))[1].collect()}
    assert rejects == {p: reason for p, reason in payloads.items() if reason}


def test_stored_rows_keep_no_payload_unless_rejected(spark, scratch_dir):
    rows = [("f.json", 1, '{"event_id": "a"}', LOADED), ("f.json", 2, "[]", LOADED)]
    write_parsed(spark.createDataFrame(rows, RAW), f"{scratch_dir}/parsed")
    stored = spark.read.parquet(f"{scratch_dir}/parsed").select("line_no", "raw_payload").collect()
    assert {tuple(r) for r in stored} == {(1, None), (2, "[]")}


def test_a_long_chain_of_accounts_is_one_component(spark):
    ids = [f"ACC_{i:06d}" for i in range(3000)]
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), ("X", "Y"), ("Z", "Z")], "src string, dst string")
    found = account_clusters(edges).groupBy("component_id", "component_size").count().collect()
    assert {tuple(r) for r in found} == {("ACC_000000", 3000, 3000), ("X", 2, 2), ("Z", 1, 1)}


def test_few_customers_are_counted_exactly(spark):
    rows = spark.range(3000).selectExpr(
        "date_add(DATE'2000-01-01', CAST(id AS INT)) AS transaction_at", "id").crossJoin(spark.range(10).withColumnRenamed("id", "n"))
    rows = rows.selectExpr("transaction_at", "concat('CUST_', id * 31 + n) AS customer_id")
    assert approx_daily_active_customers(rows).where("active_customers != 10").count() == 0


def test_numbers_in_text_fields_keep_their_digits(spark):
    payloads = [
        '{"event_id": 12.50, "account_id": 1e2, "customer_id": -7, "transfer_id": 0.0}',
        '{"event_id" : 5, "device": {"event_id": 6}, "account_id": "a \\"account_id\\": 9", "event_id":12345678901234567890}',
    ]
    rows = parse_events(raw_frame(spark, payloads[1:]))[0].collect()
    assert [(r.transaction_id, r.account_id) for r in rows] == [("12345678901234567890", 'a "account_id": 9')]
    (row,) = parse_events(raw_frame(spark, payloads[:1]))[0].collect()
    assert (row.transaction_id, row.account_id, row.customer_id, row.transfer_id) == ("12.50", "1e2", "-7", "0.0")
