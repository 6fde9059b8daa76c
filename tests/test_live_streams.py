"""Streams that keep state: live balances and the watch on transfers.

The topic records are made up for the test. Each call of ``send`` adds one file,
and each file is a micro-batch of its own.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow.sources.tables import SOURCE_SCHEMAS, stream_table
from ledgerflow.streaming import live_balances as live
from ledgerflow.streaming import transfer_alerts as watch

START = datetime(2026, 3, 28, 12, 0)


def event(name, **fields):
    return json.dumps({"event_id": name, "account_id": "A1", "customer_id": "C1", "txn_type": "TOPUP", "amount": 1,
                       "direction": "CREDIT", "event_time": "2026-03-28T10:00:00Z"} | fields)


@pytest.fixture()
def topic(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")

    class Topic:
        sent = 0

        def send(self, *values):
            rows = []
            for minutes, value in values:
                self.sent += 1
                rows.append((0, self.sent, None, value, START + timedelta(minutes=minutes)))
            spark.createDataFrame(rows, SOURCE_SCHEMAS["topic_records"]).coalesce(1).write.mode("append").parquet(f"{root}/topic_records")

        def read(self):
            return stream_table(spark, root, "topic_records", 1)

    return Topic()


@pytest.fixture()
def blocked(spark):
    return spark.createDataFrame([("bad", None, START)], SOURCE_SCHEMAS["blocked_event_ids"])


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_each_event_posts_once_whatever_the_order(spark, scratch_dir, topic, blocked):
    columns = ("transaction_id STRING, account_id STRING, customer_id STRING, amount DECIMAL(18,2), direction STRING, "
               "transaction_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, file_name STRING, line_no BIGINT")
    ten = datetime(2026, 3, 28, 10)
    stored = spark.createDataFrame([
        ("s1", "A1", "C1", Decimal(10), "CREDIT", ten, ten, "f", 1), ("s2", "A2", "C2", Decimal(20), "DEBIT", ten, ten, "f", 2),
        ("s3", "A3", "C3", None, "CREDIT", ten, ten, "f", 3), ("bad", "A1", "C1", Decimal(99), "CREDIT", ten, ten, "f", 4),
        (None, "A1", "C1", Decimal(3), "CREDIT", ten, ten, "f", 5),
    ], columns)
    history = live.accepted(live.copies(stored, blocked))

    def balances():
        finish(live.follow_topic(topic.read(), history, blocked, f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"))
        rows = live.balances(spark, live.totals(history), f"{scratch_dir}/changes").collect()
        return {r[0]: tuple(None if x is None else float(x) for x in r[1:]) for r in rows}

    topic.send((0, event("n1", amount=5)), (1, event("s1", amount=70)), (2, None), (3, "{cut"), (4, event("bad")))
    assert balances() == {"A1": (13, 18), "A2": (-20, -20), "A3": (None, None)}
    # Earlier copies of a stored event and of a new one: their postings are taken back.
    topic.send((5, event("s2", amount=1, account_id="A4", event_time="2026-03-28T09:00:00Z")))
    topic.send((6, event("n1", amount=-1, event_time="2026-03-28T09:30:00Z")), (7, event(None, amount=4, event_time="2026-03-28T09:00:00Z")))
    expected = {"A1": (13, 14), "A2": (-20, None), "A3": (None, None), "A4": (None, 1)}
    assert balances() == expected
    assert balances() == expected


def test_state_grows_with_the_records_not_with_the_history(spark, scratch_dir, topic, blocked):
    history = spark.range(1000).selectExpr("concat('=', id) AS id", "'0' AS place", "'A1' AS account_id", "100L AS cents")
    topic.send((0, event("7")), (1, event("n1", amount=5)))
    query = live.follow_topic(topic.read(), history, blocked, f"{scratch_dir}/changes", f"{scratch_dir}/ckpt")
    finish(query)
    # The stored copy of id 7 is the earlier one, so only n1 is new.
    assert sum(x.stateOperators[0].numRowsTotal for x in query.recentProgress if x.numInputRows) == 1
    rows = live.balances(spark, live.totals(history), f"{scratch_dir}/changes").collect()
    assert [tuple(map(float, r[1:])) for r in rows] == [(1000, 1005)]


def test_alert_is_raised_while_the_stream_goes_on(spark, scratch_dir, topic, blocked):
    def leg(name, transfer, direction, **fields):
        return event(name, txn_type="TRANSFER", transfer_id=transfer, direction=direction, **fields)

    def statuses():
        finish(watch.watch_transfers(topic.read(), blocked, f"{scratch_dir}/watch", f"{scratch_dir}/ckpt"))
        return {r.transfer_id: r.status for r in watch.transfer_status(spark, f"{scratch_dir}/watch").collect()}

    def alerts():
        return sorted((r.transfer_id, r.status, (r.raised_at - START).seconds // 60) for r in watch.alerts(spark, f"{scratch_dir}/watch").collect())

    topic.send((0, leg("a", "T1", "DEBIT")), (1, leg("b", "T2", "CREDIT")), (2, leg("bad", "T9", "DEBIT")), (2, leg("c", "T8", "DEBIT", amount=0)))
    topic.send((4, leg("d", "T1", "CREDIT")), (5, event("e")))
    assert statuses() == {"T1": "MATCHED", "T2": "WAITING"} and alerts() == []
    topic.send((12, None))
    topic.send((13, leg("f", "T3", "DEBIT")), (14, leg("g", "T1", "DEBIT")))
    assert statuses() == {"T1": "MATCHED", "T2": "MISSING_DEBIT", "T3": "WAITING"}
    assert alerts() == [("T2", "MISSING_DEBIT", 12)]
    # The missing leg comes late, and one is read long after its time.
    topic.send((15, leg("h", "T2", "DEBIT")))
    topic.send((30, leg("i", "T4", "DEBIT")))
    topic.send((16, leg("j", "T3", "CREDIT")))
    expected = {"T1": "MATCHED", "T2": "LATE", "T3": "MATCHED", "T4": "WAITING"}
    assert statuses() == expected and statuses() == expected
    assert alerts() == [("T2", "MISSING_DEBIT", 12), ("T3", "MISSING_CREDIT", 30)]
