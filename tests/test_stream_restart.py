"""Topic streams resume from their checkpoints: a restart after new records
arrive adds exactly those, and a run with nothing new adds nothing.

The topic records are made up for the test.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta

from ledgerflow.plans import streams
from ledgerflow.sources.landing import scan_landing_dir
from ledgerflow.sources.tables import SOURCE_SCHEMAS, stream_table
from ledgerflow.streaming.topic_landing import land_records
from ledgerflow.streaming.topic_raw import read_raw, stream_to_raw


def records(spark, root, first_offset, n):
    start = datetime(2026, 3, 28, 23, 0)
    rows = []
    for i in range(n):
        off = first_offset + i
        value = json.dumps({"event_id": f"e{off}", "amount": 1.5}) if off % 7 else None
        if off % 11 == 0:
            value = '{"event_id": "cut'  # a value cut short, made up for the test
        rows.append((0, off, f"e{off}", value, start + timedelta(minutes=10 * off)))
    # Each call adds one more file to the table folder.
    spark.createDataFrame(rows, SOURCE_SCHEMAS["topic_records"]).coalesce(1).write.mode(
        "append").parquet(os.path.join(root, "topic_records"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_topic_to_raw_resumes_without_loss_or_repeat(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    raw, bad, ckpt = (os.path.join(scratch_dir, d) for d in ("raw", "bad", "ckpt"))
    records(spark, tables, 1, 10)
    records(spark, tables, 11, 10)

    def start():
        return stream_to_raw(stream_table(spark, tables, "topic_records", 1), raw, bad, ckpt)

    run(start())
    first = {r.file_name for r in read_raw(spark, raw).collect()}
    records(spark, tables, 21, 10)
    run(start())
    second = [r.file_name for r in read_raw(spark, raw).collect()]
    run(start())
    third = [r.file_name for r in read_raw(spark, raw).collect()]
    complete = [o for o in range(1, 31) if o % 7 and o % 11]
    assert first == {f"wallet-transactions+0+{o}" for o in complete if o <= 20}
    assert Counter(second) == Counter(f"wallet-transactions+0+{o}" for o in complete)
    assert Counter(third) == Counter(second)
    assert spark.read.parquet(bad).count() == len([o for o in range(1, 31) if o % 11 == 0 and o % 7])


def test_landing_resumes_without_loss_or_repeat(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    bucket, ckpt = os.path.join(scratch_dir, "bucket"), os.path.join(scratch_dir, "ckpt")
    records(spark, tables, 1, 12)

    def start():
        return land_records(stream_table(spark, tables, "topic_records", 1), bucket, ckpt)

    run(start())
    records(spark, tables, 13, 12)
    run(start())
    run(start())
    lines = scan_landing_dir(spark, bucket, suffix=".txt").collect()
    expected = [json.dumps({"event_id": f"e{o}", "amount": 1.5}) if o % 11 else '{"event_id": "cut'
                for o in range(1, 25) if o % 7]
    assert Counter(r.line for r in lines) == Counter(expected)
    days = {r.file_name.split("/day=")[1][:2] for r in lines}
    assert days == {"28", "29"}


def test_values_are_landed_unchanged(spark, scratch_dir):
    values = ["", " ", '{"a": 1}\r', "\r", "x\ty ", "é漢"]
    rows = [(0, k, None, value, datetime(2026, 3, 28)) for k, value in enumerate(values)]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["topic_records"]).write.parquet(f"{scratch_dir}/topic_records")
    landed = streams.land_topic_to_files(spark, scratch_dir).collect()
    assert Counter(r.line for r in landed) == Counter(values)
    files = {r.object_key for r in landed}
    assert all(sorted(r.line_no for r in landed if r.object_key == f) == list(range(1, 1 + sum(r.object_key == f for r in landed))) for f in files)
